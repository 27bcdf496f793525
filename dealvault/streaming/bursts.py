"""Sessionize the change log into update bursts: repeated updates to a product within minutes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, timestamp_add

from dealvault.functions.hashing import content_digest
from dealvault.functions.times import floor_minutes
from dealvault.operators.joins import semi_join
from dealvault.schemas import PRODUCT_ID
from dealvault.session import resolve_job_dir, materialize
from dealvault.sources.inputs import stream_input
from dealvault.sources.merging import MergeOnReadTable, make_aggregate_merge
from dealvault.sources.tables import Layout, Table
from dealvault.streaming.batches import MicroBatch, consume

GAP_MINUTES = 10
MIN_CHANGES = 3

_aggregate_bursts = make_aggregate_merge(
    [PRODUCT_ID, "group"],
    burst_start=F.min,
    burst_end=F.max,
    changes=F.sum,
    min_price=F.min,
    max_price=F.max,
)


def to_singleton_bursts(changes: DataFrame) -> DataFrame:
    """Convert each change into a single-change burst."""
    time_bounds = ["change_timestamp AS burst_start", "change_timestamp AS burst_end"]
    return changes.selectExpr(
        PRODUCT_ID,
        *time_bounds,
        "1L AS changes",
        "price AS min_price",
        "price AS max_price",
    )


def join_bursts(bursts: DataFrame) -> DataFrame:
    """Merge bursts of the same product that are at most ``GAP_MINUTES`` apart.

    Bursts that start in the same gap-sized time bucket always merge, so they are pre-aggregated.
    The window function then processes at most one row per bucket, even for a hot product.
    """
    buckets = _aggregate_bursts(
        bursts.withColumn("group", floor_minutes(col("burst_start"), GAP_MINUTES))
    )
    window = Window.partitionBy(PRODUCT_ID).orderBy("burst_start")
    previous_end = F.max("burst_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = col("burst_start") > timestamp_add(
        "MINUTE", lit(GAP_MINUTES), previous_end
    )
    sessionized = buckets.withColumn("group", is_new_burst).withColumn(
        "group", count_if("group").over(window)
    )
    return _aggregate_bursts(sessionized).drop("group")


def stream_update_bursts(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    min_changes: int = MIN_CHANGES,
) -> DataFrame:
    """Maintain each product's update bursts from the change log. A late row may merge two bursts."""
    root = resolve_job_dir(spark, location)
    bursts = MergeOnReadTable(
        spark, f"{root}/update_bursts", join_bursts, Layout([PRODUCT_ID])
    )
    seen_changes = Table(
        spark, f"{root}/update_bursts_counted", Layout(["change_timestamp"])
    )

    def process_batch(batch: MicroBatch) -> None:
        changes = batch.rows.distinct()
        if seen_changes.exists:
            changes = changes.subtract(
                semi_join(
                    seen_changes.read(),
                    batch.rows.select(PRODUCT_ID, "change_timestamp"),
                )
            )
        changes = materialize(changes)
        batch.store({bursts: to_singleton_bursts(changes), seen_changes: changes})

    change_log = stream_input(spark, data_dir, "product_changes_log")
    projected = change_log.select(
        PRODUCT_ID,
        "change_timestamp",
        "operation_type",
        "price",
        content_digest().alias("content"),
    )
    consume(projected, bursts, process_batch)
    return bursts.merged().filter(col("changes") >= min_changes)

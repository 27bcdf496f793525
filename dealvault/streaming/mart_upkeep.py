"""Incremental maintenance of the summary by deal and sales month from the CDC topic.

The state holds each product's latest upsert per sales month and its latest delete. Each batch
retracts its products' previous contributions to the summary and adds their current ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, struct, when

from dealvault.cdc.messages import ACCEPTED_STATUSES, UPSERT, decode, has_status
from dealvault.cdc.records import with_deals
from dealvault.operators.columns import ensure_min_partitions
from dealvault.operators.joins import lookup
from dealvault.operators.picking import last_by
from dealvault.rules.book import RuleBook
from dealvault.schemas import AMOUNT_TOTAL_TYPE, ARRIVAL_ORDER, PRODUCT_ID
from dealvault.session import resolve_job_dir, materialize
from dealvault.sources.inputs import stream_input
from dealvault.sources.merging import MergeOnReadTable, make_aggregate_merge
from dealvault.sources.tables import Layout
from dealvault.streaming.batches import MicroBatch, consume

GROUP_KEY = ["deal_name", "sale_month"]


def get_latest_changes(messages: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Return each product's latest upsert per sales month and its latest delete, which has a null month."""
    accepted = decode(messages).filter(has_status(*ACCEPTED_STATUSES))
    changes = with_deals(accepted, rule_book).select(
        PRODUCT_ID,
        when(has_status(UPSERT), col("sale_month")).alias("sale_month"),
        struct("change_time", *ARRIVAL_ORDER).alias("rank"),
        "deals",
        "revenue",
        "quantity",
    )
    return _latest_per_product_month(changes)


def compute_summary_deltas(latest_changes: DataFrame, sign: int = 1) -> DataFrame:
    """Return summary deltas for upserts not superseded by a delete. Use ``sign=-1`` to retract them."""
    is_delete = col("sale_month").isNull()
    deletes = latest_changes.filter(is_delete).select(
        PRODUCT_ID, col("rank").alias("deleted")
    )
    return (
        lookup(latest_changes.filter(~is_delete), deletes, [PRODUCT_ID])
        .filter(col("deleted").isNull() | (col("rank") > col("deleted")))
        .select(
            explode("deals").alias("deal_name"),
            "sale_month",
            lit(sign).cast("bigint").alias("products"),
            (col("revenue") * sign).cast(AMOUNT_TOTAL_TYPE).alias("revenue"),
            (coalesce("quantity", lit(0)) * sign).alias("quantity"),
        )
    )


def stream_mart_upkeep(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain product count, revenue and quantity per deal and month, retracting superseded contributions."""
    root = resolve_job_dir(spark, location)
    summary = MergeOnReadTable(
        spark, f"{root}/live_deal_month", _sum_deltas, Layout(GROUP_KEY)
    )
    state = MergeOnReadTable(
        spark,
        f"{root}/live_product_month",
        _latest_per_product_month,
        Layout([PRODUCT_ID]),
    )

    def process_batch(batch: MicroBatch) -> None:
        incoming = materialize(
            get_latest_changes(
                ensure_min_partitions(batch.rows), RuleBook.read(spark, data_dir)
            )
        )
        if state.exists:
            previous = materialize(state.merged(incoming.select(PRODUCT_ID)))
            deltas = compute_summary_deltas(
                _latest_per_product_month(previous.unionByName(incoming))
            ).union(compute_summary_deltas(previous, sign=-1))
        else:
            deltas = compute_summary_deltas(incoming)
        batch.store({summary: deltas, state: incoming})

    consume(stream_input(spark, data_dir, "cdc_messages"), summary, process_batch)
    return summary.merged()


def _latest_per_product_month(changes: DataFrame) -> DataFrame:
    return last_by(changes, [PRODUCT_ID, "sale_month"], ["rank"])


def _sum_deltas(rows: DataFrame) -> DataFrame:
    totals = make_aggregate_merge(
        GROUP_KEY, products=F.sum, revenue=F.sum, quantity=F.sum
    )(rows)
    return totals.filter("products != 0 OR revenue != 0 OR quantity != 0")

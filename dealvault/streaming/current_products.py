"""Keep a current-state products table in sync with the CDC topic."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dealvault.cdc.messages import ACCEPTED_STATUSES, DELETE, decode, has_status
from dealvault.functions.times import instant
from dealvault.operators.columns import ensure_min_partitions
from dealvault.operators.picking import last_by
from dealvault.schemas import (
    ARRIVAL_ORDER,
    BUSINESS_COLUMNS,
    CHANGE_FEED,
    INITIAL_LOAD,
    MESSAGE_TYPES,
    PRODUCT_ID,
)
from dealvault.session import resolve_job_dir
from dealvault.sources.inputs import read_input, stream_input
from dealvault.sources.merging import MergeOnReadTable
from dealvault.sources.products import get_current_versions
from dealvault.sources.tables import Layout
from dealvault.streaming.batches import MicroBatch, consume

COLUMNS = [*BUSINESS_COLUMNS, "changed_at", "record_source"]


def build_initial_snapshot(products: DataFrame, start: datetime) -> DataFrame:
    """Return each product's latest version before ``start``. Arrival columns are null, so messages win ties."""
    return get_current_versions(
        products.filter(col("updated_at") < instant(start))
    ).select(
        *BUSINESS_COLUMNS,
        col("updated_at").alias("changed_at"),
        lit(INITIAL_LOAD).alias("record_source"),
        lit(False).alias("deleted"),
        *(lit(None).cast(MESSAGE_TYPES[name]).alias(name) for name in ARRIVAL_ORDER),
    )


def to_change_rows(messages: DataFrame) -> DataFrame:
    """Decode upserts and deletes. Deletes are soft, so a late, older upsert cannot restore a product."""
    return (
        decode(messages)
        .filter(has_status(*ACCEPTED_STATUSES))
        .select(
            *BUSINESS_COLUMNS,
            col("change_time").alias("changed_at"),
            lit(CHANGE_FEED).alias("record_source"),
            has_status(DELETE).alias("deleted"),
            *ARRIVAL_ORDER,
        )
    )


def cdc_apply_changes(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    start: datetime = datetime(2025, 5, 1),
) -> DataFrame:
    """Apply upserts and deletes to the snapshot as of ``start``. The latest change wins regardless of arrival order."""
    table = MergeOnReadTable(
        spark,
        f"{resolve_job_dir(spark, location)}/current_products",
        _latest_per_product,
        Layout([PRODUCT_ID]),
    )
    if not table.exists:
        table.append(
            build_initial_snapshot(read_input(spark, data_dir, "products"), start)
        )

    def process_batch(batch: MicroBatch) -> None:
        batch.store({table: to_change_rows(ensure_min_partitions(batch.rows))})

    consume(stream_input(spark, data_dir, "cdc_messages"), table, process_batch)
    return table.merged().filter(~col("deleted")).select(*COLUMNS)


def _latest_per_product(rows: DataFrame) -> DataFrame:
    return last_by(rows, [PRODUCT_ID], ["changed_at", *ARRIVAL_ORDER])

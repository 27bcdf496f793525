"""Find the most frequent products, shops and brands in the change log using bounded memory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id

from dealvault.schemas import PRODUCT_ID
from dealvault.session import resolve_job_dir
from dealvault.sources.inputs import stream_input
from dealvault.sources.merging import MergeOnReadTable
from dealvault.streaming.batches import MicroBatch, consume

ITEM_COLUMNS = {"product": PRODUCT_ID, "shop": "shop_name", "brand": "brand"}

# A frequent-items sketch of this size overestimates a count by less than 0.2 % of all rows, and
# never underestimates it. So every item above 1 % is reported, and none below 0.55 %.
TRACKED_ITEMS = 1500
REPORTED_SHARE = 0.0075
# Merge sketches in two stages so that no single task receives a sketch from every other task.
MERGE_GROUPS = 512


def build_item_sketches(changes: DataFrame) -> DataFrame:
    """Return the change count and a frequent-items sketch per item kind and task group."""
    items = changes.select(
        *(col(name).cast("string").alias(kind) for kind, name in ITEM_COLUMNS.items())
    )
    return (
        items.unpivot([], list(ITEM_COLUMNS), "kind", "item")
        .withColumn("tasks", spark_partition_id() % MERGE_GROUPS)
        .groupBy("kind", "tasks")
        .agg(
            count("*").alias("total_rows"),
            expr(f"approx_top_k_accumulate(item, {TRACKED_ITEMS}) AS sketch"),
        )
    )


def frequent_items(sketches: DataFrame) -> DataFrame:
    return (
        sketches.selectExpr(
            "kind",
            "total_rows",
            f"inline(approx_top_k_estimate(sketch, {TRACKED_ITEMS}))",
        )
        .filter(
            col("item").isNotNull()
            & (col("count") >= col("total_rows") * REPORTED_SHARE)
        )
        .select("kind", "item", col("count").alias("estimated_rows"), "total_rows")
    )


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Consume the change log and return the products, shops and brands with about 1 % or more of its rows."""
    sketches = MergeOnReadTable(
        spark, f"{resolve_job_dir(spark, location)}/frequent_items", _merge_sketches
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.store({sketches: build_item_sketches(batch.rows)})

    consume(
        stream_input(spark, data_dir, "product_changes_log").select(
            *ITEM_COLUMNS.values()
        ),
        sketches,
        process_batch,
    )
    return frequent_items(sketches.merged())


def _merge_sketches(sketches: DataFrame) -> DataFrame:
    combined = expr(f"approx_top_k_combine(sketch, {TRACKED_ITEMS}) AS sketch")
    return sketches.groupBy("kind").agg(
        F.sum("total_rows").alias("total_rows"), combined
    )

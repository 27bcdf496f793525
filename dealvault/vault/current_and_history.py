"""SCD Type 4: an upserted current table and an append-only history table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from dealvault.functions.hashing import with_hashes
from dealvault.operators.joins import filter_new_keys
from dealvault.operators.picking import last_by
from dealvault.schemas import ATTRIBUTE_COLUMNS, PRODUCT_ID
from dealvault.session import run_concurrently, resolve_job_dir
from dealvault.sources.inputs import read_input
from dealvault.sources.merging import MergeOnReadTable
from dealvault.sources.tables import Layout, Table
from dealvault.vault.models import PRODUCT_VERSION_KEY
from dealvault.vault.staging import monthly_loads

COLUMNS = [
    "product_hash_key",
    PRODUCT_ID,
    "product_hash_diff",
    *ATTRIBUTE_COLUMNS,
    "load_date",
]
HISTORY_KEY = [PRODUCT_ID, "load_date", "product_hash_diff"]


class CurrentAndHistoryTables:
    """The SCD Type 4 tables. Both writes are idempotent, so rerunning a load recovers from a failure between them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.current = MergeOnReadTable(
            spark, f"{root}/product_current", _latest_per_product, Layout([PRODUCT_ID])
        )
        self.history = Table(spark, f"{root}/product_history", Layout(HISTORY_KEY))

    def apply(self, staged: DataFrame) -> None:
        rows = with_hashes(staged, *PRODUCT_VERSION_KEY).select(*COLUMNS)
        versions = last_by(rows, HISTORY_KEY, ATTRIBUTE_COLUMNS)
        write_tasks = [
            lambda: self.history.write(
                filter_new_keys(versions, self.history, HISTORY_KEY)
            ),
            lambda: self.current.write(
                rows.withColumn("first_load_date", col("load_date"))
            ),
        ]
        for pending_write in run_concurrently(self.spark, write_tasks):
            pending_write.commit()


def scd4_current_history_merge(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load staged rows into the current and history tables month by month, and return the current rows."""
    tables = CurrentAndHistoryTables(spark, resolve_job_dir(spark, location))
    staged = read_input(spark, data_dir, "stg_products")
    for load in [rows for _, rows, _ in monthly_loads(staged)] or [staged]:
        tables.apply(load)
    history_counts = (
        tables.history.read().groupBy(PRODUCT_ID).agg(count("*").alias("history_rows"))
    )
    return (
        tables.current.merged()
        .join(history_counts, PRODUCT_ID)
        .select(*COLUMNS, "first_load_date", "history_rows")
    )


def _latest_per_product(rows: DataFrame) -> DataFrame:
    return last_by(
        rows,
        [PRODUCT_ID],
        [*HISTORY_KEY, *ATTRIBUTE_COLUMNS],
        first_load_date=F.min("first_load_date"),
    )

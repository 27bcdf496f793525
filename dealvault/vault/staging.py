"""The staging table and its normalised views, which feed the vault and the marts."""

import logging
import time
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, substring

from dealvault.functions.hashing import (
    HASH_KEYS,
    HASHED_COLUMNS,
    STAGED_HASHES,
    vault_hash,
    with_hashes,
)
from dealvault.functions.times import instant, to_month_index, from_month_index
from dealvault.operators.joins import collect_bounded
from dealvault.operators.picking import last_by
from dealvault.schemas import (
    AMOUNT_TOTAL_TYPE,
    BUSINESS_COLUMNS,
    MEASURE_COLUMNS,
    LINK,
    PRODUCT_ID,
    STAGING_ORDER,
    STAGING_TYPES,
)
from dealvault.session import resolve_job_dir
from dealvault.sources.files import ImmutableFileStore
from dealvault.sources.inputs import read_input, read_landed
from dealvault.sources.tables import Layout, Load, Table, deal_layout, require_columns

log = logging.getLogger(__name__)

# Lineage columns of a staged CDC event; null for batch-loaded rows.
LINEAGE_TYPES = {
    "operation_type": "string",
    "change_timestamp": "timestamp_ntz",
    "partition_id": "bigint",
    "msg_offset": "bigint",
}
CALENDAR_MONTHS = 12 * 9999


def staging_table(spark: SparkSession, root: str) -> Table:
    return Table(spark, f"{root}/stg_products", deal_layout())


def retractions_table(spark: SparkSession, root: str) -> Table:
    """Return the table of hashes and load dates used to propagate retractions of wrongly staged rows to the vault."""
    return Table(spark, f"{root}/stg_withdrawals")


def get_deal_watermarks(staging: Table) -> dict[str, datetime]:
    """Return the watermark of each deal loaded from the source: the time up to which that load covers its changes."""
    return {
        deal: datetime.fromisoformat(watermark)
        for deal, watermark in staging.progress.get("marks", {}).items()
    }


def build_watermark_progress(
    staging: Table, deals: Iterable[str], watermark: datetime
) -> dict:
    """Build the progress metadata that a source load commits with its rows, read by ``get_deal_watermarks``."""
    return {
        "marks": staging.progress.get("marks", {})
        | dict.fromkeys(deals, watermark.isoformat())
    }


def prepare_staging_rows(rows: DataFrame) -> DataFrame:
    """Validate rows against the staging schema and add the hash and lineage columns."""
    require_columns(rows, STAGING_TYPES, "the staging schema")
    input_columns = set(rows.columns)
    lineage_columns = (
        (col(name) if name in input_columns else lit(None)).cast(data_type).alias(name)
        for name, data_type in LINEAGE_TYPES.items()
    )
    return rows.select(
        *STAGING_TYPES, *map(vault_hash, STAGED_HASHES), *lineage_columns
    )


def bulk_load(rows: DataFrame, staging: Table, **progress: object) -> Load:
    """Append rows to staging atomically. If any write fails, the error is raised and nothing is committed."""
    start_time = time.monotonic()
    load = staging.append(prepare_staging_rows(rows), **progress)
    elapsed = time.monotonic() - start_time
    log.info(
        "staged %d rows in %.1f s (%.0f rows/s)",
        load.row_count,
        elapsed,
        load.row_count / elapsed,
    )
    return load


def bootstrap_staging(data_dir: str, staging: Table) -> None:
    """Initialise a missing staging table with the rows staged by earlier runs, if any."""
    if not staging.exists:
        bulk_load(
            read_landed(staging.spark, data_dir, "stg_products", optional=True), staging
        )


def preserve_landed_rows(root: str, staging: Table) -> None:
    """Bootstrap staging from any landed rows in ``root``, which the staging table would otherwise shadow."""
    if ImmutableFileStore(staging.spark, root).names("stg_products.parquet"):
        bootstrap_staging(root, staging)


def product_versions(staged: DataFrame) -> DataFrame:
    """Deduplicate staged rows on their business columns, across deals and loads."""
    return _latest_load(
        staged, BUSINESS_COLUMNS, ["product_hash_key", "product_hash_diff"]
    )


def product_deal_pairs(staged: DataFrame) -> DataFrame:
    """Return one row per product-deal pair."""
    return _latest_load(staged, LINK, HASH_KEYS)


def get_latest_staged(
    staged: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key, ordered by load date, then product_hash_diff, then the business columns."""
    return last_by(
        with_hashes(staged, "product_hash_diff"), keys, STAGING_ORDER, **aggregates
    )


def get_latest_attributes(
    staged: DataFrame, *attributes: str, per: Sequence[str] = ()
) -> DataFrame:
    """Return the given attributes from each product's latest staged row, across all deals.

    Only the required columns are read: rows that tie on product_hash_diff have equal hashed
    columns, and a later sort column cannot affect the values selected for earlier ones.
    """
    hashed_columns = HASHED_COLUMNS["product_hash_diff"]
    last_index = max(
        (
            BUSINESS_COLUMNS.index(name)
            for name in attributes
            if name not in hashed_columns
        ),
        default=0,
    )
    order_by = ["load_date", "product_hash_diff", *BUSINESS_COLUMNS[1 : last_index + 1]]
    rows = with_hashes(staged, "product_hash_diff").select(
        PRODUCT_ID, *per, *dict.fromkeys([*order_by, *attributes])
    )
    return last_by(rows, [PRODUCT_ID, *per], order_by).select(
        PRODUCT_ID, *per, *attributes
    )


def get_latest_measures(staged: DataFrame) -> DataFrame:
    """Return the latest staged revenue and quantity for each product, deal and sales month.

    Measures are month-to-date totals, so summing across versions would overcount sales.
    """
    measures = staged.select(*LINK, *MEASURE_COLUMNS, "load_date")
    return last_by(
        measures, [*LINK, "sale_month"], ["load_date", "quantity", "revenue"]
    ).drop("load_date")


def monthly_loads(staged: DataFrame) -> Iterator[tuple[str, DataFrame, DataFrame]]:
    """Yield (yyyy-MM, the month's rows, all rows up to month end) for each month with loads, in order."""
    load_date = col("load_date")
    months = collect_bounded(
        staged.groupBy(to_month_index(load_date)).agg(F.max(load_date)),
        CALENDAR_MONTHS,
        "load months",
    )
    for month_index, last_load_date in sorted(months):
        month_start = from_month_index(month_index)
        rows_to_date = staged.filter(load_date <= instant(last_load_date))
        yield month_start.isoformat()[:7], rows_to_date.filter(
            load_date >= instant(month_start)
        ), rows_to_date


def materialize_monthly_loads(
    staged: DataFrame,
) -> Iterator[tuple[str, DataFrame, DataFrame]]:
    """Yield (yyyy-MM, the month's rows, rows from earlier months) for each month in ``monthly_loads``.

    Intended for runs that scan all columns repeatedly. Rows are first copied to a table partitioned by month,
    so runs can prune later months, with at least one file per core regardless of the input file layout.
    """
    spark = staged.sparkSession
    month = substring(col("load_date").cast("date").cast("string"), 1, 7)
    table = Table(
        spark,
        f"{resolve_job_dir(spark, None)}/monthly_loads",
        Layout([PRODUCT_ID], "month", rebalance=False),
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, staged.rdd.getNumPartitions()
    )
    repartitioned = staged.repartition(
        num_partitions, PRODUCT_ID, "price", "revenue", "load_date"
    )
    table.append(repartitioned.withColumn("month", month))
    rows = table.read()
    for label, _, _ in monthly_loads(staged):
        yield label, rows.filter(col("month") == label).drop("month"), rows.filter(
            col("month") < label
        ).drop("month")


def staging_hash_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three hash keys and two hash diffs of every staged row."""
    staged = read_input(spark, data_dir, "stg_products")
    return staged.select(*LINK, "load_date", *map(vault_hash, HASHED_COLUMNS))


def stg_product_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged product versions, deduplicated across deals and loads."""
    return product_versions(read_input(spark, data_dir, "stg_products"))


def stg_product_deal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product-deal pairs in staging."""
    return product_deal_pairs(read_input(spark, data_dir, "stg_products"))


def staging_bulk_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append rows to the staging table in ``location`` and return control totals per deal."""
    staging = staging_table(spark, resolve_job_dir(spark, location))
    bulk_load(read_landed(spark, data_dir, "stg_products"), staging)
    link_totals = (
        staging.read()
        .groupBy("deal_name", PRODUCT_ID, "product_deal_hash_key")
        .agg(
            count("*").alias("rows"),
            F.min("load_date").alias("first"),
            F.max("load_date").alias("last"),
            F.sum("revenue").alias("revenue"),
        )
    )
    return link_totals.groupBy("deal_name").agg(
        F.sum("rows").alias("row_count"),
        count("*").alias("products"),
        F.min("first").alias("first_load_date"),
        F.max("last").alias("last_load_date"),
        F.sum("revenue").cast(AMOUNT_TOTAL_TYPE).alias("revenue_total"),
        bit_xor("product_deal_hash_key").alias("link_xor"),
    )


def _latest_load(
    staged: DataFrame, keys: Sequence[str], hashes: Sequence[str]
) -> DataFrame:
    """Take the maximum load date and record source per key independently, computing hashes after aggregation."""
    aggregates = (F.max(name).alias(name) for name in ("load_date", "record_source"))
    return (
        staged.groupBy(*keys)
        .agg(*aggregates)
        .select(*keys, *map(vault_hash, hashes), "load_date", "record_source")
    )

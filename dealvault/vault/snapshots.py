"""Point-in-time (PIT) snapshots of the warehouse."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, coalesce, col, inline, struct, when

from dealvault.functions.hashing import vault_hash, with_hashes
from dealvault.functions.times import HIGH_DATE, instant, list_month_starts
from dealvault.schemas import ATTRIBUTE_COLUMNS, LINK, PRODUCT_ID, STAGING_ORDER
from dealvault.session import resolve_job_dir
from dealvault.sources.inputs import read_input
from dealvault.sources.tables import Layout, Table


def products_as_of(staged: DataFrame, as_of: datetime) -> DataFrame:
    """Return each product's latest attributes loaded at or before ``as_of``, with their validity interval."""
    next_load_date = F.min(when(col("load_date") > instant(as_of), col("load_date")))
    products = (
        with_hashes(staged, "product_hash_diff")
        .groupBy(PRODUCT_ID)
        .agg(
            _latest_as_of(struct(*STAGING_ORDER), as_of).alias("known"),
            coalesce(next_load_date, instant(HIGH_DATE)).alias("valid_to"),
        )
    )
    return products.filter(col("known").isNotNull()).select(
        PRODUCT_ID,
        *(f"known.{name}" for name in ("product_hash_diff", *ATTRIBUTE_COLUMNS)),
        col("known.load_date").alias("valid_from"),
        "valid_to",
    )


def build_pit_table(staged: DataFrame, snapshot_times: Sequence[datetime]) -> DataFrame:
    """Return the load dates of the satellite rows in effect for each snapshot time and link.

    Links and products are each aggregated to one row covering all snapshots, which avoids a
    range join and a many-to-many join between a product's versions and its links.
    """

    def latest_per_snapshot(value: Column) -> Column:
        return array(*(_latest_as_of(value, as_of) for as_of in snapshot_times))

    links = staged.groupBy(*LINK).agg(
        latest_per_snapshot(col("load_date")).alias("revenue_load_date")
    )
    products = (
        with_hashes(staged, "product_hash_diff")
        .groupBy(PRODUCT_ID)
        .agg(
            latest_per_snapshot(struct("load_date", "product_hash_diff")).alias(
                "version"
            )
        )
    )
    times = array(*map(instant, snapshot_times)).alias("snapshot_time")
    keys = ["product_deal_hash_key", "product_hash_key"]
    return (
        links.join(products, PRODUCT_ID)
        .select(
            *map(vault_hash, keys),
            arrays_zip(times, "revenue_load_date", "version").alias("snapshots"),
        )
        .select(*keys, inline("snapshots"))
        .filter(col("revenue_load_date").isNotNull())
        .select(
            "snapshot_time",
            *keys,
            "revenue_load_date",
            col("version.load_date").alias("product_load_date"),
            "version.product_hash_diff",
        )
    )


def history_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 3, 15)
) -> DataFrame:
    """Return a snapshot of all products as of the given time."""
    return products_as_of(read_input(spark, data_dir, "stg_products"), as_of)


def pit_monthly_snapshots(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    start: datetime = datetime(2024, 11, 1),
    end: datetime = datetime(2025, 6, 1),
) -> DataFrame:
    """Write the point-in-time table for the beginning of every month from ``start`` to ``end``."""
    layout = Layout(["snapshot_time", "product_deal_hash_key"])
    table = Table(spark, f"{resolve_job_dir(spark, location)}/pit_product_deal", layout)
    table.replace(
        build_pit_table(
            read_input(spark, data_dir, "stg_products"), list_month_starts(start, end)
        )
    )
    return table.read()


def _latest_as_of(value: Column, as_of: datetime) -> Column:
    return F.max(when(col("load_date") <= instant(as_of), value))

"""Current-version queries and monthly partitioning for the versioned source table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, year

from dealvault.operators.picking import last_by
from dealvault.schemas import AMOUNT_TOTAL_TYPE, BUSINESS_COLUMNS, PRODUCT_ID
from dealvault.session import resolve_job_dir
from dealvault.sources.inputs import read_input
from dealvault.sources.tables import Layout, Table

VERSION_ORDER = ["updated_at", *BUSINESS_COLUMNS]
MONTHLY_LAYOUT = Layout([PRODUCT_ID], "yyyymm")


def get_current_versions(products: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest row per product by updated_at, breaking ties on the business columns."""
    return last_by(
        products.select(*BUSINESS_COLUMNS, "updated_at"),
        [PRODUCT_ID],
        VERSION_ORDER,
        **aggregates,
    )


def read_current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_versions(read_input(spark, data_dir, "products"))


def latest_product_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each product, with its row count in the source."""
    return get_current_versions(
        read_input(spark, data_dir, "products"), stored_rows=count("*")
    )


def store_by_month(
    products: DataFrame, table: Table, months: Sequence[int] | None = None
) -> None:
    """Write the latest version per product and month, overwriting all partitions or only ``months``.

    Months use the yyyymm format. If ``months`` is given, other partitions are left unchanged.
    """
    month = (year("updated_at") * 100 + F.month("updated_at")).alias("yyyymm")
    versions = products.select(*BUSINESS_COLUMNS, "updated_at", "created_at", month)
    if months is not None:
        versions = versions.filter(col("yyyymm").isin(list(months)))
    latest_versions = last_by(
        versions, ["yyyymm", PRODUCT_ID], VERSION_ORDER, stored_rows=count("*")
    )
    table.replace(latest_versions, months)


def source_month_partitions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Partition the source by update month and return row counts and totals per partition."""
    table = Table(
        spark, f"{resolve_job_dir(spark, location)}/products_by_month", MONTHLY_LAYOUT
    )
    store_by_month(read_input(spark, data_dir, "products"), table)
    return (
        table.read()
        .groupBy("yyyymm")
        .agg(
            F.sum("stored_rows").alias("rows_before"),
            count("*").alias("rows_after"),
            F.sum("revenue").cast(AMOUNT_TOTAL_TYPE).alias("revenue_total"),
            F.sum("quantity").alias("quantity_total"),
        )
    )

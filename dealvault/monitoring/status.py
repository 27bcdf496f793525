"""Monitoring of table row counts, data freshness and load volume anomalies."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, explode, lit, sequence, when

from dealvault.schemas import CHANGE_FEED, LINK, PRODUCT_ID
from dealvault.session import materialize
from dealvault.sources.inputs import read_input
from dealvault.vault.models import HUB_DEAL, HUB_PRODUCT, LINK_PRODUCT_DEAL

TIME_COLUMNS = {"products": "updated_at", "product_changes_log": "change_timestamp"}
BUSINESS_KEYS = {
    HUB_PRODUCT.name: [PRODUCT_ID],
    HUB_DEAL.name: ["deal_name"],
    LINK_PRODUCT_DEAL.name: LINK,
}

BASELINE_DAYS = 7
ALERT_FACTOR = 3


def warehouse_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and latest timestamp of the source, change log, staging, both hubs and the link."""
    link_stats = materialize(
        read_input(spark, data_dir, "stg_products")
        .groupBy(*LINK)
        .agg(
            count("*").alias("rows"),
            F.min("load_date").alias("first"),
            F.max("load_date").alias("last"),
        )
    )
    tables = {
        name: read_input(spark, data_dir, name).select(lit(1), time_col)
        for name, time_col in TIME_COLUMNS.items()
    }
    tables["stg_products"] = link_stats.select("rows", "last")
    for name, keys in BUSINESS_KEYS.items():
        tables[name] = link_stats.groupBy(*keys).agg(lit(1), F.min("first")).drop(*keys)
    summaries = (
        df.toDF("rows", "time").selectExpr(
            f"'{name}' AS table_name",
            "coalesce(sum(rows), 0) AS row_count",
            "max(time) AS newest",
        )
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, summaries)


def deal_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staged row counts and the first and last load dates per deal and record source."""
    return (
        read_input(spark, data_dir, "stg_products")
        .groupBy("deal_name", "record_source")
        .agg(
            count("*").alias("row_count"),
            F.min("load_date").alias("first_load_date"),
            F.max("load_date").alias("last_load_date"),
        )
    )


def load_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days when a deal's staged change volume spikes or drops relative to the prior 7-day average."""
    changes = read_input(spark, data_dir, "stg_products").filter(
        col("record_source") == CHANGE_FEED
    )
    daily_counts = changes.groupBy(
        "deal_name", col("load_date").cast("date").alias("day")
    ).count()
    last_day = daily_counts.select(F.max("day")).scalar()
    # Explode each daily count over the following week to build the baseline. This also fills in days with no rows.
    day_offset = col("days_later")
    row_count = col("count")
    volumes = (
        daily_counts.withColumn(
            "first_day", F.min("day").over(Window.partitionBy("deal_name"))
        )
        .withColumn("days_later", explode(sequence(lit(0), lit(BASELINE_DAYS))))
        .withColumn("load_day", date_add("day", day_offset))
        .filter(col("load_day").between(date_add("first_day", BASELINE_DAYS), last_day))
        .groupBy("deal_name", "load_day")
        .agg(
            F.sum(when(day_offset == 0, row_count).otherwise(0)).alias("day_rows"),
            F.sum(when(day_offset > 0, row_count).otherwise(0)).alias("prior_rows"),
        )
    )
    projected_weekly_rows = col("day_rows") * BASELINE_DAYS
    baseline_rows = col("prior_rows")
    alert = when(projected_weekly_rows > baseline_rows * ALERT_FACTOR, "spike").when(
        projected_weekly_rows * ALERT_FACTOR < baseline_rows, "drop"
    )
    return volumes.withColumn("alert", alert).filter(
        (baseline_rows >= BASELINE_DAYS) & col("alert").isNotNull()
    )

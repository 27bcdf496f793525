"""Reconciliation of the change log with the source to backfill changes that CDC missed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    struct,
    timestamp_add,
    when,
)

from dealvault.functions.times import instant, now
from dealvault.operators.picking import last_by
from dealvault.schemas import (
    BUSINESS_COLUMNS,
    DELETE_OPERATION,
    LOG_ORDER,
    OPERATIONS,
    PRODUCT_ID,
)
from dealvault.session import resolve_job_dir
from dealvault.sources.files import ImmutableFileStore
from dealvault.sources.inputs import read_input
from dealvault.sources.products import get_current_versions
from dealvault.sources.tables import Layout, Table

CHANGE_LOG_TABLE = "product_changes_log"


def find_missed_changes(
    products: DataFrame, changes: DataFrame, time: datetime
) -> DataFrame:
    """Return the log rows needed to reconcile each product's latest logged state with the source.

    A logged delete is kept unless the source has a later version. Each correction is timestamped at the later
    of ``time`` and one second after the row it corrects, so it is always the product's latest change.
    """
    latest_changes = last_by(
        changes.filter(col("operation_type").isin(OPERATIONS)), [PRODUCT_ID], LOG_ORDER
    )
    logged = latest_changes.select(
        PRODUCT_ID,
        struct(*BUSINESS_COLUMNS).alias("logged"),
        "operation_type",
        "change_timestamp",
    )
    current = get_current_versions(products).select(
        PRODUCT_ID, struct(*BUSINESS_COLUMNS).alias("current"), "updated_at"
    )
    is_active = col("operation_type") != DELETE_OPERATION
    logged_at = col("change_timestamp")
    operation = (
        when(is_active & isnull("current"), DELETE_OPERATION)
        .when(is_active & (col("current") != col("logged")), "u")
        .when(isnull("logged") | (~is_active & (logged_at < col("updated_at"))), "c")
    )
    correction_columns = {
        "content": coalesce("current", "logged"),
        "operation_type": operation,
        "change_timestamp": greatest(
            instant(time), timestamp_add("SECOND", lit(1), logged_at)
        ),
    }
    corrections = (
        current.join(logged, PRODUCT_ID, "full")
        .withColumns(correction_columns)
        .filter("operation_type IS NOT NULL")
    )
    return corrections.select("content.*", "operation_type", "change_timestamp")


def source_resync(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    time: datetime | None = None,
) -> DataFrame:
    """Append missed creates, updates and deletes to the change log and return the appended rows.

    ``time`` defaults to the current time. If ``location`` has no change log, it is seeded from ``data_dir``.
    """
    root = resolve_job_dir(spark, location)
    log_table = Table(spark, f"{root}/{CHANGE_LOG_TABLE}", Layout(["change_timestamp"]))
    if not log_table.exists and not ImmutableFileStore(spark, root).names(
        f"{CHANGE_LOG_TABLE}.parquet"
    ):
        log_table.append(read_input(spark, data_dir, CHANGE_LOG_TABLE))
    version = log_table.version
    products = read_input(spark, data_dir, "products")
    log_table.append(
        find_missed_changes(
            products, read_input(spark, root, CHANGE_LOG_TABLE), time or now()
        )
    )
    return log_table.read(after=version)

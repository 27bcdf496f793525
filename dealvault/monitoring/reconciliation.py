"""Reconciliation of the change log and staging against the source."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    timestamp_add,
    when,
)

from dealvault.functions.hashing import content_digest, vault_hash
from dealvault.functions.times import reverse_time_sort_key, instant
from dealvault.operators.sequences import with_window_columns, preceding_min
from dealvault.rules.book import RuleBook
from dealvault.rules.predicates import Dialect
from dealvault.schemas import BUSINESS_COLUMNS, LINK, PRODUCT_ID, UPSERT_OPERATIONS
from dealvault.sources.inputs import read_input
from dealvault.sources.products import get_current_versions
from dealvault.vault.staging import get_latest_staged

MAX_CAPTURE_LAG_SECONDS = 60


def with_capture_times(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each distinct source version with ``logged_at``, the next time its content was logged, or null.

    Both tables are unioned and windowed by content digest in reverse time order. A join would fan out,
    matching every re-insert of an unchanged row with all of its log rows.
    """
    digest = content_digest().alias("content")
    versions = products.select(
        PRODUCT_ID,
        digest,
        col("updated_at").alias("time"),
        vault_hash("product_hash_diff"),
    )
    upserts = changes.filter(col("operation_type").isin(UPSERT_OPERATIONS))
    events = (
        versions.union(
            upserts.select(PRODUCT_ID, digest, "change_timestamp", lit(None))
        )
        .groupBy(PRODUCT_ID, "content", "time")
        .agg(
            F.max("product_hash_diff").alias("product_hash_diff"),
            F.max(when(col("product_hash_diff").isNull(), col("time"))).alias("logged"),
            reverse_time_sort_key(col("time")).alias("countdown"),
        )
    )
    return (
        with_window_columns(
            events,
            ["content"],
            ["countdown"],
            logged_later=preceding_min(col("logged")),
        )
        .filter(col("product_hash_diff").isNotNull())
        .select(
            PRODUCT_ID,
            col("time").alias("updated_at"),
            "product_hash_diff",
            coalesce("logged", "logged_later").alias("logged_at"),
        )
    )


def capture_gap_audit(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2025, 4, 1)
) -> DataFrame:
    """Return source versions from ``since`` onwards that CDC missed or logged more than a minute late."""
    products = read_input(spark, data_dir, "products").filter(
        col("updated_at") >= instant(since)
    )
    changes = read_input(spark, data_dir, "product_changes_log").filter(
        col("change_timestamp") >= instant(since)
    )
    logged_at = col("logged_at")
    deadline = timestamp_add("SECOND", lit(MAX_CAPTURE_LAG_SECONDS), "updated_at")
    gap_type = when(logged_at.isNull(), "missed").when(logged_at > deadline, "late")
    return (
        with_capture_times(products, changes)
        .withColumn("verdict", gap_type)
        .filter(col("verdict").isNotNull())
    )


def source_staging_reconciliation(
    spark: SparkSession, data_dir: str, cut_off: datetime = datetime(2025, 5, 4)
) -> DataFrame:
    """Compare staging with the source, counting in-sync, stale, missing and extra products per loaded deal."""
    rule_book = RuleBook.read(spark, data_dir)
    products = read_input(spark, data_dir, "products").filter(
        col("updated_at") < instant(cut_off)
    )
    staged = read_input(spark, data_dir, "stg_products").filter(
        col("load_date") < instant(cut_off)
    )
    current_products = get_current_versions(products).withColumn(
        "wanted", content_digest()
    )
    expected_links = rule_book.tag(current_products, Dialect.BATCH).select(
        *LINK, "wanted"
    )
    staged_links = get_latest_staged(
        staged.select(*BUSINESS_COLUMNS, "deal_name", "load_date"), LINK
    )
    expected_digest = col("wanted")
    staged_digest = col("stored")
    return (
        expected_links.join(
            staged_links.select(*LINK, content_digest().alias("stored")), LINK, "full"
        )
        .groupBy("deal_name")
        .agg(
            count(expected_digest).alias("expected"),
            count_if(expected_digest == staged_digest).alias("in_sync"),
            count_if(expected_digest != staged_digest).alias("stale"),
            count_if(staged_digest.isNull()).alias("missing"),
            count_if(expected_digest.isNull()).alias("extra"),
        )
        .filter(
            expr("in_sync + stale + extra > 0")
            & array_contains(rule_book.names(), col("deal_name"))
        )
    )

"""Cut over from the initial load to CDC without gaps or duplicates."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from dealvault.functions.times import instant, now
from dealvault.operators.joins import lookup, semi_join
from dealvault.plans.change_flow import sync
from dealvault.plans.onboarding import onboard_deals
from dealvault.rules.book import RuleBook
from dealvault.schemas import (
    BUSINESS_COLUMNS,
    CHANGE_FEED,
    INITIAL_LOAD,
    LINK,
    PRODUCT_ID,
    UPSERT_OPERATIONS,
)
from dealvault.session import ObservedMetrics, resolve_job_dir, materialize
from dealvault.sources.inputs import read_input
from dealvault.sources.tables import Layout, Table
from dealvault.vault.models import LINK_PRODUCT_DEAL
from dealvault.vault.staging import preserve_landed_rows
from dealvault.vault.warehouse import Warehouse

log = logging.getLogger(__name__)


def build_handover_feed(
    products_df: DataFrame,
    changes_df: DataFrame,
    feed: Table,
    mark: datetime,
    capture_from: datetime,
) -> None:
    """Overwrite ``feed`` with source rows up to the watermark ``mark`` and changes since ``capture_from``.

    Capture starts early to avoid a gap. Changes captured up to the watermark are dropped if they
    duplicate a source row's content. The watermark and the dropped count are committed with the rows.
    """
    if capture_from > mark:
        raise ValueError(
            "capture must start at or before the mark, or changes in between are lost"
        )
    change_time = col("change_time")
    initial_df = _to_feed_rows(products_df, INITIAL_LOAD, "updated_at").filter(
        change_time <= instant(mark)
    )
    upserts_df = changes_df.filter(col("operation_type").isin(UPSERT_OPERATIONS))
    cdc_df = _to_feed_rows(upserts_df, CHANGE_FEED, "change_timestamp")

    overlap_df = cdc_df.filter(
        change_time.between(instant(capture_from), instant(mark))
    )
    content = struct(*BUSINESS_COLUMNS).alias("content")
    candidates_df = semi_join(
        initial_df, overlap_df.select(PRODUCT_ID, "price", "revenue")
    )
    duplicate_flags_df = candidates_df.select(
        content, lit(True).alias("doubled")
    ).distinct()
    metrics = ObservedMetrics(dropped=count("doubled"))
    overlap_df = materialize(
        metrics.watch(
            lookup(
                overlap_df.distinct().select("*", content),
                duplicate_flags_df,
                ["content"],
            )
        )
    )
    unmatched_df = overlap_df.filter(col("doubled").isNull()).select(
        *initial_df.columns
    )

    feed_df = (
        initial_df.union(cdc_df.filter(change_time > instant(mark)))
        .union(unmatched_df)
        .distinct()
    )
    dropped_count = metrics["dropped"] or 0
    feed.write_replacement(feed_df).commit(
        handover_mark=mark.isoformat(), overlap_dropped=dropped_count
    )
    log.info(
        "handed over at %s; dropped %d of %d overlapping rows",
        mark,
        dropped_count,
        metrics.rows,
    )


def initial_to_cdc_handover(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    mark: datetime = datetime(2025, 4, 15),
    capture_from: datetime = datetime(2025, 4, 14),
) -> DataFrame:
    """Combine the initial load and CDC at the watermark ``mark``, and return the resulting feed."""
    feed = Table(
        spark, f"{resolve_job_dir(spark, location)}/product_feed", Layout([PRODUCT_ID])
    )
    products_df, changes_df = (
        read_input(spark, data_dir, name)
        for name in ("products", "product_changes_log")
    )
    build_handover_feed(products_df, changes_df, feed, mark, capture_from)
    return feed.read()


def warehouse_go_live(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    mark: datetime | None = None,
) -> DataFrame:
    """Load all deals up to a watermark, cut over to CDC, and return each link's row counts by source.

    ``mark`` defaults to the current time. The consumer drops earlier changes that the initial load
    has already staged.
    """
    warehouse = Warehouse(spark, resolve_job_dir(spark, location))
    rule_book = RuleBook.read(spark, data_dir)
    mark = mark or now()
    products_df = read_input(spark, data_dir, "products").filter(
        col("updated_at") <= instant(mark)
    )
    preserve_landed_rows(warehouse.root, warehouse.staging)
    onboard_deals(warehouse, products_df, rule_book, mark, also=rule_book.deals)
    consumer = sync(warehouse, data_dir)
    warehouse.verify()

    link_key = "product_deal_hash_key"
    record_source = col("record_source")
    records_df = warehouse.staging.read().select(
        link_key, *LINK, record_source, "load_date"
    )
    if consumer.overlap.exists:
        records_df = records_df.unionByName(
            consumer.overlap.read().select(link_key, *LINK), allowMissingColumns=True
        )
    link_stats_df = records_df.groupBy(link_key, *LINK).agg(
        count_if(record_source == INITIAL_LOAD).alias("initial_rows"),
        count_if(record_source == CHANGE_FEED).alias("cdc_rows"),
        count_if(record_source.isNull()).alias("overlap_dropped"),
        F.max("load_date").alias("last_load_date"),
    )
    return link_stats_df.join(warehouse.read(LINK_PRODUCT_DEAL), link_key, "left_semi")


def _to_feed_rows(df: DataFrame, record_source: str, time_column: str) -> DataFrame:
    return df.select(
        *BUSINESS_COLUMNS,
        lit(record_source).alias("record_source"),
        col(time_column).alias("change_time"),
    )

"""CDC delivery audits: out-of-order changes, changes lost to deduplication, and latency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, percentile_approx, struct, when

from dealvault.cdc.messages import (
    ACCEPTED_STATUSES,
    UPSERT,
    deduplicate_messages,
    has_status,
    read_decoded,
)
from dealvault.functions.hashing import content_digest
from dealvault.functions.times import millis_between
from dealvault.operators.joins import lookup
from dealvault.operators.sequences import with_window_columns, preceding_max, lag_struct
from dealvault.schemas import ARRIVAL_ORDER, FINGERPRINT_COLUMNS, MESSAGE_ID, PRODUCT_ID

LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
LATE_THRESHOLD_MS = 5 * 60 * 1000


def cdc_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes that arrived after a newer change to the same product and would overwrite it."""
    accepted = read_decoded(spark, data_dir).filter(has_status(*ACCEPTED_STATUSES))
    changes = deduplicate_messages(accepted, PRODUCT_ID, "op", "change_time")
    change_time = col("change_time")
    max_seen_time = col("newest_seen")
    return (
        with_window_columns(
            changes, [PRODUCT_ID], ARRIVAL_ORDER, newest_seen=preceding_max(change_time)
        )
        .filter(change_time < max_seen_time)
        .select(
            *MESSAGE_ID,
            PRODUCT_ID,
            "op",
            change_time,
            max_seen_time,
            millis_between(change_time, max_seen_time).alias("behind_ms"),
        )
    )


def cdc_suppressed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return real changes that fingerprint deduplication drops, such as a price reverting to an earlier value."""
    decoded = read_decoded(spark, data_dir).filter(has_status(UPSERT))
    upserts = deduplicate_messages(
        decoded, *FINGERPRINT_COLUMNS, content_digest().alias("content")
    )
    upserts = with_window_columns(
        upserts,
        [PRODUCT_ID],
        ARRIVAL_ORDER,
        before=lag_struct(*FINGERPRINT_COLUMNS, "content"),
    )
    arrival_key = struct(*ARRIVAL_ORDER)
    duplicate_fingerprints = (
        upserts.groupBy(*FINGERPRINT_COLUMNS)
        .agg(F.min(arrival_key).alias("first"), count("*").alias("upserts"))
        .filter(col("upserts") > 1)
    )
    content_changes = upserts.filter(col("content") != col("before.content"))
    same_fingerprint = struct(*FINGERPRINT_COLUMNS) == col("before").dropFields(
        "content"
    )
    return (
        lookup(content_changes, duplicate_fingerprints, FINGERPRINT_COLUMNS, "inner")
        .filter(arrival_key > col("first"))
        .select(
            *MESSAGE_ID,
            PRODUCT_ID,
            when(same_fingerprint, "unwatched_field")
            .otherwise("reverted")
            .alias("cause"),
            "price",
            col("before.price").alias("previous_price"),
            col("first.msg_timestamp").alias("first_seen"),
        )
    )


def approx_cdc_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily percentiles of change-to-arrival latency, with at most 0.1% rank error."""
    accepted = read_decoded(spark, data_dir).filter(has_status(*ACCEPTED_STATUSES))
    latency_ms = millis_between(col("change_time"), col("msg_timestamp")).alias("delay")
    quantiles = percentile_approx("delay", list(LATENCY_QUANTILES.values()), 1000)
    return (
        deduplicate_messages(accepted, latency_ms)
        .groupBy(col("msg_timestamp").cast("date").alias("arrival_date"))
        .agg(
            count("*").alias("messages"),
            F.max("delay").alias("max_ms"),
            count_if(col("delay") > LATE_THRESHOLD_MS).alias("over_five_minutes"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(LATENCY_QUANTILES)
            ),
        )
    )

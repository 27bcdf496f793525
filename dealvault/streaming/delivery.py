"""Reconcile the change log with the CDC topic, which should deliver each change exactly once."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from dealvault.cdc.messages import (
    ACCEPTED_STATUSES,
    decode,
    deduplicate_messages,
    has_status,
)
from dealvault.functions.times import instant
from dealvault.schemas import OPERATIONS, PRODUCT_ID
from dealvault.session import run_concurrently, resolve_job_dir
from dealvault.sources.inputs import stream_input
from dealvault.sources.tables import Layout, Table
from dealvault.streaming.batches import MicroBatch, consume, consume_messages

CHANGE_KEY = [PRODUCT_ID, "change_time", "operation_type"]


def find_delivery_mismatches(logged: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return the changes whose logged and delivered counts differ."""
    log_count = col("log_rows")
    message_count = col("messages")
    mismatch_type = (
        when(log_count == 0, "unlogged")
        .when(message_count < log_count, "lost")
        .otherwise("repeated")
    )
    return (
        logged.withColumn("in_log", lit(True))
        .unionByName(delivered.withColumn("in_log", lit(False)))
        .groupBy(*CHANGE_KEY)
        .agg(
            count_if("in_log").alias("log_rows"),
            count_if(~col("in_log")).alias("messages"),
        )
        .filter(log_count != message_count)
        .withColumn("verdict", mismatch_type)
    )


def cdc_delivery_audit(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    since: datetime = datetime(2025, 5, 1),
) -> DataFrame:
    """Return the changes at or after ``since`` that were lost, duplicated or never logged.

    Each stream independently writes its change keys to a table, so a message counts however late it arrives.
    """
    root = resolve_job_dir(spark, location)
    logged = Table(spark, f"{root}/logged_changes", Layout(["change_time"]))
    delivered = Table(spark, f"{root}/delivered_changes", Layout(["change_time"]))
    in_scope = (col("change_time") >= instant(since)) & col("operation_type").isin(
        OPERATIONS
    )

    def process_log_batch(batch: MicroBatch) -> None:
        batch.store({logged: batch.rows})

    def process_message_batch(batch: MicroBatch) -> None:
        accepted = (
            decode(batch.rows)
            .filter(has_status(*ACCEPTED_STATUSES))
            .withColumnRenamed("op", "operation_type")
        )
        batch.store(
            {
                delivered: deduplicate_messages(
                    accepted.filter(in_scope), *CHANGE_KEY
                ).select(*CHANGE_KEY)
            }
        )

    change_log = stream_input(spark, data_dir, "product_changes_log").withColumnRenamed(
        "change_timestamp", "change_time"
    )
    consume_log = partial(
        consume,
        change_log.filter(in_scope).select(*CHANGE_KEY),
        logged,
        process_log_batch,
    )
    consume_topic = partial(
        consume_messages,
        stream_input(spark, data_dir, "cdc_messages"),
        delivered,
        process_message_batch,
    )
    run_concurrently(spark, [consume_log, consume_topic])
    return find_delivery_mismatches(logged.read(), delivered.read())

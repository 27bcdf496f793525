"""Change log polling and publishing to the CDC topic."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    lit,
    max_by,
    pmod,
    struct,
    to_json,
)

from dealvault.cdc.messages import decode
from dealvault.functions.times import instant, to_epoch_millis
from dealvault.operators.columns import ensure_min_partitions
from dealvault.operators.joins import lookup
from dealvault.operators.sequences import with_window_columns_allow_ties, position
from dealvault.schemas import (
    BUSINESS_COLUMNS,
    LOG_ORDER,
    MESSAGE_ID,
    OPERATIONS,
    PRODUCT_ID,
)
from dealvault.session import ObservedMetrics, resolve_job_dir
from dealvault.sources.inputs import TOPIC_PARTITIONS, read_input, stream_files
from dealvault.sources.tables import Layout, Table

logger = logging.getLogger(__name__)

POLL_ROWS = 1000


class Topic:
    """A directory of keyed JSON messages that emulates the CDC topic.

    Each partition's next offset and the polling watermark are committed together with the messages.
    """

    def __init__(
        self, spark: SparkSession, path: str, partitions: int = TOPIC_PARTITIONS
    ):
        self.table = Table(spark, path, Layout(MESSAGE_ID, streamed=True))
        self.partitions = partitions

    def publish(self, changes: DataFrame, **progress: object) -> None:
        """Append one flat message per change, assigning contiguous offsets per partition in log order."""
        checkpoint = self.table.progress
        offsets = checkpoint.get("next_offsets", [0] * self.partitions)
        changes = changes.withColumn(
            "partition_id", pmod(PRODUCT_ID, lit(self.partitions))
        )
        millis = to_epoch_millis(col("change_timestamp")).alias("change_timestamp")
        payload = struct(*BUSINESS_COLUMNS, "operation_type", millis)
        first_offset = get(lit(offsets), col("partition_id").cast("int"))
        messages = with_window_columns_allow_ties(
            changes, ["partition_id"], LOG_ORDER, row_no=position()
        ).select(
            col(PRODUCT_ID).cast("string").alias("msg_key"),
            to_json(payload, {"ignoreNullFields": "false"}).alias("msg_value"),
            "partition_id",
            (first_offset + col("row_no") - 1).alias("msg_offset"),
            col("change_timestamp").alias("msg_timestamp"),
        )
        end_offsets = (
            count_if(col("partition_id") == partition) + offset
            for partition, offset in enumerate(offsets)
        )
        metrics = ObservedMetrics(
            newest=F.max("msg_timestamp").cast("string"),
            next_offsets=array(*end_offsets),
        )
        load = self.table.write(metrics.watch(messages))
        if metrics.rows:
            progress |= {
                "next_offsets": metrics["next_offsets"],
                "mark": max(metrics["newest"], checkpoint.get("mark", "")),
            }
        load.commit(**progress)

    def poll(self, log: DataFrame, until: datetime | None = None) -> None:
        """Publish log rows at or after the stored watermark, up to and including ``until`` if given.

        More rows may have been logged at the watermark timestamp since the last poll, so those are
        compared with the published messages. Late rows, timestamped before the watermark, are not
        published: their count is logged and stored as ``late_rows``, and ``missed`` returns them.
        """
        logged_at = col("change_timestamp")
        pending = log if until is None else log.filter(logged_at <= instant(until))
        checkpoint, late_rows = self.table.progress, 0
        if "mark" in checkpoint:
            watermark = instant(datetime.fromisoformat(checkpoint["mark"]))
            at_watermark = self.table.read().filter(col("msg_timestamp") == watermark)
            unpublished = pending.filter(logged_at == watermark).exceptAll(
                decode_published_changes(at_watermark).select(*log.columns)
            )
            pending = pending.filter(logged_at > watermark).union(unpublished)
            late_rows = max(
                log.filter(logged_at < watermark).count()
                + at_watermark.count()
                - sum(checkpoint["next_offsets"]),
                0,
            )
        if late_rows:
            logger.warning(
                "%d rows were logged below the mark %s and are not published",
                late_rows,
                checkpoint["mark"],
            )
        self.publish(pending, late_rows=late_rows)

    def missed(self, log: DataFrame) -> DataFrame:
        """Return unpublished rows older than the watermark. Pass them to ``publish`` to backfill them."""
        watermark = lit(self.table.progress.get("mark")).cast("timestamp_ntz")
        published = decode_published_changes(self.table.read()).select(*log.columns)
        return log.filter(col("change_timestamp") < watermark).exceptAll(published)

    def stream(self) -> DataFrame:
        """Return the messages published so far as a streaming DataFrame."""
        load_dirs = ",".join(folder.rpartition("/")[2] for folder in self.table.folders)
        return stream_files(
            self.table.spark, f"{self.table.path}/{{{load_dirs}}}", "cdc_messages"
        )


def decode_published_changes(messages: DataFrame) -> DataFrame:
    """Decode published messages back into change log rows."""
    return decode(messages).select(
        *MESSAGE_ID,
        "msg_key",
        *BUSINESS_COLUMNS,
        col("op").alias("operation_type"),
        col("change_time").alias("change_timestamp"),
    )


def change_log_publish(
    spark: SparkSession, data_dir: str, location: str | None = None, polls: int = 2
) -> DataFrame:
    """Publish the change log in polls covering equal time intervals and return the decoded topic."""
    topic = Topic(spark, f"{resolve_job_dir(spark, location)}/topic")
    log = read_input(spark, data_dir, "product_changes_log")
    start_time, end_time = log.agg(
        F.min("change_timestamp"), F.max("change_timestamp")
    ).first()
    for poll_no in range(1, polls if start_time else 1):
        topic.poll(log, until=start_time + (end_time - start_time) * poll_no / polls)
    topic.poll(log)
    return decode_published_changes(ensure_min_partitions(topic.table.read()))


def change_log_poll_batches(
    spark: SparkSession, data_dir: str, poll_rows: int = POLL_ROWS
) -> DataFrame:
    """Report each fixed-size poll's watermark and how many rows a timestamp-only watermark would skip."""
    order_by = ["change_timestamp", PRODUCT_ID]
    log = read_input(spark, data_dir, "product_changes_log").select(*order_by)
    numbered = with_window_columns_allow_ties(log, [], order_by, row_no=position())
    timestamp_stats = numbered.groupBy(
        expr(f"(row_no - 1) DIV {poll_rows:d} + 1 AS poll_no"), "change_timestamp"
    ).agg(
        count("*").alias("rows"),
        F.max(PRODUCT_ID).alias("last_id"),
        F.max("row_no").alias("last_row"),
    )
    polls = timestamp_stats.groupBy("poll_no").agg(
        F.sum("rows").alias("row_count"),
        F.min("change_timestamp").alias("first_timestamp"),
        F.max("change_timestamp").alias("mark_timestamp"),
        max_by("last_id", "last_row").alias("mark_product_id"),
        F.max("last_row").alias("poll_end"),
    )
    last_row_by_timestamp = timestamp_stats.groupBy(
        col("change_timestamp").alias("mark_timestamp")
    ).agg(F.max("last_row").alias("mark_end"))
    joined = lookup(polls, last_row_by_timestamp, ["mark_timestamp"])
    return joined.withColumn("rows_at_risk", col("mark_end") - col("poll_end")).drop(
        "poll_end", "mark_end"
    )


def change_operation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count captured changes by operation type."""
    return (
        read_input(spark, data_dir, "product_changes_log")
        .groupBy("operation_type")
        .agg(
            count("*").alias("row_count"),
            count_distinct(PRODUCT_ID).alias("products"),
            F.min("change_timestamp").alias("first_change"),
            F.max("change_timestamp").alias("last_change"),
            col("operation_type").isin(OPERATIONS).alias("known"),
        )
    )

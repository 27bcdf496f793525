"""CDC topic maintenance: offsets, consumer lag and log compaction."""

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lit,
    parse_json,
    size,
    try_element_at,
    when,
)

from dealvault.operators.joins import collect_bounded
from dealvault.operators.picking import last_by
from dealvault.schemas import ARRIVAL_ORDER, MESSAGE_ID
from dealvault.session import resolve_job_dir
from dealvault.sources.inputs import PartitionOffsets, read_input, read_landed
from dealvault.sources.tables import Layout, Table

# The number of positions scales with consumer groups and partitions, not with message volume.
MAX_POSITIONS = 100_000
# The consumer group the warehouse uses to read the topic.
VAULT_CONSUMER_GROUP = "vault_loader"


def get_commits_table(spark: SparkSession, root: str) -> Table:
    """Return the offset commit table for the warehouse's own consumers, with the ``consumer_offsets`` schema."""
    return Table(spark, f"{root}/published_offsets")


def get_committed_offsets(commits: DataFrame) -> dict[str, dict[int, int]]:
    """Return the latest committed offset (the next one to read) per consumer group and partition."""
    latest = last_by(
        commits, ["group_id", "partition_id"], ["commit_timestamp", "committed_offset"]
    )
    positions: dict[str, dict[int, int]] = {}
    for row in collect_bounded(latest, MAX_POSITIONS, "consumer positions"):
        positions.setdefault(row.group_id, {})[row.partition_id] = row.committed_offset
    return positions


def get_current_offsets(
    spark: SparkSession, data_dir: str, root: str
) -> dict[str, PartitionOffsets]:
    """Return the offsets from ``consumer_offsets``, overridden by any that the warehouse has published."""
    positions = get_committed_offsets(
        read_landed(spark, data_dir, "consumer_offsets", optional=True)
    )
    if (commits_table := get_commits_table(spark, root)).exists:
        for group, published_offsets in get_committed_offsets(
            commits_table.read()
        ).items():
            positions.setdefault(group, {}).update(published_offsets)
    return positions


def topic_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset range and message counts per partition, with topic-wide totals."""
    start_offset = F.min("msg_offset")
    end_offset = F.max("msg_offset") + 1
    message_count = count_distinct("msg_offset")
    partition_stats = (
        read_input(spark, data_dir, "cdc_messages")
        .groupBy("partition_id")
        .agg(
            start_offset.alias("beginning_offset"),
            end_offset.alias("end_offset"),
            (end_offset - start_offset).alias("offset_span"),
            message_count.alias("messages"),
            (count("*") - message_count).alias("redelivered"),
            F.max("msg_timestamp").alias("last_arrival"),
        )
    )
    # An unpartitioned window is safe here: only one row per topic partition remains.
    topic_window = Window.partitionBy()
    return partition_stats.withColumns(
        {
            "topic_partitions": count("*").over(topic_window),
            "topic_span": F.sum("offset_span").over(topic_window),
        }
    )


def consumer_lag(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Report the lag per consumer group and partition, and whether the group has unread messages.

    Includes the consumers of the warehouse in ``location``, which defaults to ``data_dir``.
    """
    positions = get_current_offsets(spark, data_dir, location or data_dir)
    offsets_by_partition = {}
    for group_offsets in positions.values():
        for partition, offset in group_offsets.items():
            offsets_by_partition.setdefault(partition, []).append(offset)
    partition, offset = col("partition_id").cast("string"), col("msg_offset")
    # Each group has read all or none of the messages between adjacent committed offsets, so pre-aggregate by range.
    preceding_offsets = F.filter(
        try_element_at(
            _to_map_literal(offsets_by_partition, "array<bigint>"), partition
        ),
        lambda committed: committed <= offset,
    )
    offset_ranges = (
        read_input(spark, data_dir, "cdc_messages")
        .select(*ARRIVAL_ORDER)
        .distinct()
        .groupBy("partition_id", size(preceding_offsets).alias("stretch"))
        .agg(
            F.min(offset).alias("first"),
            F.max(offset).alias("last"),
            count("*").alias("messages"),
            F.min("msg_timestamp").alias("oldest"),
        )
    )
    position = col("committed_position")
    start_offset = F.min("first")
    end_offset = F.max("last") + 1
    is_unread = position.isNull() | (col("first") >= position)
    return (
        offset_ranges.select(
            "*",
            explode(_to_map_literal(positions, "map<string, bigint>")).alias(
                "group_id", "positions"
            ),
        )
        .withColumn("committed_position", try_element_at("positions", partition))
        .groupBy("group_id", "partition_id", position)
        .agg(
            end_offset.alias("end_offset"),
            greatest(end_offset - greatest(position, start_offset), lit(0)).alias(
                "offset_lag"
            ),
            F.sum(when(is_unread, col("messages")).otherwise(0)).alias("unread"),
            F.min(when(is_unread, col("oldest"))).alias("oldest_unread"),
            coalesce(position < start_offset, lit(False)).alias("fell_behind"),
        )
        .withColumn(
            "group_has_work", F.sum("unread").over(Window.partitionBy("group_id")) > 0
        )
    )


def compact_messages(messages: DataFrame) -> DataFrame:
    """Keep the latest message per key and partition, dropping keys whose latest value is null."""
    keys = ["msg_key", "partition_id"]
    keyed = messages.filter(col("msg_key").isNotNull())
    counts = keyed.groupBy(*keys).agg(
        (count_distinct("msg_offset") - 1).alias("superseded")
    )
    latest_messages = last_by(keyed, keys, ["msg_offset"]).filter(
        col("msg_value").isNotNull()
    )
    return latest_messages.join(counts, keys).select(
        "partition_id",
        "msg_key",
        "msg_offset",
        "msg_timestamp",
        "msg_value",
        "superseded",
    )


def topic_compaction(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Compact the topic to the latest message per key and write it as files of ascending offset ranges."""
    layout = Layout(["msg_offset"], "partition_id", rebalance=False)
    table = Table(spark, f"{resolve_job_dir(spark, location)}/compacted_topic", layout)
    compacted = compact_messages(read_input(spark, data_dir, "cdc_messages"))
    table.replace(compacted.repartitionByRange(*MESSAGE_ID))
    return table.read()


def _to_map_literal(mapping: dict, value_type: str) -> Column:
    """Convert a dictionary to a map literal with string keys."""
    return parse_json(lit(json.dumps(mapping))).cast(f"map<string, {value_type}>")

"""Resume a consumer group from its committed offsets and process its backlog."""

import hashlib
import json
import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from dealvault.cdc.messages import DELETE, UPSERT, has_status
from dealvault.cdc.topic import (
    MAX_POSITIONS,
    VAULT_CONSUMER_GROUP,
    get_committed_offsets,
    get_current_offsets,
)
from dealvault.functions.times import instant
from dealvault.operators.joins import collect_bounded
from dealvault.schemas import MESSAGE_ID
from dealvault.session import resolve_job_dir, create_local_df
from dealvault.sources.files import ImmutableFileStore
from dealvault.sources.inputs import (
    PartitionOffsets,
    before,
    read_input,
    read_landed,
    stream_input,
)
from dealvault.streaming.batches import CHECKPOINT
from dealvault.streaming.consumer import ChangeConsumer
from dealvault.vault.models import LINK_PRODUCT_DEAL
from dealvault.vault.staging import bootstrap_staging
from dealvault.vault.warehouse import Warehouse

log = logging.getLogger(__name__)

RUN_METRICS = [
    "position_before",
    "position_after",
    "unread_before",
    "unread_after",
    "staged_rows",
    "vault_links",
]
RUN_REPORT_TYPES = {"run_no": "int"} | dict.fromkeys(
    ["partition_id", *RUN_METRICS], "bigint"
)


def resume(
    consumer: ChangeConsumer, data_dir: str, group: str = VAULT_CONSUMER_GROUP
) -> PartitionOffsets:
    """Consume from the group's commits in ``consumer_offsets``, publish new offsets, and return the start offsets."""
    start_offsets = get_committed_offsets(
        read_input(consumer.spark, data_dir, "consumer_offsets")
    ).get(group, {})
    consumer.run(stream_input(consumer.spark, data_dir, "cdc_messages", start_offsets))
    consumer.publish_positions(group)
    return start_offsets


def cdc_resume_from_commit(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    group: str = VAULT_CONSUMER_GROUP,
) -> DataFrame:
    """Consume from a group's committed offsets, and return message and staged row counts per partition."""
    consumer = ChangeConsumer.of(spark, resolve_job_dir(spark, location), data_dir)
    start_offset = _position(resume(consumer, data_dir, group))

    def sum_metric(name: str, *statuses: str) -> Column:
        metric = when(has_status(*statuses), col(name)) if statuses else col(name)
        return coalesce(F.sum(metric), lit(0))

    metric_dfs = [
        read_landed(spark, data_dir, "cdc_messages", optional=True).select(
            "partition_id"
        ),
        consumer.message_counts.read(),
        consumer.staged_changes().select("partition_id", lit(1).alias("staged_rows")),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs)
        .groupBy("partition_id")
        .agg(
            start_offset.alias("start_offset"),
            sum_metric("messages").alias("messages"),
            sum_metric("messages", UPSERT).alias("upserts"),
            sum_metric("messages", DELETE).alias("deletes"),
            sum_metric("staged_rows").alias("staged_rows"),
            _position(
                get_current_offsets(spark, data_dir, consumer.root).get(group, {})
            ).alias("next_offset"),
        )
    )


class Backlog:
    """Landed messages that a consumer group has not yet loaded into a warehouse."""

    def __init__(
        self, warehouse: Warehouse, data_dir: str, group: str = VAULT_CONSUMER_GROUP
    ):
        self.warehouse = warehouse
        self.data_dir = data_dir
        self.group = group
        self.consumer = ChangeConsumer.of(warehouse.spark, warehouse.root, data_dir)
        self.messages = read_input(warehouse.spark, data_dir, "cdc_messages")

    def positions(self) -> PartitionOffsets:
        return get_current_offsets(
            self.warehouse.spark, self.data_dir, self.warehouse.root
        ).get(self.group, {})

    def unread(self, offsets: PartitionOffsets) -> dict[int, int]:
        """Return the consumer lag per partition: the number of messages at or after its offset."""
        return _collect_partition_metric(
            self.messages, count_distinct(when(~before(offsets), col("msg_offset")))
        )

    def work_off(
        self, start_offsets: PartitionOffsets, cutoff: datetime | None = None
    ) -> dict[int, int]:
        """Consume each partition through its last message before ``cutoff``, or to the end if there is no cutoff.

        Rows staged by earlier runs are preserved. Returns the staged row count per partition, and writes
        nothing if no messages are pending.
        """
        pending_df = self.messages.filter(~before(start_offsets))
        eligible_df = (
            pending_df
            if cutoff is None
            else pending_df.filter(col("msg_timestamp") < instant(cutoff))
        )
        if not (
            end_offsets := _collect_partition_metric(
                eligible_df, F.max("msg_offset") + 1
            )
        ):
            log.info("no messages wait for group %s", self.group)
            return {}
        stream_df = stream_input(
            self.warehouse.spark, self.data_dir, "cdc_messages", start_offsets
        )
        checkpoint = CHECKPOINT
        if cutoff is not None:
            # A bounded run leaves part of a file unread. Use a separate checkpoint so later runs don't skip that file.
            checkpoint += (
                "_"
                + hashlib.sha256(
                    repr(sorted(start_offsets.items())).encode()
                ).hexdigest()[:16]
            )
            stream_df = stream_df.filter(before(self._pinned(checkpoint, end_offsets)))
        # Repartition because a run's messages are concentrated in a few topic files and are expensive to parse.
        num_partitions = max(
            self.warehouse.spark.sparkContext.defaultParallelism,
            self.messages.rdd.getNumPartitions(),
        )
        self.consumer.run(
            stream_df.repartition(num_partitions, *MESSAGE_ID),
            before(start_offsets),
            checkpoint,
        )
        self.warehouse.catch_up()
        self.consumer.publish_positions(self.group)
        return _collect_partition_metric(
            self.consumer.staged_changes().filter(~before(start_offsets)), count("*")
        )

    def _pinned(self, run_id: str, end_offsets: PartitionOffsets) -> PartitionOffsets:
        """Return the end offsets saved by the run's first attempt, so a replayed batch has the same messages."""
        offset_store = ImmutableFileStore(
            self.warehouse.spark, f"{self.warehouse.root}/_backlog_runs"
        )
        if not offset_store.names(run_id):
            offset_store.create(run_id, json.dumps(list(end_offsets.items())).encode())
        return dict(json.loads(offset_store.read_last(run_id)))


def warehouse_catch_up(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    group: str = VAULT_CONSUMER_GROUP,
    pauses: Sequence[datetime] = (),
) -> DataFrame:
    """Load a group's backlog into the warehouse, and return the offsets and lag before and after each run.

    Runs once per arrival-time cutoff in ``pauses``, then once more to the end of the topic.
    """
    warehouse = Warehouse(spark, resolve_job_dir(spark, location))
    bootstrap_staging(data_dir, warehouse.staging)
    warehouse.catch_up()
    backlog = Backlog(warehouse, data_dir, group)
    report = []
    start_offsets = backlog.positions()
    lag_before = backlog.unread(start_offsets)
    for run_no, cutoff in enumerate([*pauses, None], start=1):
        staged_counts, end_offsets = (
            backlog.work_off(start_offsets, cutoff),
            backlog.positions(),
        )
        lag_after, link_count = (
            backlog.unread(end_offsets),
            warehouse.tables[LINK_PRODUCT_DEAL].stored_rows(),
        )
        report += [
            (
                run_no,
                partition,
                start_offsets.get(partition),
                end_offsets.get(partition),
                lag_before[partition],
                lag_after[partition],
                staged_counts.get(partition, 0),
                link_count,
            )
            for partition in lag_before
        ]
        start_offsets, lag_before = end_offsets, lag_after
    return create_local_df(spark, report, RUN_REPORT_TYPES)


def _collect_partition_metric(df: DataFrame, metric: Column) -> dict[int, int]:
    return dict(
        collect_bounded(
            df.groupBy("partition_id").agg(metric), MAX_POSITIONS, "partitions"
        )
    )


def _position(offsets: PartitionOffsets) -> Column:
    """Return the offset for the row's partition, or null if there is none."""
    partition_array, offset_array = (
        lit(list(values)).cast("array<bigint>")
        for values in (offsets, offsets.values())
    )
    return try_element_at(
        map_from_arrays(partition_array, offset_array), col("partition_id")
    )

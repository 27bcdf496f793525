"""Micro-batch processing with exactly-once semantics.

Spark's checkpoint records the input of each batch and replays the same batch after a restart.
Tables commit the batch id atomically with its rows, which lets them detect replays.

State is kept in tables rather than in Spark's state store: late data is never dropped, so no
watermark could bound the state, and a state store would send all rows of a product to one task.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or

from dealvault.operators.columns import ensure_min_partitions
from dealvault.operators.joins import MaterializedLookup, collect_bounded
from dealvault.session import run_concurrently, create_local_df
from dealvault.sources.merging import MergeOnReadTable, make_aggregate_merge
from dealvault.sources.tables import Layout, Load, Table

CHECKPOINT = "_checkpoint"
MAX_TOPIC_PARTITIONS = 10_000
# Each bitmap covers 64 consecutive offsets of a partition, with one bit set per processed offset.
OFFSET_BLOCK_KEY = ["partition_id", "offset_block"]
OFFSET_BLOCK = "shiftright(msg_offset, 6) AS offset_block"
OFFSET_BIT = "shiftleft(1L, int(msg_offset & 63))"


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a stream."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def progress(self) -> dict[str, int]:
        """The progress metadata that marks this batch as committed to a table."""
        return {self.stream_id: self.number}

    def is_new_to(self, table: Table) -> bool:
        return table.progress.get(self.stream_id, -1) < self.number

    def store(self, outputs: Mapping[Table, DataFrame]) -> None:
        """Append each output to its table, skipping tables that have already committed this batch.

        Outputs are written concurrently and then committed in the given order. An output may therefore
        depend on its own table and on later ones, since those are still unchanged if it is replayed.
        """
        self.commit(self.write(outputs))

    def write(self, outputs: Mapping[Table, DataFrame]) -> list[Load]:
        writes = [
            partial(table.write, df)
            for table, df in outputs.items()
            if self.is_new_to(table)
        ]
        return run_concurrently(self.rows.sparkSession, writes)

    def commit(self, loads: list[Load]) -> None:
        for load in loads:
            load.commit(**self.progress)


def consume(
    stream: DataFrame,
    table: Table,
    process: Callable[[MicroBatch], None],
    checkpoint: str = CHECKPOINT,
) -> None:
    """Process all new input in the stream. ``process`` writes to ``table``, which stores the checkpoint.

    If a batch fails, the run raises its error and the next run retries that batch first.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        process(
            MicroBatch(
                batch_df,
                spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                batch_id,
            )
        )

    writer = stream.writeStream.foreachBatch(process_batch).trigger(availableNow=True)
    query = writer.start(checkpointLocation=f"{table.path}/{checkpoint}")
    query.awaitTermination()
    if query.id not in table.progress:
        # No input has arrived yet. Process an empty batch to create the tables so that they can be read.
        process(
            MicroBatch(
                create_local_df(spark, [], dict(stream.dtypes)), "before_any_input", 0
            )
        )


def consume_messages(
    messages: DataFrame,
    table: Table,
    process: Callable[[MicroBatch], None],
    checkpoint: str = CHECKPOINT,
) -> None:
    """Like ``consume``, but skip messages that an earlier batch already processed.

    Deduplication within a batch is left to ``process``, which can do it after dropping the wide columns.
    """
    processed_offsets = MergeOnReadTable(
        table.spark,
        f"{table.path}_read",
        make_aggregate_merge(OFFSET_BLOCK_KEY, bits=bit_or),
        Layout(OFFSET_BLOCK_KEY),
    )

    def process_new_messages(batch: MicroBatch) -> None:
        filtered_batch = replace(
            batch,
            rows=_filter_unprocessed(
                ensure_min_partitions(batch.rows), processed_offsets
            ),
        )
        batch_offsets = batch.rows.selectExpr(
            "partition_id", OFFSET_BLOCK, f"{OFFSET_BIT} AS bits"
        )
        loads, _ = run_concurrently(
            table.spark,
            [
                partial(batch.write, {processed_offsets: batch_offsets}),
                partial(process, filtered_batch),
            ],
        )
        batch.commit(loads)

    consume(messages, table, process_new_messages, checkpoint)


def _filter_unprocessed(
    messages: DataFrame, processed_offsets: MergeOnReadTable
) -> DataFrame:
    """Drop processed messages, reading only the bitmaps in each partition's offset range (one for in-order input)."""
    if not processed_offsets.stored_rows():
        return messages
    with_blocks = messages.selectExpr("*", OFFSET_BLOCK)
    block_ranges = with_blocks.groupBy("partition_id").agg(
        F.min("offset_block"), F.max("offset_block")
    )
    predicates = [
        f"partition_id = {partition} AND offset_block BETWEEN {min_block} AND {max_block}"
        for partition, min_block, max_block in collect_bounded(
            block_ranges, MAX_TOPIC_PARTITIONS, "partitions"
        )
    ]
    bitmaps = MaterializedLookup(
        processed_offsets.merge(
            processed_offsets.read().filter(" OR ".join(predicates) or "false")
        )
    )
    return (
        bitmaps.add_to(with_blocks, OFFSET_BLOCK_KEY)
        .filter(f"coalesce(bits & {OFFSET_BIT}, 0) = 0")
        .select(*messages.columns)
    )

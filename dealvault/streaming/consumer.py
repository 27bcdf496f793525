"""Consumer that loads the CDC topic into the staging table."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    when,
)

from dealvault.cdc.messages import REJECTED_STATUSES, UPSERT, decode, has_status
from dealvault.cdc.records import (
    build_change_records,
    build_delete_records,
    get_rejected_messages,
    with_deals,
)
from dealvault.cdc.topic import get_commits_table
from dealvault.functions.hashing import HASHED_COLUMNS, content_digest, with_hashes
from dealvault.functions.times import instant, now
from dealvault.operators.joins import MaterializedLookup, semi_join
from dealvault.rules.book import RuleBook
from dealvault.schemas import (
    ARRIVAL_ORDER,
    BUSINESS_COLUMNS,
    INITIAL_LOAD,
    MESSAGE_ID,
    PRODUCT_ID,
)
from dealvault.session import ObservedMetrics, create_local_df, materialize
from dealvault.sources.compaction import remove_rows
from dealvault.sources.tables import Layout, Table
from dealvault.streaming.batches import CHECKPOINT, MicroBatch, consume_messages
from dealvault.streaming.suppression import ChangeDeduplicator
from dealvault.vault.staging import (
    get_deal_watermarks,
    preserve_landed_rows,
    prepare_staging_rows,
    staging_table,
    retractions_table,
)

UPSERT_COLUMNS = [*ARRIVAL_ORDER, *BUSINESS_COLUMNS, "op", "change_time"]
# Columns that link a staged row to its source message, even when several topics feed one warehouse.
LINEAGE_COLUMNS = [*MESSAGE_ID, "load_date", PRODUCT_ID]


class ChangeConsumer:
    """Validates, deduplicates, tags and stages CDC messages without failing on bad input.

    The staged result does not depend on batch boundaries: if a late message precedes the upsert
    already staged for its fingerprint, that upsert's rows are retracted.

    Besides staging, it maintains tables prefixed with ``name`` for rejected messages, deletes, changes
    already staged by an initial load, seen fingerprints and two per-batch audit counts: messages by
    partition and status, and staged rows by deal. Each topic needs a consumer with a unique name.
    ``rules`` is called for every batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rules: Callable[[], RuleBook],
        name: str = "sync",
        order: Sequence[str] = ARRIVAL_ORDER,
    ):
        self.spark = spark
        self.root = root
        self.rules = rules
        self.name = name
        self.staging = staging_table(spark, root)
        self.quarantine = self.own_table("quarantine", MESSAGE_ID)
        self.deletes = self.own_table("deletes", MESSAGE_ID)
        self.overlap = self.own_table("overlap", MESSAGE_ID)
        self.message_counts = self.own_table("message_counts")
        self.deal_counts = self.own_table("deal_counts")
        self.passed = ChangeDeduplicator(spark, f"{root}/{name}_passed_changes", order)

    @classmethod
    def of(cls, spark: SparkSession, root: str, data_dir: str) -> Self:
        """Create a consumer for the topic in ``data_dir``, using the rules stored there."""
        return cls(spark, root, partial(RuleBook.read, spark, data_dir))

    def own_table(self, name: str, order: Sequence[str] = ()) -> Table:
        return Table(self.spark, f"{self.root}/{self.name}_{name}", Layout(order))

    def run(
        self,
        messages: DataFrame,
        settled: Column | None = None,
        checkpoint: str = CHECKPOINT,
    ) -> None:
        """Consume all new messages. Earlier messages that match ``settled`` are never retracted."""
        preserve_landed_rows(self.root, self.staging)
        consume_messages(
            messages,
            self.message_counts,
            partial(self.process, settled=settled),
            checkpoint,
        )

    def process(self, batch: MicroBatch, settled: Column | None = None) -> None:
        # The fingerprint table is committed last, so if it has this batch, all other tables do too.
        if not batch.is_new_to(self.passed.table):
            return
        raw_if_rejected = when(has_status(*REJECTED_STATUSES), col("msg_value"))
        decoded = materialize(
            decode(batch.rows).withColumn("msg_value", raw_if_rejected)
        )
        deduplicated = self.admit(batch, decoded.filter(has_status(UPSERT)), settled)
        counts = decoded.groupBy(_batch_id(batch), "partition_id", "status").agg(
            count_distinct("msg_offset").alias("messages"),
            F.max("msg_offset").alias("last_offset"),
        )
        outputs = {
            self.quarantine: get_rejected_messages(decoded).distinct(),
            self.deletes: build_delete_records(decoded).distinct(),
            self.message_counts: counts,
        }
        batch.store(outputs | self.staging_outputs(batch, deduplicated))

    def admit(
        self, batch: MicroBatch, upserts: DataFrame, settled: Column | None = None
    ) -> DataFrame:
        """Return the deduplicated upserts tagged with their ``deals``, and retract any they supersede."""
        deduplicated = self.passed.admit(upserts.select(*UPSERT_COLUMNS), settled)
        metrics = ObservedMetrics(overtaking=count("overtakes"))
        tagged = materialize(metrics.watch(with_deals(deduplicated, self.rules())))
        if metrics["overtaking"]:
            superseded = tagged.filter("overtakes IS NOT NULL").select(
                "overtakes.*", PRODUCT_ID
            )
            self._withdraw(
                batch,
                superseded.withColumnRenamed("msg_timestamp", "load_date").select(
                    *LINEAGE_COLUMNS
                ),
            )
        return tagged

    def staging_outputs(
        self, batch: MicroBatch, upserts: DataFrame
    ) -> dict[Table, DataFrame]:
        """Build the per-table outputs for the upserts returned by ``admit``, with the fingerprint table last."""
        rows = prepare_staging_rows(build_change_records(upserts))
        outputs = {}
        if get_deal_watermarks(self.staging):
            candidates = self._with_overlap(rows)
            outputs[self.overlap] = candidates.filter("is_loaded").select(
                *LINEAGE_COLUMNS, "deal_name", "product_deal_hash_key"
            )
            rows = candidates.filter("is_loaded IS NULL").select(*rows.columns)
        counts = rows.groupBy(_batch_id(batch), "deal_name").agg(
            count("*").alias("staged_rows"),
            F.min("change_timestamp").alias("first_change"),
            F.max("change_timestamp").alias("last_change"),
        )
        outputs |= {self.staging: rows, self.deal_counts: counts}
        return outputs | {self.passed.table: upserts.select(*self.passed.columns)}

    def publish_positions(self, group_id: str) -> None:
        """Commit the consumer group's offsets for the lag report, unless they are already up to date."""
        commits = get_commits_table(self.spark, self.root)
        key = f"{self.name}/{group_id}"
        if self.message_counts.stored_rows(after=commits.progress.get(key, 0)):
            offsets = (
                self.message_counts.read()
                .groupBy(lit(group_id).alias("group_id"), "partition_id")
                .agg(
                    (F.max("last_offset") + 1).alias("committed_offset"),
                    instant(now()).alias("commit_timestamp"),
                )
            )
            commits.append(offsets, **{key: self.message_counts.version})

    def staged_changes(self) -> DataFrame:
        """Return the staged rows that came from CDC messages."""
        return self.staging.read().filter(col("msg_offset").isNotNull())

    def _withdraw(self, batch: MicroBatch, lineage_keys: DataFrame) -> None:
        """Record retractions for the vault before deleting the rows, so a failure in between loses nothing."""
        rows = with_hashes(
            semi_join(self.staging.read(), lineage_keys), *HASHED_COLUMNS
        )
        batch.store(
            {
                retractions_table(self.spark, self.root): rows.select(
                    *HASHED_COLUMNS, "load_date"
                )
            }
        )
        for table in (self.staging, self.overlap):
            remove_rows(table, lineage_keys)

    def _with_overlap(self, rows: DataFrame) -> DataFrame:
        """Add ``is_loaded``: true for changes up to the deal's watermark whose content an initial load staged, else null."""
        watermark_types = {"deal_name": "string", "mark": "timestamp_ntz"}
        # Small enough to broadcast: one watermark per deal in the workbook.
        watermarks = broadcast(
            create_local_df(
                self.spark,
                list(get_deal_watermarks(self.staging).items()),
                watermark_types,
            )
        )
        candidates = rows.join(watermarks, "deal_name", "left")
        is_historical = coalesce(col("change_timestamp") <= col("mark"), lit(False))
        historical = candidates.filter(is_historical).withColumn(
            "digest", content_digest()
        )
        initial_rows = self.staging.read().filter(col("record_source") == INITIAL_LOAD)
        hash_matches = semi_join(
            initial_rows, historical.select(PRODUCT_ID, "product_hash_diff")
        )
        loaded_digests = hash_matches.select(
            "deal_name", content_digest().alias("digest"), lit(True).alias("is_loaded")
        )
        # Later changes bypass the join to avoid skew: with no digest, all of a deal's rows would go to one task.
        flagged = materialize(
            MaterializedLookup(loaded_digests.distinct()).add_to(
                historical, ["deal_name", "digest"]
            )
        )
        return flagged.unionByName(
            candidates.filter(~is_historical), allowMissingColumns=True
        )


def _batch_id(batch: MicroBatch) -> Column:
    return lit(batch.number).cast("bigint").alias("batch_id")

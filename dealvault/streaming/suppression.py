"""Streaming deduplication that keeps only the first upsert for each fingerprint."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from dealvault.cdc.messages import UPSERT, decode, has_status
from dealvault.operators.columns import ensure_min_partitions
from dealvault.operators.joins import semi_join, anti_join
from dealvault.operators.picking import first_by
from dealvault.schemas import ARRIVAL_ORDER, FINGERPRINT_COLUMNS, MESSAGE_ID, PRODUCT_ID
from dealvault.session import resolve_job_dir
from dealvault.sources.inputs import stream_input
from dealvault.sources.tables import Layout, Table
from dealvault.streaming.batches import MicroBatch, consume

DEDUPLICATED_COLUMNS = [
    *FINGERPRINT_COLUMNS,
    *MESSAGE_ID,
    "msg_timestamp",
    "op",
    "quantity",
]


class ChangeDeduplicator:
    """Deduplicates upserts, using the output table as the state of previously seen fingerprints.

    Batches may arrive out of order. An upsert that sorts before the one accepted in an earlier
    batch is also accepted, and references that message in ``overtakes``. ``standing`` excludes
    the superseded upserts.
    """

    def __init__(
        self, spark: SparkSession, path: str, order_by: Sequence[str] = ARRIVAL_ORDER
    ):
        self.table = Table(spark, path, Layout([PRODUCT_ID]))
        self.order = order_by
        self.columns = list(
            dict.fromkeys([*DEDUPLICATED_COLUMNS, *order_by, "overtakes"])
        )

    def admit(self, upserts: DataFrame, settled: Column | None = None) -> DataFrame:
        """Return the deduplicated upserts with ``overtakes`` added. The caller must store their ``columns``.

        A stored upsert that satisfies ``settled`` cannot be superseded.
        """
        first_upserts = first_by(upserts, FINGERPRINT_COLUMNS, self.order)
        sort_key = struct(*self.order)
        message_ref = struct(*ARRIVAL_ORDER)
        if not self.table.stored_rows():
            return first_upserts.withColumn("overtakes", when(lit(False), message_ref))
        candidates = semi_join(
            self.table.read(), upserts.select(PRODUCT_ID, "price", "revenue")
        )
        stored_sort_key = sort_key if settled is None else when(~settled, sort_key)
        stored = first_by(candidates, FINGERPRINT_COLUMNS, self.order).select(
            *FINGERPRINT_COLUMNS,
            stored_sort_key.alias("rank_to_beat"),
            message_ref.alias("overtakes"),
        )
        is_accepted = col("overtakes").isNull() | (sort_key < col("rank_to_beat"))
        return (
            first_upserts.join(stored, FINGERPRINT_COLUMNS, "left")
            .filter(is_accepted)
            .drop("rank_to_beat")
        )

    def standing(self) -> DataFrame:
        """Return the accepted upserts that have not been superseded."""
        accepted = self.table.read()
        if self.table.version == 1:
            return accepted
        superseded = accepted.filter(col("overtakes").isNotNull()).select("overtakes.*")
        return anti_join(accepted, superseded.select(*MESSAGE_ID))


def cdc_dedup_first(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Keep only the first upsert for each fingerprint, regardless of how late its duplicates arrive."""
    deduplicator = ChangeDeduplicator(
        spark, f"{resolve_job_dir(spark, location)}/first_changes"
    )

    def process_batch(batch: MicroBatch) -> None:
        upserts = (
            decode(ensure_min_partitions(batch.rows))
            .filter(has_status(UPSERT))
            .select(*DEDUPLICATED_COLUMNS)
        )
        batch.store({deduplicator.table: deduplicator.admit(upserts)})

    consume(
        stream_input(spark, data_dir, "cdc_messages"), deduplicator.table, process_batch
    )
    return deduplicator.standing().select(*DEDUPLICATED_COLUMNS)

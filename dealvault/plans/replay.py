"""Replay the corrected payloads of quarantined messages through the CDC consumer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from dealvault.cdc.messages import ACCEPTED_STATUSES, DELETE, decode, has_status
from dealvault.cdc.records import build_delete_records
from dealvault.operators.joins import filter_new_keys, lookup
from dealvault.operators.picking import first_by
from dealvault.plans.change_flow import sync
from dealvault.schemas import FINGERPRINT_COLUMNS, MESSAGE_ID, PRODUCT_ID
from dealvault.session import resolve_job_dir, materialize
from dealvault.sources.inputs import stream_input
from dealvault.streaming.batches import MicroBatch, consume
from dealvault.streaming.consumer import ChangeConsumer
from dealvault.vault.warehouse import Warehouse

# A correction's submission time is used as its message arrival time.
CORRECTION_ORDER = ["msg_timestamp", "correction_id"]
RELEASE_OUTCOMES = ["delete_recorded", "duplicate", "accepted"]


class CorrectionProcessor:
    """Applies each correction to a consumer's quarantine exactly once and records the result in ``outcomes``.

    The first valid correction releases a message from quarantine. Corrections are ordered by batch
    first, and never replace a change that has already been accepted.
    """

    def __init__(self, consumer: ChangeConsumer):
        self.consumer = consumer
        self.outcomes = consumer.own_table("corrections", ["correction_id"])

    def apply(self, corrections_df: DataFrame) -> None:
        """Process new rows from a stream with the ``cdc_corrections`` schema."""
        consume(
            corrections_df.withColumnRenamed("submitted_at", "msg_timestamp"),
            self.outcomes,
            self._process,
        )

    def quarantine(self) -> DataFrame:
        """Return the original rejected messages. ``released_by`` is null for those still quarantined."""
        rejected_df = self.consumer.quarantine.read()
        if not self.outcomes.exists:
            return rejected_df.withColumn("released_by", lit(None).cast("bigint"))
        releases_df = self.outcomes.read().filter(col("outcome").isin(RELEASE_OUTCOMES))
        return rejected_df.join(
            releases_df.selectExpr(*MESSAGE_ID, "correction_id AS released_by"),
            MESSAGE_ID,
            "left",
        )

    def _process(self, batch: MicroBatch) -> None:
        """Store the outcomes first and derive the other writes from them, so a replay only completes missing writes."""
        consumer = self.consumer
        decoded_df = materialize(decode(batch.rows.distinct()).drop("msg_value"))
        if batch.is_new_to(self.outcomes):
            classified_df = self._judged(
                filter_new_keys(decoded_df, self.outcomes, ["correction_id"])
            )
            batch.store(
                {
                    self.outcomes: classified_df.withColumn(
                        "batch_id", lit(batch.number).cast("bigint")
                    )
                }
            )
        outcomes_df = (
            self.outcomes.read()
            .filter(col("batch_id") == batch.number)
            .select("correction_id", "outcome")
        )
        with_outcomes_df = decoded_df.join(outcomes_df, "correction_id")
        accepted_df = consumer.admit(
            batch, with_outcomes_df.filter("outcome = 'accepted'"), settled=lit(True)
        )
        deletes_df = build_delete_records(
            with_outcomes_df.filter("outcome = 'delete_recorded'")
        )
        batch.store(
            {consumer.deletes: deletes_df}
            | consumer.staging_outputs(batch, accepted_df)
        )

    def _judged(self, corrections_df: DataFrame) -> DataFrame:
        is_valid = has_status(*ACCEPTED_STATUSES)
        sort_key = struct(*CORRECTION_ORDER)
        first_valid_df = (
            corrections_df.filter(is_valid)
            .groupBy(*MESSAGE_ID)
            .agg(F.min(sort_key).alias("first_valid"))
        )
        quarantine_df = (
            self.quarantine()
            .select(*MESSAGE_ID, "reason", "released_by")
            .join(first_valid_df, MESSAGE_ID, "left")
        )
        outcome = (
            when(isnull("reason"), "not_quarantined")
            .when(
                isnotnull("released_by") | (col("first_valid") < sort_key),
                "already_released",
            )
            .when(~is_valid, "still_rejected")
            .when(has_status(DELETE), "delete_recorded")
        )
        classified_df = materialize(
            lookup(corrections_df, quarantine_df, MESSAGE_ID).withColumn(
                "outcome", outcome
            )
        )
        upserts_df = first_by(
            classified_df.filter("outcome IS NULL"),
            FINGERPRINT_COLUMNS,
            CORRECTION_ORDER,
        )
        accepted_df = self.consumer.passed.admit(
            upserts_df, settled=lit(True)
        ).selectExpr("correction_id", "'accepted' AS new")
        return classified_df.join(accepted_df, "correction_id", "left").select(
            "correction_id",
            *MESSAGE_ID,
            "reason",
            "status",
            when(is_valid, col(PRODUCT_ID)).alias(PRODUCT_ID),
            coalesce("outcome", "new", lit("duplicate")).alias("outcome"),
        )


def quarantine_replay(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Sync the vault, apply new corrections to quarantined messages, and return each correction's outcome."""
    warehouse = Warehouse(spark, resolve_job_dir(spark, location))
    consumer = sync(warehouse, data_dir)
    processor = CorrectionProcessor(consumer)
    processor.apply(stream_input(spark, data_dir, "cdc_corrections"))
    warehouse.catch_up()

    outcomes_df = processor.outcomes.read().drop("batch_id")
    accepted_df = outcomes_df.filter("outcome = 'accepted'").select(
        "correction_id", *MESSAGE_ID
    )
    staged_by_correction = (
        consumer.staged_changes().join(accepted_df, MESSAGE_ID).groupBy("correction_id")
    )
    return outcomes_df.join(
        staged_by_correction.agg(count("*").alias("staged_rows")),
        "correction_id",
        "left",
    ).fillna({"staged_rows": 0})

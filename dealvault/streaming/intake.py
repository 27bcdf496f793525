"""Standalone CDC ingestion steps: quarantining rejected messages and staging upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from dealvault.cdc.messages import (
    ACCEPTED_STATUSES,
    UPSERT,
    decode,
    deduplicate_messages,
    has_status,
)
from dealvault.cdc.records import (
    build_change_records,
    get_rejected_messages,
    with_deals,
)
from dealvault.functions.hashing import STAGED_HASHES
from dealvault.rules.book import RuleBook
from dealvault.schemas import BUSINESS_COLUMNS, MESSAGE_ID, MESSAGE_TYPES
from dealvault.session import resolve_job_dir, materialize
from dealvault.sources.inputs import stream_input
from dealvault.sources.tables import Layout, Table
from dealvault.streaming.batches import MicroBatch, consume_messages
from dealvault.vault.staging import (
    preserve_landed_rows,
    prepare_staging_rows,
    staging_table,
)


def cdc_quarantine(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Route messages to the accepted or quarantine table and return the rejected ones with their reasons."""
    root = resolve_job_dir(spark, location)
    quarantine = Table(spark, f"{root}/quarantine", Layout(MESSAGE_ID))
    accepted = Table(spark, f"{root}/accepted_messages", Layout(MESSAGE_ID))

    def process_batch(batch: MicroBatch) -> None:
        decoded = materialize(
            decode(batch.rows).select(*MESSAGE_TYPES, "status", "field_name").distinct()
        )
        batch.store(
            {
                quarantine: get_rejected_messages(decoded),
                accepted: decoded.filter(has_status(*ACCEPTED_STATUSES)).drop(
                    "field_name"
                ),
            }
        )

    consume_messages(
        stream_input(spark, data_dir, "cdc_messages"), quarantine, process_batch
    )
    return quarantine.read()


def cdc_change_records(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stage one typed, hashed row per upsert and matching deal, and return the staged rows."""
    root = resolve_job_dir(spark, location)
    staging = staging_table(spark, root)
    preserve_landed_rows(root, staging)

    def process_batch(batch: MicroBatch) -> None:
        tagged = with_deals(
            decode(batch.rows).filter(has_status(UPSERT)),
            RuleBook.read(spark, data_dir),
        )
        records = build_change_records(
            deduplicate_messages(
                tagged.filter(size("deals") > 0),
                *BUSINESS_COLUMNS,
                "deals",
                "op",
                "change_time",
            )
        )
        batch.store({staging: prepare_staging_rows(records)})

    consume_messages(
        stream_input(spark, data_dir, "cdc_messages"), staging, process_batch
    )
    provenance_columns = [
        "operation_type",
        "change_timestamp",
        "load_date",
        "record_source",
    ]
    changes = staging.read().filter(col("msg_offset").isNotNull())
    return changes.select(
        *MESSAGE_ID, "deal_name", *BUSINESS_COLUMNS, *provenance_columns, *STAGED_HASHES
    )

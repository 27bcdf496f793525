"""CDC traffic metrics per deal: a processing ledger by arrival time and activity by event time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    lit,
    size,
    when,
)

from dealvault.cdc.messages import (
    ACCEPTED_STATUSES,
    DELETE,
    UPSERT,
    decode,
    deduplicate_messages,
    has_status,
)
from dealvault.cdc.ordering import LATE_THRESHOLD_MS
from dealvault.cdc.records import BATCH_MINUTES, with_deals
from dealvault.functions.times import floor_minutes, millis_between
from dealvault.operators.joins import semi_join
from dealvault.rules.book import RuleBook, with_rule_columns
from dealvault.rules.predicates import Dialect
from dealvault.schemas import NO_DEAL, PRODUCT_ID
from dealvault.session import resolve_job_dir, materialize
from dealvault.sources.inputs import stream_input
from dealvault.sources.merging import (
    MergeOnReadTable,
    UpsertTable,
    make_aggregate_merge,
)
from dealvault.sources.tables import Layout, Table
from dealvault.streaming.batches import MicroBatch, consume_messages

LEDGER_KEY = ["batch_start", "kind", "deal_name"]
WINDOW_KEY = ["window_start", "deal_name"]
WINDOW_MINUTES = 60
# Allowed lateness: changes delayed longer than this are no longer relevant to their hourly window.
STALE_AFTER_MS = 24 * 60 * 60 * 1000


def build_ledger_entries(messages: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Return one row per matched upsert or delete, with the deals it is counted under in the ledger."""
    deals = when(has_status(DELETE), array(lit(NO_DEAL))).otherwise(
        rule_book.matching_deals(Dialect.RECORD)
    )
    return deduplicate_messages(
        with_rule_columns(
            decode(messages).filter(has_status(*ACCEPTED_STATUSES)), deals=deals
        ).filter(size("deals") > 0),
        floor_minutes(col("msg_timestamp"), BATCH_MINUTES).alias("batch_start"),
        col("status").alias("kind"),
        "deals",
        PRODUCT_ID,
        "change_time",
    )


def aggregate_ledger_entries(entries: DataFrame) -> DataFrame:
    return (
        entries.withColumn("deal_name", explode("deals"))
        .groupBy(*LEDGER_KEY)
        .agg(
            count("*").alias("records"),
            count_distinct(PRODUCT_ID).alias("products"),
            F.min("change_time").alias("first_change"),
            F.max("change_time").alias("last_change"),
        )
    )


def cdc_processed_ledger(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain a ledger of processed records per five-minute arrival window, kind and deal.

    Distinct product counts are not additive, so the individual entries are also stored and each
    batch recomputes the windows it affects.
    """
    root = resolve_job_dir(spark, location)
    ledger = UpsertTable(spark, f"{root}/processed_ledger", LEDGER_KEY)
    entries_table = Table(
        spark, f"{root}/processed_ledger_entries", Layout(["batch_start"])
    )

    def process_batch(batch: MicroBatch) -> None:
        window_entries = new_entries = materialize(
            build_ledger_entries(batch.rows, RuleBook.read(spark, data_dir))
        )
        if entries_table.exists:
            window_entries = new_entries.unionByName(
                semi_join(entries_table.read(), new_entries.select("batch_start"))
            )
        batch.store(
            {
                ledger: aggregate_ledger_entries(window_entries),
                entries_table: new_entries,
            }
        )

    consume_messages(
        stream_input(spark, data_dir, "cdc_messages"), ledger, process_batch
    )
    return ledger.merged()


def build_activity_rows(messages: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Return each upsert's contribution to its hourly window per matching deal, excluding stale upserts."""
    delay_ms = millis_between(col("change_time"), col("msg_timestamp"))
    upserts = decode(messages).filter(has_status(UPSERT) & (delay_ms <= STALE_AFTER_MS))
    return deduplicate_messages(
        with_deals(upserts, rule_book), "deals", "op", "change_time", "price"
    ).select(
        floor_minutes(col("change_time"), WINDOW_MINUTES).alias("window_start"),
        explode("deals").alias("deal_name"),
        lit(1).cast("bigint").alias("changes"),
        (col("op") == "c").cast("bigint").alias("creates"),
        (delay_ms > LATE_THRESHOLD_MS).cast("bigint").alias("late_changes"),
        col("price").alias("min_price"),
        col("price").alias("max_price"),
    )


def stream_deal_activity(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain each deal's upsert count, late-arrival count and price range per hourly event-time window."""
    merge_fn = make_aggregate_merge(
        WINDOW_KEY,
        changes=F.sum,
        creates=F.sum,
        late_changes=F.sum,
        min_price=F.min,
        max_price=F.max,
    )
    activity_table = MergeOnReadTable(
        spark,
        f"{resolve_job_dir(spark, location)}/deal_activity",
        merge_fn,
        Layout(WINDOW_KEY),
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.store(
            {
                activity_table: build_activity_rows(
                    batch.rows, RuleBook.read(spark, data_dir)
                )
            }
        )

    consume_messages(
        stream_input(spark, data_dir, "cdc_messages"), activity_table, process_batch
    )
    return activity_table.merged()

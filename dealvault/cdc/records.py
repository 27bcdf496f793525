"""Transformation of decoded CDC messages into warehouse records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, explode, lit, when

from dealvault.cdc.envelope import may_be_delete
from dealvault.cdc.messages import (
    ACCEPTED_STATUSES,
    DELETE,
    REJECTED_STATUSES,
    decode,
    deduplicate_messages,
    has_status,
    read_decoded,
)
from dealvault.functions.hashing import vault_hash
from dealvault.functions.times import floor_minutes
from dealvault.operators.columns import ensure_min_partitions
from dealvault.operators.joins import filter_new_keys, lookup
from dealvault.operators.picking import first_by
from dealvault.rules.book import RuleBook, with_rule_columns
from dealvault.rules.predicates import Dialect
from dealvault.schemas import (
    BUSINESS_COLUMNS,
    CHANGE_FEED,
    CHANGE_FEED_DELETE,
    FINGERPRINT_COLUMNS,
    LINK,
    LOG_ORDER,
    MESSAGE_ID,
    PRODUCT_ID,
    UPSERT_OPERATIONS,
)
from dealvault.session import resolve_job_dir
from dealvault.sources.inputs import read_input
from dealvault.sources.tables import Layout, Table

BATCH_MINUTES = 5


def with_deals(upserts: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Add a ``deals`` column listing the deals that each upsert matches."""
    return with_rule_columns(upserts, deals=rule_book.matching_deals(Dialect.RECORD))


def build_change_records(tagged: DataFrame) -> DataFrame:
    """Explode ``deals`` into one staging record per upsert and deal."""
    return tagged.select(
        *MESSAGE_ID,
        *BUSINESS_COLUMNS,
        explode("deals").alias("deal_name"),
        col("op").alias("operation_type"),
        col("change_time").alias("change_timestamp"),
        col("msg_timestamp").alias("load_date"),
        lit(CHANGE_FEED).alias("record_source"),
    )


def build_delete_records(decoded: DataFrame) -> DataFrame:
    """Build one record per delete. Deletes bypass the deal rules and remove nothing from the vault."""
    return decoded.filter(has_status(DELETE)).select(
        *MESSAGE_ID,
        PRODUCT_ID,
        vault_hash("product_hash_key"),
        col("op").alias("operation_type"),
        lit(CHANGE_FEED_DELETE).alias("record_source"),
        col("msg_timestamp").alias("load_date"),
        col("change_time").alias("change_timestamp"),
    )


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return raw rejected messages with the rejection reason. Tombstones do not count as rejected."""
    return decoded.filter(has_status(*REJECTED_STATUSES)).select(
        *MESSAGE_ID,
        "msg_timestamp",
        "msg_key",
        "msg_value",
        col("status").alias("reason"),
        "field_name",
    )


def cdc_route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's status and, for upserts and deletes, its shape, op, product id and change time."""
    detail_names = ["shape", "op", PRODUCT_ID, "change_time"]
    detail_columns = (
        when(has_status(*ACCEPTED_STATUSES), col(name)).alias(name)
        for name in detail_names
    )
    return deduplicate_messages(
        read_decoded(spark, data_dir), "status", *detail_columns
    ).drop("msg_timestamp")


def cdc_delete_records(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store the topic's deletes, each with the number of deals linked to its product."""
    table = Table(
        spark, f"{resolve_job_dir(spark, location)}/delete_impact", Layout(MESSAGE_ID)
    )
    candidates = read_input(spark, data_dir, "cdc_messages").filter(may_be_delete())
    deletes = filter_new_keys(
        build_delete_records(decode(candidates)).distinct(), table, MESSAGE_ID
    )
    staged = read_input(spark, data_dir, "stg_products")
    deal_counts = staged.groupBy(PRODUCT_ID).agg(
        count_distinct("deal_name").alias("linked_deals")
    )
    table.append(lookup(deletes, deal_counts, [PRODUCT_ID]).fillna({"linked_deals": 0}))
    return table.read()


def cdc_batch_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate deal-tagged upserts within each five-minute batch and count the occurrences of each."""
    changes = ensure_min_partitions(read_input(spark, data_dir, "product_changes_log"))
    upserts = changes.filter(col("operation_type").isin(UPSERT_OPERATIONS))
    batched = upserts.withColumn(
        "batch_start", floor_minutes(col("change_timestamp"), BATCH_MINUTES)
    )
    keys = ["batch_start", *LINK, "operation_type", *FINGERPRINT_COLUMNS[1:]]
    tagged = RuleBook.read(spark, data_dir).tag(batched, Dialect.RECORD)
    deduplicated = first_by(tagged, keys, LOG_ORDER, copies=count("*"))
    return deduplicated.select(*keys, "change_timestamp", "quantity", "copies")

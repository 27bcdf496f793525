"""Incrementally update the vault from the CDC topic, or end to end from the source table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, expr, lit

from dealvault.cdc.change_log import Topic
from dealvault.cdc.topic import VAULT_CONSUMER_GROUP
from dealvault.operators.joins import lookup
from dealvault.operators.picking import last_by
from dealvault.rules.book import RuleBook
from dealvault.schemas import BUSINESS_COLUMNS, LINK, MESSAGE_ID, PRODUCT_ID
from dealvault.session import resolve_job_dir
from dealvault.sources.inputs import stream_files, stream_input
from dealvault.streaming.batches import MicroBatch, consume
from dealvault.streaming.capture import capture_inserts
from dealvault.streaming.consumer import ChangeConsumer
from dealvault.vault.models import HUB_DEAL, LINK_PRODUCT_DEAL
from dealvault.vault.warehouse import Warehouse

# A published message's timestamp is its source row's update time. Break ties on the business columns,
# since offsets would depend on how the rows were batched.
SOURCE_ORDER = ["msg_timestamp", *BUSINESS_COLUMNS]


def publish_stream(changes_df: DataFrame, topic: Topic) -> None:
    """Publish new rows from a change log stream to the topic."""

    def publish_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(topic.table):
            topic.publish(batch.rows, **batch.progress)

    consume(changes_df, topic.table, publish_batch)


def sync(
    warehouse: Warehouse, data_dir: str, group: str = VAULT_CONSUMER_GROUP
) -> ChangeConsumer:
    """Stage new changes from the topic, load them into the vault, and publish the group's offsets."""
    consumer = ChangeConsumer.of(warehouse.spark, warehouse.root, data_dir)
    consumer.run(stream_input(warehouse.spark, data_dir, "cdc_messages"))
    warehouse.catch_up()
    consumer.publish_positions(group)
    return consumer


def cdc_vault_sync(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    group: str = VAULT_CONSUMER_GROUP,
) -> DataFrame:
    """Stage new changes from the topic, load them into the vault, and return a CDC summary per link."""
    warehouse = Warehouse(spark, resolve_job_dir(spark, location))
    consumer = sync(warehouse, data_dir, group)

    link_keys = ["product_deal_hash_key", *LINK]
    arrival_order = ["load_date", *MESSAGE_ID]
    latest_df = last_by(
        consumer.staged_changes().select(
            *link_keys, *arrival_order, "price", "revenue"
        ),
        link_keys,
        arrival_order,
        staged_rows=count("*"),
        first_load_date=F.min("load_date"),
    )
    linked_df = latest_df.join(
        warehouse.read(LINK_PRODUCT_DEAL), "product_deal_hash_key", "left_semi"
    )
    delete_counts_df = consumer.deletes.read().groupBy(PRODUCT_ID).count()
    return lookup(linked_df, delete_counts_df, [PRODUCT_ID]).select(
        *link_keys,
        "staged_rows",
        "first_load_date",
        col("load_date").alias("last_load_date"),
        "price",
        "revenue",
        coalesce("count", lit(0)).alias("delete_messages"),
    )


def cdc_source_to_vault(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Capture, publish, consume and load new source rows, and return control totals per deal.

    Each of the four stages tracks its own progress, so a run resumes where the previous one stopped.
    """
    root = resolve_job_dir(spark, location)
    warehouse = Warehouse(spark, root)
    topic = Topic(spark, f"{root}/topic")
    consumer = ChangeConsumer(
        spark, root, partial(RuleBook.read, spark, data_dir), "capture", SOURCE_ORDER
    )
    change_log = capture_inserts(stream_input(spark, data_dir, "products"), root)
    publish_stream(stream_files(spark, change_log, "product_changes_log"), topic)
    consumer.run(topic.stream())
    warehouse.catch_up()

    totals_df = (
        consumer.staged_changes()
        .groupBy("deal_hash_key")
        .agg(
            count_distinct(PRODUCT_ID).alias("links"),
            count("*").alias("staged_rows"),
            F.min("load_date").alias("first_load_date"),
            F.max("load_date").alias("last_load_date"),
            expr("bit_xor(DISTINCT product_hash_diff)").alias("diff_xor"),
        )
    )
    deals_df = warehouse.read(HUB_DEAL).select(
        "deal_hash_key", col("deal_business_key").alias("deal_name")
    )
    return deals_df.join(totals_df, "deal_hash_key")

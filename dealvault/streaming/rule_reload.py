"""Change log tagging across a cutover from one rule workbook to the next."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from dealvault.functions.times import instant
from dealvault.operators.columns import ensure_min_partitions
from dealvault.rules.book import RuleBook
from dealvault.rules.predicates import Dialect
from dealvault.schemas import PRODUCT_ID, UPSERT_OPERATIONS
from dealvault.session import resolve_job_dir
from dealvault.sources.inputs import stream_input
from dealvault.sources.tables import Table
from dealvault.streaming.batches import MicroBatch, consume


def tag_by_effective_rules(
    changes: DataFrame, old_rules: RuleBook, new_rules: RuleBook, cutover_time: datetime
) -> DataFrame:
    """Tag each change using the workbook in effect at its timestamp, recorded in ``rule_set``."""
    is_before_cutover = col("change_timestamp") < instant(cutover_time)
    old_tagged = old_rules.tag(
        changes.filter(is_before_cutover), Dialect.RECORD
    ).withColumn("rule_set", lit("old"))
    new_tagged = new_rules.tag(
        changes.filter(~is_before_cutover), Dialect.RECORD
    ).withColumn("rule_set", lit("new"))
    return old_tagged.union(new_tagged)


def stream_rule_reload(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cutover_time: datetime = datetime(2025, 6, 1),
) -> DataFrame:
    """Tag change log upserts, reloading both workbooks for each batch, and return totals per workbook and deal."""
    tagged_table = Table(spark, f"{resolve_job_dir(spark, location)}/tagged_changes")

    def process_batch(batch: MicroBatch) -> None:
        old_rules = RuleBook.read(spark, data_dir)
        new_rules = RuleBook.read(spark, data_dir, "deal_rules_next")
        batch.store(
            {
                tagged_table: tag_by_effective_rules(
                    ensure_min_partitions(batch.rows),
                    old_rules,
                    new_rules,
                    cutover_time,
                )
            }
        )

    changes = stream_input(spark, data_dir, "product_changes_log")
    consume(
        changes.filter(col("operation_type").isin(UPSERT_OPERATIONS)),
        tagged_table,
        process_batch,
    )
    return (
        tagged_table.read()
        .groupBy("rule_set", "deal_name")
        .agg(
            count("*").alias("changes"),
            count_distinct(PRODUCT_ID).alias("products"),
            F.min("change_timestamp").alias("first_change"),
            F.max("change_timestamp").alias("last_change"),
        )
    )

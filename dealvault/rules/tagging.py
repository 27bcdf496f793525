"""Tag products and change records with their matching deals."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, col, inline, lit, size

from dealvault.functions.times import instant, now
from dealvault.operators.columns import ensure_min_partitions
from dealvault.rules.book import (
    RuleBook,
    build_conjunction,
    typed_array,
    with_rule_columns,
)
from dealvault.rules.predicates import Condition, Dialect, text_literal
from dealvault.schemas import (
    BUSINESS_COLUMNS,
    INITIAL_LOAD,
    PRODUCT_ID,
    UPSERT_OPERATIONS,
)
from dealvault.sources.inputs import read_input
from dealvault.sources.products import read_current_products


def extract_deals(
    products_df: DataFrame, book: RuleBook, load_time: datetime
) -> DataFrame:
    """Extract the full source history of every deal in a single scan and add staging metadata."""
    source_df = products_df.select(*BUSINESS_COLUMNS)
    if len(book.deals) > 1:
        tagged_df = book.tag(ensure_min_partitions(source_df), Dialect.BATCH)
    else:
        tagged_df = book.extract(source_df, next(iter(book.deals), ""), Dialect.BATCH)
    return tagged_df.withColumns(
        {"load_date": instant(load_time), "record_source": lit(INITIAL_LOAD)}
    )


def extract_single_deal(
    spark: SparkSession,
    data_dir: str,
    deal: str = "Velquon",
    load_time: datetime | None = None,
) -> DataFrame:
    """Extract one deal's source rows with staging metadata. ``load_time`` defaults to the current time."""
    book = RuleBook.read(spark, data_dir).only([deal])
    return extract_deals(
        read_input(spark, data_dir, "products"), book, load_time or now()
    )


def tag_deals_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per source row and matching deal, using the batch dialect."""
    tagged_df = RuleBook.read(spark, data_dir).tag(
        ensure_min_partitions(read_input(spark, data_dir, "products")), Dialect.BATCH
    )
    return tagged_df.select(PRODUCT_ID, "updated_at", "price", "deal_name")


def tag_deals_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the matching deals for each upsert in the change log, using the record dialect."""
    changes_df = ensure_min_partitions(
        read_input(spark, data_dir, "product_changes_log")
    )
    upserts_df = changes_df.filter(col("operation_type").isin(UPSERT_OPERATIONS))
    deal_names = RuleBook.read(spark, data_dir).matching_deals(Dialect.RECORD)
    return with_rule_columns(upserts_df, deal_names=deal_names).select(
        PRODUCT_ID,
        "change_timestamp",
        "operation_type",
        "deal_names",
        size("deal_names").alias("deal_count"),
    )


def tag_with_alternatives(df: DataFrame, book: RuleBook) -> DataFrame:
    """Tag rows using the record dialect, splitting conditions into alternative groups at each OR.

    Adds ``deal_name``, ``first_group`` (the 1-based index of the first matching group) and
    ``and_only`` (whether the row also matches when all conditions are combined with AND).
    """

    def build_match_sql(name: str, conditions: Sequence[Condition]) -> str:
        and_only = f"coalesce({build_conjunction(conditions, Dialect.RECORD)}, false)"
        when_clauses = " ".join(
            f"WHEN {build_conjunction(group, Dialect.RECORD)} THEN struct("
            f"{text_literal(name)} AS deal_name, {group_number} AS first_group, {and_only} AS and_only)"
            for group_number, group in enumerate(_split_or_groups(conditions), start=1)
        )
        return f"CASE {when_clauses} END"

    match_results = typed_array(
        (build_match_sql(name, conditions) for name, conditions in book.deals.items()),
        "struct<deal_name: string, first_group: int, and_only: boolean>",
    )
    matched_df = with_rule_columns(df, _matches=array_compact(match_results))
    return matched_df.select(*df.columns, inline("_matches"))


def tag_deals_with_or(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deals each current product would match if the workbook's OR connectors were applied."""
    tagged_df = tag_with_alternatives(
        read_current_products(spark, data_dir), RuleBook.read(spark, data_dir)
    )
    return tagged_df.select(PRODUCT_ID, "deal_name", "first_group", "and_only")


def _split_or_groups(conditions: Sequence[Condition]) -> list[list[Condition]]:
    groups: list[list[Condition]] = [[]]
    for condition in conditions:
        groups[-1].append(condition)
        if condition.connector == "OR":
            groups.append([])
    return [group for group in groups if group]

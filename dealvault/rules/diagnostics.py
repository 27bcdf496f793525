"""Diagnostics that identify which conditions exclude products from a deal."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    arrays_zip,
    col,
    concat,
    explode,
    find_in_set,
    inline,
    substring_index,
    when,
)

from dealvault.rules.book import RuleBook, with_rule_columns
from dealvault.rules.conditions import clean_conditions
from dealvault.rules.predicates import Dialect
from dealvault.schemas import LINK, PRODUCT_ID
from dealvault.sources.inputs import read_input
from dealvault.sources.products import read_current_products
from dealvault.sources.workbook import read_rules
from dealvault.vault.staging import get_latest_staged


def failures_by_dialect(products_df: DataFrame, book: RuleBook) -> DataFrame:
    """Return the failed conditions per product and deal in the ``batch`` and ``record`` dialects.

    Each product expands to one row per deal, so filter or aggregate the result in the same stage.
    """
    failures_df = with_rule_columns(
        products_df,
        batch=book.failures(Dialect.BATCH),
        record=book.failures(Dialect.RECORD),
    )
    failures_by_deal = arrays_zip(book.names().alias("deal_name"), "batch", "record")
    return failures_df.select(PRODUCT_ID, inline(failures_by_deal))


def rule_condition_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products that match each condition per dialect, and those that fail only that condition."""
    rules_df = read_rules(spark, data_dir)
    outcome_counts_df = (
        failures_by_dialect(
            read_current_products(spark, data_dir), RuleBook.of(rules_df)
        )
        .groupBy("deal_name", "batch", "record")
        .count()
    )
    seq = col("seq").cast("string")

    def is_satisfied(failures_column: str) -> Column:
        return col("fault").isNull() & (find_in_set(seq, failures_column) == 0)

    def count_products(predicate: Column) -> Column:
        return F.sum(when(predicate, col("count")).otherwise(0))

    return (
        clean_conditions(rules_df)
        .join(outcome_counts_df, "deal_name", "left")
        .groupBy("deal_name", "seq", "rule_operator")
        .agg(
            count_products(is_satisfied("batch")).alias("batch_hits"),
            count_products(is_satisfied("record")).alias("record_hits"),
            count_products(col("record") == seq).alias("sole_blocked"),
        )
    )


def rule_dialect_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that a batch load and the CDC consumer would assign to different deals."""
    book = RuleBook.read(spark, data_dir)
    deals_by_dialect = {
        dialect.value: book.matching_deals(dialect) for dialect in Dialect
    }
    mismatched_deals = concat(
        array_except("batch", "record"), array_except("record", "batch")
    )
    mismatches_df = with_rule_columns(
        read_current_products(spark, data_dir), **deals_by_dialect
    ).withColumn("deal_name", explode(mismatched_deals))
    failed_seqs = concat(
        *(book.failures_of("deal_name", dialect) for dialect in Dialect)
    )
    return with_rule_columns(mismatches_df, failed=failed_seqs).select(
        *LINK,
        when(array_contains("batch", col("deal_name")), "batch")
        .otherwise("record")
        .alias("matched_by"),
        substring_index("failed", ",", 1).cast("bigint").alias("first_seq"),
    )


def staged_rule_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged product-deal links that do not match the current rules, with their failed conditions."""
    book = RuleBook.read(spark, data_dir)
    invalid_deals = book.only(
        name
        for name, conditions in book.deals.items()
        if any(cond.fault for cond in conditions)
    )
    links_df = get_latest_staged(read_input(spark, data_dir, "stg_products"), LINK)
    reason = (
        when(col("failed_seqs").isNull(), "deal_removed")
        .when(array_contains(invalid_deals.names(), col("deal_name")), "faulty_rule")
        .otherwise("condition_failed")
    )
    return (
        with_rule_columns(
            links_df, failed_seqs=book.failures_of("deal_name", Dialect.RECORD)
        )
        .filter(~col("failed_seqs").eqNullSafe(""))
        .select(*LINK, "load_date", reason.alias("reason"), "failed_seqs")
    )

"""Reports on deal coverage of the product catalogue under the current and proposed rules."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    size,
    struct,
    when,
)

from dealvault.functions.text import normalise_label, normalise_label_or_empty
from dealvault.operators.columns import ensure_min_partitions
from dealvault.rules.book import RuleBook, with_rule_columns
from dealvault.rules.conditions import clean_conditions
from dealvault.rules.predicates import Dialect
from dealvault.schemas import PRODUCT_ID
from dealvault.sources.inputs import read_input
from dealvault.sources.products import read_current_products
from dealvault.sources.workbook import read_rules


def deal_membership_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of products and revenue by number of matching deals."""
    histogram_df = (
        _with_deal_count(spark, data_dir)
        .groupBy("deal_count")
        .agg(count("*").alias("products"), F.sum("revenue").alias("revenue"))
    )
    # An unpartitioned window is safe here: the histogram has at most (number of deals + 1) rows.
    share = col("products") / F.sum("products").over(Window.partitionBy())
    return histogram_df.select(
        "deal_count", "products", share.alias("share"), "revenue"
    )


def untagged_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and revenue of products that match no deal, by category and brand."""
    is_untagged = col("deal_count") == 0
    top_product_id = F.min(when(is_untagged, struct(-col("revenue"), PRODUCT_ID)))[
        PRODUCT_ID
    ]
    return (
        _with_deal_count(spark, data_dir)
        .groupBy(
            normalise_label("category").alias("category"),
            normalise_label_or_empty("brand").alias("brand"),
        )
        .agg(
            count("*").alias("products"),
            count_if(is_untagged).alias("untagged"),
            F.sum(when(is_untagged, col("revenue"))).alias("untagged_revenue"),
            top_product_id.alias("top_product_id"),
        )
        .filter(col("untagged") > 0)
    )


def find_membership_changes(
    products_df: DataFrame, old_book: RuleBook, new_book: RuleBook
) -> DataFrame:
    """Return the products that enter or leave a deal between two versions of the workbook.

    Only deals whose conditions changed are evaluated.
    """
    changed_deals = old_book.changed_in(new_book)
    memberships_df = with_rule_columns(
        products_df,
        before=old_book.only(changed_deals).matching_deals(Dialect.BATCH),
        after=new_book.only(changed_deals).matching_deals(Dialect.BATCH),
    )
    membership_diff = concat(
        array_except("after", "before"), array_except("before", "after")
    )
    deal_name = col("deal_name")
    effect = when(array_contains("after", deal_name), "enters").otherwise("leaves")
    status = (
        when(~array_contains(old_book.names(), deal_name), "added")
        .when(~array_contains(new_book.names(), deal_name), "removed")
        .otherwise("edited")
    )
    return memberships_df.withColumn("deal_name", explode(membership_diff)).select(
        PRODUCT_ID,
        "deal_name",
        effect.alias("effect"),
        status.alias("deal_status"),
        "revenue",
    )


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that would enter or leave each deal under the proposed rules."""
    old_book = RuleBook.read(spark, data_dir)
    new_book = RuleBook.read(spark, data_dir, "deal_rules_next")
    return find_membership_changes(
        read_current_products(spark, data_dir), old_book, new_book
    )


def approx_rule_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of source rows that each proposed deal would extract.

    The result is exact: tagging scans only the columns used by the rules and shuffles only per-deal counts.
    """
    products_df = read_input(spark, data_dir, "products")
    rules_df = read_rules(spark, data_dir, "deal_rules_next")
    source_count = products_df.count()
    matches_df = (
        RuleBook.of(rules_df)
        .tag(ensure_min_partitions(products_df), Dialect.BATCH)
        .select("deal_name", lit(1).alias("rows"))
    )
    return (
        matches_df.union(clean_conditions(rules_df).select("deal_name", lit(0)))
        .groupBy("deal_name")
        .agg(
            lit(source_count).cast("bigint").alias("source_rows"),
            (F.sum("rows") / max(source_count, 1)).alias("estimated_share"),
        )
    )


def _with_deal_count(spark: SparkSession, data_dir: str) -> DataFrame:
    deal_names = RuleBook.read(spark, data_dir).matching_deals(Dialect.BATCH)
    return with_rule_columns(
        read_current_products(spark, data_dir), deal_count=size(deal_names)
    )

"""Sales marts per deal, by month, category, product and shop.

All marts use the latest version of each month's measures, since summing versions would double count.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    grouping,
    row_number,
    try_divide,
    when,
)

from dealvault.functions.text import normalise_label, normalise_label_or_empty
from dealvault.functions.times import YEAR_MONTH_PATTERN
from dealvault.operators.joins import lookup, semi_join
from dealvault.operators.sequences import with_window_columns, position, running_sum
from dealvault.schemas import AMOUNT_TOTAL_TYPE, LINK, PRODUCT_ID
from dealvault.session import resolve_job_dir, materialize
from dealvault.sources.inputs import read_input
from dealvault.sources.tables import Table, deal_layout
from dealvault.vault.staging import get_latest_measures, get_latest_attributes

DEAL_MONTH_KEYS = ["deal_name", "sale_month"]


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """Return the quotient as a double, or null if ``denominator`` is 0."""
    numerator, denominator = (
        col(arg) if isinstance(arg, str) else arg for arg in (numerator, denominator)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def get_valid_monthly_sales(staged: DataFrame) -> DataFrame:
    """Return the latest measures for sales months in yyyy-MM format."""
    return get_latest_measures(
        staged.filter(col("sale_month").rlike(YEAR_MONTH_PATTERN))
    )


def aggregate_link_sales(staged: DataFrame, *attributes: str) -> DataFrame:
    """Sum each link's revenue and quantity over all months and join the latest product ``attributes``."""
    totals = get_latest_measures(staged).groupBy(*LINK).agg(*_sum_sales_measures())
    return totals.join(get_latest_attributes(staged, *attributes), PRODUCT_ID)


def mart_deal_month(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write product counts, revenue and units sold per deal and sales month."""
    summary = (
        get_latest_measures(read_input(spark, data_dir, "stg_products"))
        .groupBy(*DEAL_MONTH_KEYS)
        .agg(
            count("*").alias("products"),
            count_if(col("quantity") > 0).alias("selling_products"),
            *_sum_sales_measures(),
        )
    )
    mart = Table(
        spark,
        f"{resolve_job_dir(spark, location)}/mart_deal_month",
        deal_layout("sale_month"),
    )
    mart.replace(summary.withColumn("unit_revenue", safe_divide("revenue", "quantity")))
    return mart.read()


def mart_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each deal's sales by category and brand, with subtotals per category and deal."""
    link_sales = aggregate_link_sales(
        read_input(spark, data_dir, "stg_products"), "category", "brand"
    )
    brand_sales = link_sales.groupBy(
        "deal_name",
        normalise_label("category").alias("category"),
        normalise_label_or_empty("brand").alias("brand"),
    ).agg(count("*").alias("products"), *_sum_sales_measures())
    level = (
        when(grouping("category") == 1, "deal")
        .when(grouping("brand") == 1, "category")
        .otherwise("brand")
    )
    group_keys = ["deal_name", "category", "brand"]
    # Each product has one category and one brand, so product counts are additive in the rollup too.
    return (
        brand_sales.groupingSets(
            [group_keys, group_keys[:2], group_keys[:1]], *group_keys
        )
        .agg(
            level.alias("rollup_level"),
            F.sum("products").alias("products"),
            *_sum_sales_measures(),
        )
        .select(
            "deal_name",
            "rollup_level",
            "category",
            "brand",
            "products",
            "revenue",
            "quantity",
        )
    )


def mart_top_products(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the top products by revenue per deal and month, with their revenue share."""
    staged = read_input(spark, data_dir, "stg_products")
    sales = get_valid_monthly_sales(staged)
    # Spark's window group limit keeps only the top rows per group in each task before the shuffle.
    rank = row_number().over(
        Window.partitionBy(*DEAL_MONTH_KEYS).orderBy(desc("revenue"), PRODUCT_ID)
    )
    top_products = sales.withColumn("revenue_rank", rank).filter(
        col("revenue_rank") <= top
    )
    top_products = materialize(
        top_products.join(
            sales.groupBy(*DEAL_MONTH_KEYS).agg(F.sum("revenue").alias("total")),
            DEAL_MONTH_KEYS,
        )
    )
    product_names = get_latest_attributes(
        semi_join(staged, top_products.select(PRODUCT_ID)), "product_name"
    )
    return top_products.join(product_names, PRODUCT_ID).select(
        *DEAL_MONTH_KEYS,
        "revenue_rank",
        PRODUCT_ID,
        "product_name",
        "revenue",
        "quantity",
        safe_divide("revenue", "total").alias("revenue_share"),
    )


def mart_shop_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank shops by revenue within each deal, with their individual and cumulative revenue shares."""
    link_sales = aggregate_link_sales(
        read_input(spark, data_dir, "stg_products"), "shop_name"
    )
    shop_sales = link_sales.groupBy("deal_name", "shop_name").agg(
        count("*").alias("products"), _sum_revenue()
    )
    ranked = with_window_columns(
        shop_sales.withColumn("shortfall", -col("revenue")),
        ["deal_name"],
        ["shortfall", "shop_name"],
        shop_rank=position(),
        cumulative=running_sum(col("revenue")),
    )
    totals = ranked.groupBy("deal_name").agg(F.sum("revenue").alias("total"))
    return lookup(ranked, totals, ["deal_name"]).select(
        *shop_sales.columns,
        col("shop_rank").cast("int"),
        safe_divide("revenue", "total").alias("share"),
        safe_divide("cumulative", "total").alias("cumulative_share"),
    )


def _sum_revenue() -> Column:
    return F.sum("revenue").cast(AMOUNT_TOTAL_TYPE).alias("revenue")


def _sum_sales_measures() -> list[Column]:
    return [_sum_revenue(), F.sum("quantity").alias("quantity")]

"""Revenue trends per deal: month-over-month growth and revenue at historical prices."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    format_string,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from dealvault.functions.times import to_month_index, parse_month_index
from dealvault.marts.sales import DEAL_MONTH_KEYS, get_valid_monthly_sales, safe_divide
from dealvault.schemas import AMOUNT_TOTAL_TYPE, LINK, PRODUCT_ID
from dealvault.sources.inputs import read_input
from dealvault.vault.staging import get_latest_attributes


def mart_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each deal's month-over-month revenue change by entering, leaving and continuing products."""
    sales = get_valid_monthly_sales(read_input(spark, data_dir, "stg_products"))
    # Emit each row twice: once for its own month, and once as the next month's previous value.
    exploded = sales.withColumn("ahead", explode(lit([0, 1])))
    is_current = col("ahead") == 0
    revenue_pairs = exploded.groupBy(
        *LINK, (parse_month_index(col("sale_month")) + col("ahead")).alias("month")
    ).agg(
        F.max(when(is_current, col("revenue"))).alias("now"),
        F.max(when(~is_current, col("revenue"))).alias("before"),
    )
    current, previous = col("now"), col("before")
    current_total = _sum_or_zero(current)
    previous_total = _sum_or_zero(previous)
    month_label = format_string(
        "%04d-%02d", expr("month DIV 12"), col("month") % 12 + 1
    )
    return (
        revenue_pairs.groupBy("deal_name", "month")
        .agg(
            month_label.alias("sale_month"),
            current_total.alias("revenue"),
            previous_total.alias("previous_revenue"),
            when(
                previous_total > 0,
                safe_divide(current_total - previous_total, previous_total),
            ).alias("growth"),
            _sum_or_zero(when(previous.isNull(), current)).alias("entered_revenue"),
            _sum_or_zero(when(current.isNull(), previous)).alias("left_revenue"),
            _sum_or_zero(current - previous).alias("continuing_change"),
            count(current).alias("products"),
        )
        .filter(col("products") > 0)
        .drop("month", "products")
    )


def build_monthly_price_history(staged: DataFrame) -> DataFrame:
    """Collect each product's month-end ``prices``, latest first. The array is bounded at one entry per load month."""
    monthly = staged.withColumn("month", to_month_index(col("load_date")))
    month_end_prices = get_latest_attributes(monthly, "price", per=["month"])
    prices = sort_array(collect_list(struct("month", "price")), asc=False)
    return month_end_prices.groupBy(PRODUCT_ID).agg(prices.alias("prices"))


def revenue_at_historic_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported revenue per deal and month with units sold valued at the price as of month end."""
    staged = read_input(spark, data_dir, "stg_products")
    prices_as_of_month = F.filter(
        "prices", lambda entry: entry["month"] <= col("month")
    )
    price = col("price")
    return (
        get_valid_monthly_sales(staged)
        .withColumn("month", parse_month_index(col("sale_month")))
        .join(build_monthly_price_history(staged), PRODUCT_ID)
        .withColumn("price", get(prices_as_of_month, 0)["price"])
        .groupBy(*DEAL_MONTH_KEYS)
        .agg(
            count(price).alias("priced_products"),
            count_if(price.isNull()).alias("unpriced_products"),
            _sum_or_zero(when(price.isNotNull(), col("revenue"))).alias(
                "reported_revenue"
            ),
            _sum_or_zero(
                col("quantity").cast("decimal(19,0)") * price, "decimal(38,2)"
            ).alias("list_revenue"),
        )
    )


def _sum_or_zero(amounts: Column, data_type: str = AMOUNT_TOTAL_TYPE) -> Column:
    return coalesce(F.sum(amounts), lit(0)).cast(data_type)

"""Single-pass, sketch-based estimates of deal reach and price quantiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    trunc,
    xxhash64,
)

from dealvault.functions.text import normalise_label
from dealvault.functions.times import format_month
from dealvault.schemas import PRODUCT_ID
from dealvault.session import resolve_job_dir
from dealvault.sources.inputs import read_input
from dealvault.sources.merging import MergeOnReadTable, make_aggregate_merge
from dealvault.sources.products import read_current_products
from dealvault.sources.tables import Layout

PERIOD_KEYS = ["deal_name", "load_period"]
# HyperLogLog with 2^14 registers has a standard error of 0.8 %.
HLL_PRECISION = 14
PRICE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

combine_sketches = make_aggregate_merge(
    PERIOD_KEYS, row_count=F.sum, products=hll_union_agg, shops=hll_union_agg
)


def get_reach_table(spark: SparkSession, root: str) -> MergeOnReadTable:
    """Return the sketch table. Appended ``build_reach_sketches`` output is merged by deal and month on read."""
    return MergeOnReadTable(
        spark, f"{root}/deal_reach", combine_sketches, Layout(PERIOD_KEYS)
    )


def build_reach_sketches(staged: DataFrame) -> DataFrame:
    """Return the row count and HyperLogLog sketches of products and shops per deal and load month."""
    by_deal_month = staged.groupBy(
        "deal_name", trunc(col("load_date").cast("date"), "month").alias("load_period")
    )
    return by_deal_month.agg(
        count("*").alias("row_count"),
        hll_sketch_agg(PRODUCT_ID, HLL_PRECISION).alias("products"),
        # Sketches ignore empty strings, so hash the name to include them in the count.
        hll_sketch_agg(xxhash64("shop_name"), HLL_PRECISION).alias("shops"),
    ).withColumn("load_period", format_month(col("load_period")))


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct products and shops per deal and month, with overall totals under the period 'all'."""
    periods = sketches.withColumn(
        "load_period", explode(array("load_period", lit("all")))
    )
    return combine_sketches(periods).withColumns(
        {name: hll_sketch_estimate(name) for name in ("products", "shops")}
    )


def approx_deal_reach(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write each deal's product and shop sketches and return estimated distinct counts per load month and overall."""
    table = get_reach_table(spark, resolve_job_dir(spark, location))
    table.replace(build_reach_sketches(read_input(spark, data_dir, "stg_products")))
    return estimate_reach(table.read())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate current price quantiles per category, within 0.1 % rank error, for choosing price bands."""
    # The sketch stores doubles, so convert prices to integer cents, which doubles represent exactly.
    quantile_cents = percentile_approx(
        (col("price") * 100).cast("bigint"), list(PRICE_QUANTILES.values()), 1000
    )
    min_price = F.min("price")
    max_price = F.max("price")
    quantiles = (
        greatest(
            min_price,
            least(max_price, quantile_cents[index].cast("decimal(19,0)") / 100),
        )
        .cast("decimal(18,2)")
        .alias(name)
        for index, name in enumerate(PRICE_QUANTILES)
    )
    return (
        read_current_products(spark, data_dir)
        .filter(col("price") > 0)
        .groupBy(normalise_label("category").alias("category"))
        .agg(
            count("*").alias("products"),
            min_price.alias("min_price"),
            max_price.alias("max_price"),
            *quantiles,
        )
    )

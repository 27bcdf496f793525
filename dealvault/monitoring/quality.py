"""Reports on source data quality and on attribute changes that the vault does not detect."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    explode,
    get,
    length,
    lit,
    posexplode,
    when,
)

from dealvault.functions.hashing import with_hashes
from dealvault.functions.text import trimmed
from dealvault.functions.times import YEAR_MONTH_PATTERN
from dealvault.operators.sequences import with_window_columns_allow_ties, lag_struct
from dealvault.schemas import (
    ATTRIBUTE_COLUMNS,
    BUSINESS_COLUMNS,
    PRODUCT_ID,
    TEXT_COLUMNS,
)
from dealvault.sources.inputs import read_input
from dealvault.sources.products import VERSION_ORDER

UNTRACKED_ATTRIBUTES = [
    name for name in ATTRIBUTE_COLUMNS if name not in ("product_name", "price")
]


def source_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank, padded, distinct and out-of-range values in each source business column.

    A single scan computes value counts for all columns, so the checks run only on distinct values.
    """
    # Adding zero normalises -0.0 to 0.0, so both count as the same rating.
    rating = (col("product_rating") + 0.0).cast("float")
    products = read_input(spark, data_dir, "products").withColumn(
        "product_rating", rating
    )
    unpivoted = posexplode(
        array(*(col(name).cast("string") for name in BUSINESS_COLUMNS))
    ).alias("field", "value")
    placeholder_rows = spark.range(len(BUSINESS_COLUMNS), numPartitions=1).select(
        col("id").cast("int"), lit(None), lit(0)
    )
    value_counts = (
        products.select(unpivoted)
        .groupBy("field", "value")
        .count()
        .union(placeholder_rows)
    )
    value = col("value")
    is_text = col("field_name").isin(TEXT_COLUMNS)
    is_blank = trimmed(value) == ""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        value_counts.withColumn("field_name", get(lit(BUSINESS_COLUMNS), "field"))
        .groupBy("field_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count(value).alias("distinct_count"),
            when(is_text, count_rows_where(is_blank)).alias("blank_count"),
            when(
                is_text, count_rows_where(~is_blank & (trimmed(value) != value))
            ).alias("padded_count"),
            when(is_text, F.max(length(value))).alias("max_length"),
            count_rows_where(_out_of_range(col("field_name"), value)).alias(
                "invalid_count"
            ),
        )
    )


def find_undetected_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes per attribute that leave the hash diff unchanged and so are missing from the vault history."""
    versions = with_hashes(
        read_input(spark, data_dir, "products").select(*VERSION_ORDER),
        "product_hash_diff",
    )
    # A duplicate equals the previous row and yields no change, so no shuffle is needed to deduplicate.
    with_previous = with_window_columns_allow_ties(
        versions,
        [PRODUCT_ID],
        VERSION_ORDER,
        before=lag_struct("product_hash_diff", *UNTRACKED_ATTRIBUTES),
    )
    changed_attributes = (
        when(~col(name).eqNullSafe(col(f"before.{name}")), name)
        for name in UNTRACKED_ATTRIBUTES
    )
    is_undetected = col("product_hash_diff") == col("before.product_hash_diff")
    changes = with_previous.filter(col("before").isNotNull()).select(
        explode(array_compact(array(*changed_attributes))).alias("attribute_name"),
        PRODUCT_ID,
        when(is_undetected, col(PRODUCT_ID)).alias("unseen_in"),
    )
    placeholder_rows = spark.range(1, numPartitions=1).select(
        explode(lit(UNTRACKED_ATTRIBUTES)), lit(None), lit(None)
    )
    return (
        changes.union(placeholder_rows)
        .groupBy("attribute_name")
        .agg(
            count(PRODUCT_ID).alias("changes"),
            count("unseen_in").alias("unseen_changes"),
            count_distinct("unseen_in").alias("products_affected"),
        )
    )


def _out_of_range(field: Column, value: Column) -> Column:
    numeric_value = value.try_cast("double")
    return (
        when(field == "price", numeric_value <= 0)
        .when(field.isin("revenue", "quantity"), numeric_value < 0)
        .when(field == "product_rating", ~numeric_value.between(0, 5))
        .when(field == "sale_month", ~value.rlike(YEAR_MONTH_PATTERN))
    )

"""Product overlap between deals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    posexplode,
    size,
    sort_array,
)

from dealvault.operators.components import connected_components
from dealvault.operators.joins import lookup
from dealvault.schemas import LINK, PRODUCT_ID
from dealvault.session import materialize
from dealvault.sources.inputs import read_input

# Two deals are neighbours if they share at least 1/N of the smaller deal's products, where N is this value.
NEIGHBOUR_OVERLAP_DIVISOR = 3


def count_deal_combinations(staged: DataFrame) -> DataFrame:
    """Count the ``products`` that belong to each exact combination of ``deals``, given as a sorted array.

    Array length is bounded by the number of deals regardless of row count, and there are far fewer
    combinations than products. All other overlap counts are derived from this result.
    """
    memberships = staged.select(*LINK).distinct().groupBy(PRODUCT_ID)
    deals_per_product = memberships.agg(
        sort_array(collect_list("deal_name")).alias("deals")
    )
    return materialize(
        deals_per_product.groupBy("deals").agg(count("*").alias("products"))
    )


def count_products_per_deal(combinations: DataFrame) -> DataFrame:
    exploded = combinations.select(explode("deals").alias("deal_name"), "products")
    return exploded.groupBy("deal_name").agg(F.sum("products").alias("products"))


def count_shared_products(combinations: DataFrame) -> DataFrame:
    """Return overlapping deal pairs with each deal's product count and the number of shared products."""
    subsequent_deals = F.slice("deals", col("index") + 2, size("deals"))
    pairs = (
        combinations.select("*", posexplode("deals").alias("index", "deal_a"))
        .select("deal_a", explode(subsequent_deals).alias("deal_b"), "products")
        .groupBy("deal_a", "deal_b")
        .agg(F.sum("products").alias("shared"))
    )
    product_counts = count_products_per_deal(combinations)
    for side in ("a", "b"):
        pairs = pairs.join(
            product_counts.toDF(f"deal_{side}", f"products_{side}"), f"deal_{side}"
        )
    return pairs.select("deal_a", "deal_b", "products_a", "products_b", "shared")


def deal_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared product count and Jaccard similarity for each overlapping pair of loaded deals."""
    pairs = count_shared_products(
        count_deal_combinations(read_input(spark, data_dir, "stg_products"))
    )
    return pairs.withColumn(
        "jaccard", expr("shared / (products_a + products_b - shared)")
    )


def deal_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster deals connected by high product overlap into families that could share a mart."""
    combinations = count_deal_combinations(read_input(spark, data_dir, "stg_products"))
    has_high_overlap = col("shared") * NEIGHBOUR_OVERLAP_DIVISOR >= least(
        "products_a", "products_b"
    )
    components = connected_components(
        count_shared_products(combinations)
        .filter(has_high_overlap)
        .select("deal_a", "deal_b")
    )
    deals = materialize(
        count_products_per_deal(combinations)
        .join(components.toDF("deal_name", "family"), "deal_name", "left")
        .withColumn("family", coalesce("family", "deal_name"))
    )
    families = deals.groupBy("family").agg(
        F.min("deal_name").alias("family_name"), count("*").alias("family_deals")
    )
    exploded = combinations.withColumn("deal_name", explode("deals"))
    family_product_counts = (
        lookup(exploded, deals.select("deal_name", "family"), ["deal_name"], "inner")
        .select("family", "deals", "products")
        .distinct()
        .groupBy("family")
        .agg(F.sum("products").alias("family_products"))
    )
    return (
        deals.join(families, "family")
        .join(family_product_counts, "family")
        .drop("family")
    )

"""A same-as link that groups relisted products under one master key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, when

from dealvault.functions.hashing import hash_value, vault_hash
from dealvault.operators.components import connected_components
from dealvault.operators.joins import lookup
from dealvault.schemas import PRODUCT_ID
from dealvault.session import resolve_job_dir, materialize
from dealvault.sources.inputs import read_input
from dealvault.sources.tables import Layout, Table

# A match key shared by more products than this, such as a stock image, is too common to identify a product.
PLACEHOLDER_THRESHOLD = 20


def build_relisting_edges(
    products: DataFrame, placeholder_threshold: int = PLACEHOLDER_THRESHOLD
) -> DataFrame:
    """Build edges from each product to the smallest product id that ever shared its image, or its shop and name."""
    image_key = when(col("product_image") != "", array("product_image"))
    listing_key = array("shop_name", "product_name")
    match_keys = (
        products.select(
            PRODUCT_ID, explode(array(image_key, listing_key)).alias("trait")
        )
        .dropna()
        .distinct()
    )
    shared_keys = (
        match_keys.groupBy("trait")
        .agg(count("*").alias("products"), F.min(PRODUCT_ID).alias("least"))
        .filter(col("products").between(2, placeholder_threshold))
    )
    joined = lookup(match_keys, shared_keys, ["trait"], "inner")
    return joined.filter(col(PRODUCT_ID) != col("least")).select(PRODUCT_ID, "least")


def build_same_as_link(products: DataFrame) -> DataFrame:
    """Map each product to the smallest id and the size of its connected component of relistings."""
    members = materialize(connected_components(build_relisting_edges(products))).toDF(
        PRODUCT_ID, "component"
    )
    groups = members.groupBy("component").agg(
        F.min(PRODUCT_ID).alias("master"), count("*").alias("size")
    )
    master_id = coalesce("master", PRODUCT_ID)
    return (
        products.select(PRODUCT_ID)
        .distinct()
        .join(lookup(members, groups, ["component"]), PRODUCT_ID, "left")
        .select(
            PRODUCT_ID,
            vault_hash("product_hash_key"),
            master_id.alias("master_product_id"),
            hash_value(master_id).alias("master_hash_key"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )


def product_same_as_link(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the same-as link, which lets marts deduplicate relisted products."""
    table = Table(
        spark,
        f"{resolve_job_dir(spark, location)}/same_as_product",
        Layout(["product_hash_key"]),
    )
    table.replace(build_same_as_link(read_input(spark, data_dir, "products")))
    return table.read()

"""Denormalised view of the vault, with one current row per product and deal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from dealvault.functions.times import HIGH_DATE, YEAR_MONTH_PATTERN, instant
from dealvault.operators.joins import lookup
from dealvault.operators.picking import last_by
from dealvault.schemas import ATTRIBUTE_COLUMNS, PRODUCT_ID
from dealvault.session import resolve_job_dir
from dealvault.sources.tables import Table, deal_layout
from dealvault.vault.effectivity import sat_product_status
from dealvault.vault.models import (
    HUB_DEAL,
    HUB_PRODUCT,
    PRODUCT_VERSION_KEY,
    SAT_PRODUCT,
    SAT_REVENUE,
)
from dealvault.vault.warehouse import Warehouse


def build_product_deal_dimension(warehouse: Warehouse) -> DataFrame:
    """Return each link with its latest product attributes and the latest measures of its most recent month."""
    versions = warehouse.read(SAT_PRODUCT).select(
        *PRODUCT_VERSION_KEY, *ATTRIBUTE_COLUMNS, "load_date"
    )
    attributes = last_by(
        versions,
        ["product_hash_key"],
        ["load_date", "product_hash_diff", *ATTRIBUTE_COLUMNS],
    )
    products = warehouse.read(HUB_PRODUCT).select(
        "product_hash_key", col("product_business_key").alias(PRODUCT_ID)
    )
    deals = warehouse.read(HUB_DEAL).select(
        "deal_hash_key", col("deal_business_key").alias("deal_name")
    )
    measures = struct("sale_month", "load_date", "quantity", "revenue")
    sales = (
        warehouse.read(SAT_REVENUE)
        .groupBy("product_deal_hash_key")
        .agg(
            F.min("load_date").alias("linked_since"),
            F.max(when(col("sale_month").rlike(YEAR_MONTH_PATTERN), measures)).alias(
                "latest"
            ),
        )
    )
    links = (
        warehouse.staged_links()
        .join(sales, "product_deal_hash_key")
        .join(products.join(attributes, "product_hash_key"), "product_hash_key")
        .select(
            "product_deal_hash_key",
            "deal_hash_key",
            PRODUCT_ID,
            "linked_since",
            *ATTRIBUTE_COLUMNS,
            "latest",
        )
    )
    return lookup(links, deals, ["deal_hash_key"], "inner").select(
        "product_deal_hash_key",
        PRODUCT_ID,
        "deal_name",
        "linked_since",
        *ATTRIBUTE_COLUMNS,
        "latest.sale_month",
        "latest.revenue",
        "latest.quantity",
    )


def dim_product_deals(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    skip_deleted: bool = False,
) -> DataFrame:
    """Update the vault and publish the product-deal dimension as a mart partitioned by deal.

    ``skip_deleted`` also refreshes the status satellite and excludes currently deleted products.
    """
    warehouse = Warehouse(spark, resolve_job_dir(spark, location))
    warehouse.update_from(data_dir)
    dimension = build_product_deal_dimension(warehouse)
    if skip_deleted:
        current_status = sat_product_status(spark, data_dir, warehouse.root).filter(
            col("valid_to") == instant(HIGH_DATE)
        )
        dimension = dimension.join(
            current_status.filter("status = 'deleted'"), PRODUCT_ID, "left_anti"
        ).select(*dimension.columns)
    mart = Table(spark, f"{warehouse.root}/dim_product_deals", deal_layout())
    mart.replace(dimension)
    return mart.read()

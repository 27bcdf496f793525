"""Active assortment per deal, built by applying business vault rules to the raw vault."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from dealvault.operators.joins import lookup
from dealvault.operators.picking import last_by
from dealvault.rules.book import RuleBook
from dealvault.schemas import AMOUNT_TOTAL_TYPE, MEASURE_COLUMNS, LINK, PRODUCT_ID
from dealvault.session import run_concurrently, resolve_job_dir
from dealvault.sources.tables import Table, deal_layout
from dealvault.vault.effectivity import link_effectivity, sat_product_status
from dealvault.vault.history import VERSION_ORDER
from dealvault.vault.models import HUB_DEAL, HUB_PRODUCT, SAT_PRODUCT, SAT_REVENUE
from dealvault.vault.same_as import product_same_as_link
from dealvault.vault.warehouse import Warehouse

PRODUCT_KEY = "product_hash_key"
LINK_KEY = "product_deal_hash_key"


def build_listings(warehouse: Warehouse, rule_book: RuleBook) -> DataFrame:
    """Return the links to deals in the rule book, with total sales and the latest product name and price."""
    deals = warehouse.read(HUB_DEAL).selectExpr(
        "deal_hash_key", "deal_business_key AS deal_name"
    )
    products = warehouse.read(HUB_PRODUCT).selectExpr(
        PRODUCT_KEY, f"product_business_key AS {PRODUCT_ID}"
    )
    versions = warehouse.read(SAT_PRODUCT).select(
        PRODUCT_KEY, *VERSION_ORDER, "product_name", "price"
    )
    latest_versions = last_by(versions, [PRODUCT_KEY], VERSION_ORDER).drop(
        *VERSION_ORDER
    )
    measures = warehouse.read(SAT_REVENUE).select(
        LINK_KEY, *MEASURE_COLUMNS, "load_date"
    )
    monthly_sales = last_by(
        measures, [LINK_KEY, "sale_month"], ["load_date", "quantity", "revenue"]
    )
    sales = monthly_sales.groupBy(LINK_KEY).agg(
        F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity")
    )
    links = (
        warehouse.staged_links()
        .join(sales, LINK_KEY)
        .join(products.join(latest_versions, PRODUCT_KEY), PRODUCT_KEY)
    )
    return lookup(
        links,
        deals.filter(array_contains(rule_book.names(), col("deal_name"))),
        ["deal_hash_key"],
        "inner",
    )


def aggregate_active_assortment(
    listings: DataFrame, status: DataFrame, effectivity: DataFrame, same_as: DataFrame
) -> DataFrame:
    """Aggregate ``listings`` by deal and master product, keeping groups with at least one active listing.

    A link has ended if its product has a logged status but no open effectivity period in the deal.
    """
    logged_products = status.filter("period_no = 1").select(
        PRODUCT_ID, lit(True).alias("is_logged")
    )
    open_periods = effectivity.filter("end_reason IS NULL").select(
        *LINK, lit(True).alias("stays")
    )
    enriched = (
        listings.join(logged_products, PRODUCT_ID, "left")
        .join(same_as.select(PRODUCT_ID, "master_product_id"), PRODUCT_ID, "left")
        .join(open_periods, LINK, "left")
    )
    is_active = isnull("is_logged") | isnotnull("stays")
    master_totals = enriched.groupBy(
        "deal_name",
        coalesce("master_product_id", PRODUCT_ID).alias("master_product_id"),
    ).agg(
        count_if(is_active).alias("live_listings"),
        count_if(~is_active).alias("ended_listings"),
        F.sum(when(is_active, col("revenue"))).cast(AMOUNT_TOTAL_TYPE).alias("revenue"),
        F.sum(when(is_active, col("quantity"))).alias("quantity"),
        F.min(when(is_active, struct(PRODUCT_ID, "product_name", "price"))).alias(
            "lead"
        ),
    )
    active_products = (
        master_totals.filter("live_listings > 0").select("*", "lead.*").drop("lead")
    )
    return active_products.withColumnRenamed(PRODUCT_ID, "lead_product_id")


def business_vault_mart(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the business vault and publish each deal's active products, with relistings merged."""
    warehouse = Warehouse(spark, resolve_job_dir(spark, location))
    jobs = (sat_product_status, link_effectivity, product_same_as_link)
    build_tasks = [partial(job, spark, data_dir, warehouse.root) for job in jobs]
    _, *business_vault = run_concurrently(
        spark, [partial(warehouse.update_from, data_dir), *build_tasks]
    )
    mart = Table(
        spark,
        f"{warehouse.root}/mart_live_assortment",
        deal_layout("master_product_id"),
    )
    mart.replace(
        aggregate_active_assortment(
            build_listings(warehouse, RuleBook.read(spark, data_dir)), *business_vault
        )
    )
    return mart.read()

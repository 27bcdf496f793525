"""Load new deals from the source into the warehouse, and backfill deals whose rules changed."""

import logging
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
)

from dealvault.functions.times import now
from dealvault.operators.joins import lookup
from dealvault.rules.book import RuleBook
from dealvault.rules.tagging import extract_deals
from dealvault.schemas import INITIAL_LOAD, LINK, PRODUCT_ID
from dealvault.session import resolve_job_dir
from dealvault.sources.inputs import read_input
from dealvault.vault.models import HUB_DEAL, HUB_PRODUCT, PROVENANCE_COLUMNS
from dealvault.vault.staging import (
    bootstrap_staging,
    bulk_load,
    get_deal_watermarks,
    build_watermark_progress,
    prepare_staging_rows,
    staging_table,
)
from dealvault.vault.warehouse import Warehouse

log = logging.getLogger(__name__)


def get_loaded_deals(warehouse: Warehouse, rule_book: RuleBook) -> set[str]:
    """Return the workbook's deals that already exist in the deal hub."""
    if not warehouse.tables[HUB_DEAL].exists:
        return set()
    names_df = warehouse.read(HUB_DEAL).select("deal_business_key")
    return {
        name
        for (name,) in names_df.filter(
            array_contains(rule_book.names(), col("deal_business_key"))
        ).collect()
    }


def find_deals_without_history(warehouse: Warehouse, deals: set[str]) -> set[str]:
    """Return the loaded ``deals`` that arrived only through CDC and have had no initial load."""
    if not (without_watermark := deals - get_deal_watermarks(warehouse.staging).keys()):
        return set()
    initial_df = warehouse.staging.read(partitions=sorted(without_watermark)).filter(
        col("record_source") == INITIAL_LOAD
    )
    return without_watermark - {
        name for (name,) in initial_df.select("deal_name").distinct().collect()
    }


def onboard_deals(
    warehouse: Warehouse,
    products_df: DataFrame,
    rule_book: RuleBook,
    load_time: datetime,
    also: Collection[str] = (),
) -> None:
    """Stage the source history of each new deal, then load and validate the vault.

    A deal is new if it is missing from the hub, or if it is listed in ``also`` and has never been loaded
    from the source. ``load_time`` becomes its watermark, up to which the CDC consumer skips changes
    that are already staged.

    Pending staging rows are loaded into the vault first. Deals staged by an interrupted run then no
    longer count as new, so a retry does not stage duplicates.
    """
    rule_book.report_faults()
    warehouse.catch_up()
    loaded_deals = get_loaded_deals(warehouse, rule_book)
    cdc_only_deals = find_deals_without_history(warehouse, loaded_deals)
    for name in sorted(cdc_only_deals.difference(also)):
        log.warning(
            "deal %r has changes but was never loaded from the source; name it to load it",
            name,
        )
    new_rules = rule_book.only(
        rule_book.deals.keys() - loaded_deals | cdc_only_deals.intersection(also)
    )
    log.info("new deals: %s", list(new_rules.deals) or "none")
    if new_rules.deals:
        watermarks = build_watermark_progress(
            warehouse.staging, new_rules.deals, load_time
        )
        bulk_load(
            extract_deals(products_df, new_rules, load_time),
            warehouse.staging,
            **watermarks,
        )
        warehouse.catch_up()
    warehouse.verify()


def initial_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load_time: datetime | None = None,
    deal: str | None = None,
) -> DataFrame:
    """Onboard the deals missing from the warehouse and return the links added by this run.

    ``load_time`` defaults to the current time. Pass ``deal`` to also onboard a deal that was first
    loaded by a CDC sync.
    """
    warehouse = Warehouse(spark, resolve_job_dir(spark, location))
    bootstrap_staging(data_dir, warehouse.staging)
    warehouse.catch_up()
    hub = warehouse.tables[HUB_PRODUCT]
    prev_staging_version = warehouse.staging.version
    prev_hub_version = hub.version
    products_df = read_input(spark, data_dir, "products")
    rule_book = RuleBook.read(spark, data_dir)
    onboard_deals(
        warehouse,
        products_df,
        rule_book,
        load_time or now(),
        also=[] if deal is None else [deal],
    )
    links_df = (
        warehouse.staging.read(after=prev_staging_version)
        .groupBy("product_deal_hash_key", *LINK, *PROVENANCE_COLUMNS)
        .agg(
            count("*").alias("staged_rows"),
            count_distinct("product_hash_diff").alias("versions"),
        )
    )
    new_products_df = hub.read(after=prev_hub_version).select(
        col("product_business_key").alias(PRODUCT_ID), lit(True).alias("new_product")
    )
    return lookup(links_df, new_products_df, [PRODUCT_ID]).fillna(
        {"new_product": False}
    )


def deal_backfill(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Restage only the deals whose rules changed, and return each deal's row counts before and after."""
    staging = staging_table(spark, resolve_job_dir(spark, location))
    load_time = load_time or now()
    bootstrap_staging(data_dir, staging)
    updated_rules = RuleBook.read(spark, data_dir, "deal_rules_next")
    changed_deals = RuleBook.read(spark, data_dir).changed_in(updated_rules)
    before_df = staging.read()
    if changed_deals:
        extract_df = extract_deals(
            read_input(spark, data_dir, "products"),
            updated_rules.only(changed_deals),
            load_time,
        )
        load = staging.write_replacement(
            prepare_staging_rows(extract_df), partitions=changed_deals
        )
        load.commit(
            backfilled=True,
            **build_watermark_progress(staging, changed_deals, load_time),
        )
    return _compare_links(before_df, staging.read(), changed_deals)


def _compare_links(
    before_df: DataFrame, after_df: DataFrame, changed_deals: list[str]
) -> DataFrame:
    changed_names = lit(changed_deals).cast("array<string>")
    link_counts_df = (
        before_df.select(*LINK, lit(True).alias("is_old"))
        .union(after_df.select(*LINK, lit(False)))
        .groupBy(*LINK)
        .agg(count_if("is_old").alias("old"), count_if(~col("is_old")).alias("new"))
        .drop(PRODUCT_ID)
    )
    placeholders_df = before_df.sparkSession.range(1).select(
        explode(changed_names), lit(0), lit(0)
    )
    old_count, new_count = col("old"), col("new")
    return (
        link_counts_df.union(placeholders_df)
        .groupBy("deal_name")
        .agg(
            array_contains(changed_names, col("deal_name")).alias("changed"),
            F.sum(old_count).alias("rows_before"),
            F.sum(new_count).alias("rows_after"),
            count_if((old_count == 0) & (new_count > 0)).alias("products_gained"),
            count_if((old_count > 0) & (new_count == 0)).alias("products_lost"),
        )
    )

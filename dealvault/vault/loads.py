"""Incremental loads of a single vault table: an initial load before a cut-off, then the remaining rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dealvault.functions.times import instant
from dealvault.session import resolve_job_dir
from dealvault.sources.inputs import read_input
from dealvault.vault.models import (
    HUB_DEAL,
    HUB_PRODUCT,
    LINK_PRODUCT_DEAL,
    SAT_PRODUCT,
    SAT_REVENUE,
    TIE_BREAKERS,
    Model,
)
from dealvault.vault.warehouse import Warehouse

CUT_OFF = datetime(2025, 3, 1)


def load_in_two_runs(
    spark: SparkSession,
    data_dir: str,
    model: Model,
    location: str | None,
    cut_off: datetime,
) -> DataFrame:
    """Load the rows staged before the cut-off, then all staged rows, and return the model's table."""
    warehouse = Warehouse(spark, resolve_job_dir(spark, location))
    staged = read_input(spark, data_dir, "stg_products")
    warehouse.extend(staged.filter(col("load_date") < instant(cut_off)), [model])
    warehouse.extend(staged, [model])
    return warehouse.read(model)


def hub_product_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cut_off: datetime = CUT_OFF,
) -> DataFrame:
    """Load the product hub: one row per product id, inserted only if absent."""
    return load_in_two_runs(spark, data_dir, HUB_PRODUCT, location, cut_off)


def hub_deal_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cut_off: datetime = CUT_OFF,
) -> DataFrame:
    """Load the deal hub: one row per deal name, inserted only if absent."""
    return load_in_two_runs(spark, data_dir, HUB_DEAL, location, cut_off)


def link_product_deal_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cut_off: datetime = CUT_OFF,
) -> DataFrame:
    """Load the link: one row per product-deal pair, inserted only if absent."""
    return load_in_two_runs(spark, data_dir, LINK_PRODUCT_DEAL, location, cut_off)


def sat_product_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cut_off: datetime = CUT_OFF,
) -> DataFrame:
    """Load the product satellite: the attributes of each version, with a new row whenever it is reloaded."""
    return load_in_two_runs(spark, data_dir, SAT_PRODUCT, location, cut_off).drop(
        *TIE_BREAKERS
    )


def sat_product_deal_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cut_off: datetime = CUT_OFF,
) -> DataFrame:
    """Load the link satellite: the revenue, sales month and quantity of every staged row."""
    return load_in_two_runs(spark, data_dir, SAT_REVENUE, location, cut_off)

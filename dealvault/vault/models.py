"""Definitions of the five insert-only raw vault tables: their columns and deduplication keys."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dealvault.functions.hashing import with_hashes
from dealvault.functions.times import reverse_time_sort_key
from dealvault.operators.picking import last_by
from dealvault.schemas import ATTRIBUTE_COLUMNS, MEASURE_COLUMNS, PRODUCT_ID
from dealvault.vault.staging import product_deal_pairs, product_versions

PROVENANCE_COLUMNS = ["load_date", "record_source"]
PRODUCT_VERSION_KEY = ["product_hash_key", "product_hash_diff"]
REVENUE_VERSION_KEY = ["product_deal_hash_key", "revenue_hash_diff"]
# The product satellite stores these only to order rows that share a version and a load date.
TIE_BREAKERS = ["sale_month", "quantity"]

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Model:
    """A vault table definition. Each load appends the rows of ``rows(view(staged))`` with new ``keys``.

    The ``hashed_from`` columns are also compared, so a hash collision produces a duplicate key
    that the integrity check reports, instead of silently dropping a row.
    """

    name: str
    layer: str
    view: Transform
    rows: Transform
    keys: tuple[str, ...]
    hashed_from: tuple[str, ...] = ()


def _build_hub_rows(
    candidates: DataFrame, hash_key: str, source_key: str, business_key: str
) -> DataFrame:
    """Return the earliest loaded row per key, breaking ties by the greatest record source."""
    earliest_first = reverse_time_sort_key(col("load_date")).alias("seniority")
    rows = candidates.select(
        hash_key,
        col(source_key).alias(business_key),
        *PROVENANCE_COLUMNS,
        earliest_first
    )
    return last_by(rows, [hash_key, business_key], ["seniority", "record_source"]).drop(
        "seniority"
    )


HUB_PRODUCT = Model(
    name="hub_product",
    layer="hubs",
    view=product_versions,
    rows=lambda versions: _build_hub_rows(
        versions, "product_hash_key", PRODUCT_ID, "product_business_key"
    ),
    keys=("product_hash_key",),
    hashed_from=("product_business_key",),
)
HUB_DEAL = Model(
    name="hub_deal",
    layer="hubs",
    view=product_deal_pairs,
    rows=lambda pairs: _build_hub_rows(
        pairs, "deal_hash_key", "deal_name", "deal_business_key"
    ),
    keys=("deal_hash_key",),
)
LINK_PRODUCT_DEAL = Model(
    name="link_product_deal",
    layer="links",
    view=product_deal_pairs,
    rows=lambda pairs: pairs.select(
        "product_deal_hash_key",
        "product_hash_key",
        "deal_hash_key",
        *PROVENANCE_COLUMNS
    ),
    keys=("product_deal_hash_key",),
    hashed_from=("product_hash_key", "deal_hash_key"),
)
SAT_PRODUCT = Model(
    name="sat_product_current",
    layer="satellites",
    view=product_versions,
    rows=lambda versions: versions.select(
        *PRODUCT_VERSION_KEY, *ATTRIBUTE_COLUMNS, *PROVENANCE_COLUMNS, *TIE_BREAKERS
    ),
    keys=(*PRODUCT_VERSION_KEY, "load_date"),
)
SAT_REVENUE = Model(
    name="sat_product_deal_current",
    layer="satellites",
    view=lambda staged: with_hashes(staged, *REVENUE_VERSION_KEY),
    rows=lambda staged: staged.select(
        *REVENUE_VERSION_KEY, *MEASURE_COLUMNS, *PROVENANCE_COLUMNS
    ),
    keys=(*REVENUE_VERSION_KEY, "load_date"),
)

# In load order: parent tables come first to preserve referential integrity.
MODELS = (HUB_PRODUCT, HUB_DEAL, LINK_PRODUCT_DEAL, SAT_PRODUCT, SAT_REVENUE)

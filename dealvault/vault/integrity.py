"""Key uniqueness and referential integrity checks for the vault."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from dealvault.vault.history import HISTORY_TABLE
from dealvault.vault.models import (
    HUB_DEAL,
    HUB_PRODUCT,
    LINK_PRODUCT_DEAL,
    SAT_PRODUCT,
    SAT_REVENUE,
)

# Maps each hash key to the parent table that must contain it exactly once.
KEY_PARENT_TABLES = {
    "product_hash_key": HUB_PRODUCT.name,
    "deal_hash_key": HUB_DEAL.name,
    "product_deal_hash_key": LINK_PRODUCT_DEAL.name,
}
# Maps each check to its table and key. Parent tables are checked for duplicates, child tables for orphans.
CHECKS = {
    "duplicate_hub_key": (HUB_PRODUCT.name, "product_hash_key"),
    "duplicate_deal_key": (HUB_DEAL.name, "deal_hash_key"),
    "duplicate_link_key": (LINK_PRODUCT_DEAL.name, "product_deal_hash_key"),
    "link_without_product": (LINK_PRODUCT_DEAL.name, "product_hash_key"),
    "link_without_deal": (LINK_PRODUCT_DEAL.name, "deal_hash_key"),
    "satellite_without_product": (SAT_PRODUCT.name, "product_hash_key"),
    "satellite_without_link": (SAT_REVENUE.name, "product_deal_hash_key"),
    "history_without_product": (HISTORY_TABLE, "product_hash_key"),
}


class IntegrityError(Exception):
    """Raised when the vault contains duplicate keys or orphaned rows."""


def find_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per failed check and offending ``hash_key``, or no rows if the vault is valid.

    Missing tables are treated as empty. All checks share one aggregation by key, so a product
    with many satellite rows shuffles only one row per task and there is no risk of join skew.
    """
    checks = list(CHECKS.values())
    key_occurrences = (
        tables[table].select(
            lit(list(KEY_PARENT_TABLES).index(key)).alias("kind"),
            col(key).alias("hash_key"),
            lit(check_index).alias("check"),
        )
        for check_index, (table, key) in enumerate(checks)
        if table in tables
    )
    counts = array(
        *(count_if(col("check") == check_index) for check_index in range(len(checks)))
    )
    key_counts = (
        reduce(DataFrame.union, key_occurrences)
        .groupBy("kind", "hash_key")
        .agg(counts.alias("counts"))
    )

    def build_check_result(name: str, table: str, key: str) -> Column:
        row_count, parent_count = (
            col("counts")[checks.index((table_name, key))]
            for table_name in (table, KEY_PARENT_TABLES[key])
        )
        is_violation = (
            row_count > 1
            if table == KEY_PARENT_TABLES[key]
            else (row_count > 0) & (parent_count == 0)
        )
        return struct(
            lit(name).alias("check_name"),
            row_count.alias("row_count"),
            is_violation.alias("broken"),
        )

    check_results = array(
        *(build_check_result(name, *check) for name, check in CHECKS.items())
    )
    return (
        key_counts.select("hash_key", inline(check_results))
        .filter("broken")
        .select("check_name", "hash_key", "row_count")
    )


def verify(tables: Mapping[str, DataFrame]) -> None:
    """Raise ``IntegrityError`` if any check fails, reporting the number of offending keys per check."""
    violation_counts = dict(
        find_violations(tables).groupBy("check_name").count().collect()
    )
    if violation_counts:
        raise IntegrityError(f"keys that fail a check: {violation_counts}")

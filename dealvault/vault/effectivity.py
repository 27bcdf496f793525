"""Effectivity periods for product status and deal membership, which hubs and links do not record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    concat,
    explode,
    when,
)

from dealvault.functions.hashing import vault_hash
from dealvault.functions.times import HIGH_DATE, instant
from dealvault.operators.columns import ensure_min_partitions
from dealvault.operators.sequences import (
    with_window_columns,
    with_window_columns_allow_ties,
    lead_struct,
    position,
    lag_struct,
    running_sum,
)
from dealvault.rules.book import RuleBook, with_rule_columns
from dealvault.rules.predicates import Dialect
from dealvault.schemas import DELETE_OPERATION, LINK, LOG_ORDER, OPERATIONS, PRODUCT_ID
from dealvault.session import resolve_job_dir
from dealvault.sources.inputs import read_input
from dealvault.sources.tables import Layout, Table


def find_membership_transitions(changes: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Return one row each time a product enters a deal (``enters`` is true) or leaves one."""
    no_deals = array().cast("array<string>")
    is_delete = col("operation_type") == DELETE_OPERATION
    tagged = with_rule_columns(
        changes.filter(col("operation_type").isin(OPERATIONS)).select(*LOG_ORDER),
        deals=when(is_delete, no_deals).otherwise(
            rule_book.matching_deals(Dialect.RECORD)
        ),
    )
    # Duplicate rows produce no transitions, so skip deduplication to avoid a shuffle.
    ordered = with_window_columns_allow_ties(
        tagged,
        [PRODUCT_ID],
        LOG_ORDER,
        change_no=position(),
        before=lag_struct("deals"),
    )
    previous_deals = coalesce("before.deals", no_deals)
    changed_deals = concat(
        array_except("deals", previous_deals), array_except(previous_deals, "deals")
    )
    return ordered.withColumn("deal_name", explode(changed_deals)).select(
        *LINK,
        "change_no",
        "change_timestamp",
        array_contains("deals", col("deal_name")).alias("enters"),
        is_delete.alias("deleted"),
    )


def build_membership_periods(changes: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Return one row per continuous period a product belonged to a deal. Entries and exits always alternate."""
    transitions = with_window_columns(
        find_membership_transitions(changes, rule_book),
        LINK,
        ["change_no"],
        spell_no=running_sum(col("enters").cast("int")),
        end=lead_struct("change_timestamp", "deleted"),
    )
    ended_by_delete = col("end.deleted")
    return transitions.filter("enters").select(
        *LINK,
        col("spell_no").cast("int"),
        col("change_timestamp").alias("valid_from"),
        coalesce("end.change_timestamp", instant(HIGH_DATE)).alias("valid_to"),
        when(ended_by_delete, "deleted")
        .when(~ended_by_delete, "unmatched")
        .alias("end_reason"),
    )


def link_effectivity(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild the table of product-deal membership periods from the change log."""
    table = Table(
        spark,
        f"{resolve_job_dir(spark, location)}/link_effectivity",
        Layout([*LINK, "spell_no"]),
    )
    changes = ensure_min_partitions(read_input(spark, data_dir, "product_changes_log"))
    table.replace(build_membership_periods(changes, RuleBook.read(spark, data_dir)))
    return table.read()


def build_status_periods(changes: DataFrame) -> DataFrame:
    """Return one row per continuous period a product was 'active' or 'deleted', numbered in log order."""
    order_by = ["change_timestamp", "operation_type"]
    status = (
        when(col("operation_type") == DELETE_OPERATION, "deleted")
        .otherwise("active")
        .alias("status")
    )
    events = (
        changes.filter(col("operation_type").isin(OPERATIONS))
        .select(PRODUCT_ID, *order_by, status)
        .distinct()
    )
    transitions = with_window_columns(
        events, [PRODUCT_ID], order_by, before=lag_struct("status")
    ).filter("status IS DISTINCT FROM before.status")
    periods = with_window_columns(
        transitions.drop("before"),
        [PRODUCT_ID],
        order_by,
        number=position(),
        next=lead_struct("change_timestamp"),
    )
    return periods.select(
        vault_hash("product_hash_key"),
        PRODUCT_ID,
        col("number").alias("period_no"),
        "status",
        col("change_timestamp").alias("valid_from"),
        coalesce("next.change_timestamp", instant(HIGH_DATE)).alias("valid_to"),
    )


def sat_product_status(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild the satellite that tracks product deletion and reactivation, so marts can account for deletes."""
    table = Table(
        spark,
        f"{resolve_job_dir(spark, location)}/sat_product_status",
        Layout(["product_hash_key", "period_no"]),
    )
    table.replace(
        build_status_periods(read_input(spark, data_dir, "product_changes_log"))
    )
    return table.read()

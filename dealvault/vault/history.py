"""Product history (SCD Type 2): one row per version, with a validity interval based on load dates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from dealvault.functions.hashing import vault_hash, with_hashes
from dealvault.functions.times import HIGH_DATE, instant
from dealvault.operators.joins import lookup, semi_join
from dealvault.operators.picking import last_by
from dealvault.operators.sequences import (
    with_window_columns,
    lead_struct,
    position,
    lag_struct,
    running_sum,
)
from dealvault.schemas import ATTRIBUTE_COLUMNS, CHANGE_FEED, PRODUCT_ID
from dealvault.session import resolve_job_dir, materialize
from dealvault.sources.compaction import compact
from dealvault.sources.inputs import read_input
from dealvault.sources.merging import UpsertTable
from dealvault.sources.tables import Layout, Table
from dealvault.vault.models import (
    PRODUCT_VERSION_KEY,
    PROVENANCE_COLUMNS,
    SAT_PRODUCT,
    TIE_BREAKERS,
)
from dealvault.vault.staging import get_latest_staged, product_versions

HISTORY_TABLE = "sat_product_history"
TIMELINE_KEY = ["product_hash_key", "load_date"]
VALIDITY_COLUMNS = ["version_no", "load_end_date", "is_current"]
VERSION_ORDER = ["load_date", "product_hash_diff"]


def history_table(spark: SparkSession, root: str) -> UpsertTable:
    return UpsertTable(spark, f"{root}/{HISTORY_TABLE}", PRODUCT_VERSION_KEY)


def merge_versions(satellite: DataFrame) -> DataFrame:
    """Deduplicate the product satellite, keeping the latest row per product and hash diff."""
    return last_by(
        satellite, PRODUCT_VERSION_KEY, ["load_date", *ATTRIBUTE_COLUMNS, *TIE_BREAKERS]
    )


def with_validity(
    versions: DataFrame,
    order_by: Sequence[str],
    version_increment: Column | None = None,
) -> DataFrame:
    """Number each product's versions and end-date each one at the start of the next.

    ``version_increment`` lets a row's number account for earlier versions missing from ``versions``.
    """
    version_no = (
        position() if version_increment is None else running_sum(version_increment)
    )
    numbered = with_window_columns(
        versions,
        ["product_hash_key"],
        order_by,
        number=version_no,
        next=lead_struct("load_date"),
    )
    return numbered.select(
        *versions.columns,
        col("number").cast("int").alias("version_no"),
        coalesce("next.load_date", instant(HIGH_DATE)).alias("load_end_date"),
        col("next").isNull().cast("int").alias("is_current"),
    )


def build_history(satellite: DataFrame) -> DataFrame:
    """Build the full history of the products in the given satellite rows."""
    return with_validity(_history_versions(satellite), VERSION_ORDER)


def compute_history_changes(history: UpsertTable, satellite: DataFrame) -> DataFrame:
    """Return the history rows that incoming versions insert, update, renumber or shorten, however late they arrive.

    ``satellite`` must contain all rows for those versions. Intervals are computed from keys and dates alone,
    and attributes are fetched only for the rows that change.
    """
    if not history.exists:
        return build_history(satellite)
    payload = struct(*ATTRIBUTE_COLUMNS, *PROVENANCE_COLUMNS)
    validity = struct(*VALIDITY_COLUMNS)
    affected = find_affected_versions(history, satellite)
    version_increment = when(
        col("was.load_date") < col("since"), col("was.version_no")
    ).otherwise(1)
    intervals = materialize(
        with_validity(affected, VERSION_ORDER, version_increment)
        .filter(
            "offered_date IS NOT NULL OR version_no != was.version_no OR load_end_date != was.load_end_date"
        )
        .select(
            *PRODUCT_VERSION_KEY, *VALIDITY_COLUMNS, isnotnull("was").alias("is_stored")
        )
    )
    stored = history.merged(intervals.filter("is_stored").select(*PRODUCT_VERSION_KEY))
    stored = stored.select(
        *PRODUCT_VERSION_KEY, payload.alias("old"), validity.alias("old_validity")
    )
    incoming = _history_versions(satellite).select(
        *PRODUCT_VERSION_KEY, payload.alias("new")
    )
    return (
        intervals.join(incoming, PRODUCT_VERSION_KEY, "left")
        .join(stored, PRODUCT_VERSION_KEY, "left")
        .withColumn("new", coalesce("new", "old"))
        .filter(
            ~(
                col("old").eqNullSafe(col("new"))
                & col("old_validity").eqNullSafe(validity)
            )
        )
        .select(*PRODUCT_VERSION_KEY, "new.*", *VALIDITY_COLUMNS)
    )


def find_affected_versions(history: UpsertTable, satellite: DataFrame) -> DataFrame:
    """Return each product's versions, starting with the one in effect just before the earliest new or moved version.

    ``since`` is that earliest date, and ``was`` holds a stored version's existing number and validity interval.
    """
    interval_columns = ["load_date", "version_no", "load_end_date"]
    stored = history.read().select(*PRODUCT_VERSION_KEY, "revision", *interval_columns)
    stored = semi_join(stored, satellite.select("product_hash_key"))
    # Each version has one row per revision. Aggregate columns individually, as aggregating a struct requires a sort.
    latest_revision = struct(
        *(max_by(name, "revision").alias(name) for name in interval_columns)
    )
    timeline = materialize(
        stored.unionByName(
            satellite.selectExpr(*PRODUCT_VERSION_KEY, "load_date AS offered_date"),
            True,
        )
        .groupBy(*PRODUCT_VERSION_KEY)
        .agg(
            when(count("revision") > 0, latest_revision).alias("was"),
            F.max("offered_date").alias("offered_date"),
        )
    )
    earliest_date = F.min(least("was.load_date", "offered_date")).alias("since")
    start_dates = (
        timeline.filter("offered_date IS NOT NULL")
        .groupBy("product_hash_key")
        .agg(earliest_date)
    )
    affected = lookup(timeline, start_dates, ["product_hash_key"], "inner").filter(
        "was IS NULL OR was.load_end_date >= since"
    )
    return affected.withColumn("load_date", coalesce("offered_date", "was.load_date"))


def mended_history(
    history: UpsertTable, products: DataFrame, satellite: DataFrame
) -> DataFrame:
    """Rebuild the full history of products that had versions removed, restoring the versions in ``satellite``."""
    stored = history.merged(products).drop(*VALIDITY_COLUMNS)
    return with_validity(
        stored.unionByName(_history_versions(satellite)), VERSION_ORDER
    )


def merge_into_timeline(timeline: UpsertTable, staged: DataFrame) -> DataFrame:
    """Upsert staged loads into a table with one interval per product and load date, and return the changed rows."""
    load_dates = staged.select(PRODUCT_ID, "load_date").distinct()
    rows = load_dates.select(
        vault_hash("product_hash_key"),
        "load_date",
        lit(None).cast("timestamp_ntz").alias("old_end_date"),
    )
    if timeline.exists:
        stored = timeline.merged(rows.select("product_hash_key")).select(
            *TIMELINE_KEY, "load_end_date"
        )
        rows = (
            rows.union(stored)
            .groupBy(*TIMELINE_KEY)
            .agg(F.max("old_end_date").alias("old_end_date"))
        )
    intervals = with_validity(rows, ["load_date"]).select(
        *rows.columns, "load_end_date"
    )
    changes = materialize(
        intervals.filter(~col("old_end_date").eqNullSafe(col("load_end_date")))
    )
    timeline.append(changes.drop("old_end_date"))
    return changes.select(
        *TIMELINE_KEY,
        when(col("old_end_date").isNull(), "inserted")
        .otherwise("shortened")
        .alias("merge_action"),
        "old_end_date",
        col("load_end_date").alias("new_end_date"),
    )


def sat_product_merged(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite the product satellite with its latest row per product and hash diff."""
    satellite = Table(
        spark,
        f"{resolve_job_dir(spark, location)}/{SAT_PRODUCT.name}",
        Layout(SAT_PRODUCT.keys),
    )
    rows = _satellite_rows(spark, data_dir).withColumn(
        "run_no", lit(satellite.version + 1)
    )
    satellite.replace(
        merge_versions(rows.unionByName(satellite.read()) if satellite.exists else rows)
    )
    return satellite.read().drop(*TIE_BREAKERS, "run_no")


def sat_product_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild the history table with a validity interval per version and the current version flagged."""
    history = history_table(spark, resolve_job_dir(spark, location))
    history.replace(build_history(_satellite_rows(spark, data_dir)))
    compact(history)
    return history.merged()


def history_late_repair(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge late-arriving batch loads into the change feed history and return the inserted or shortened intervals."""
    timeline = UpsertTable(
        spark, f"{resolve_job_dir(spark, location)}/product_timeline", TIMELINE_KEY
    )
    staged = read_input(spark, data_dir, "stg_products")
    is_change_feed = col("record_source") == CHANGE_FEED
    merge_into_timeline(timeline, staged.filter(is_change_feed))
    return merge_into_timeline(timeline, staged.filter(~is_change_feed))


def sat_changes_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a satellite that records a product version only when its hash diff differs from the previous load's."""
    columns = [*TIMELINE_KEY, "product_hash_diff", "product_name", "price"]
    loads = get_latest_staged(
        read_input(spark, data_dir, "stg_products"), [PRODUCT_ID, "load_date"]
    )
    loads = with_window_columns(
        with_hashes(loads, "product_hash_key").select(*columns),
        ["product_hash_key"],
        ["load_date"],
        before=lag_struct("product_hash_diff"),
        next=lead_struct("load_date"),
    )
    has_changed = ~col("before.product_hash_diff").eqNullSafe(col("product_hash_diff"))
    numbered = with_window_columns(
        loads,
        ["product_hash_key"],
        ["load_date"],
        version_no=running_sum(has_changed.cast("int")),
    )
    versions = numbered.groupBy(*PRODUCT_VERSION_KEY, "version_no").agg(
        F.min("load_date").alias("load_date"),
        min_by("product_name", "load_date").alias("product_name"),
        min_by("price", "load_date").alias("price"),
        F.max(coalesce("next.load_date", instant(HIGH_DATE))).alias("load_end_date"),
        count("*").alias("sightings"),
    )
    return versions.select(
        *columns, col("version_no").cast("int"), "load_end_date", "sightings"
    )


def _history_versions(satellite: DataFrame) -> DataFrame:
    return merge_versions(SAT_PRODUCT.rows(satellite)).drop(*TIE_BREAKERS)


def _satellite_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return SAT_PRODUCT.rows(
        product_versions(read_input(spark, data_dir, "stg_products"))
    )

"""A satellite that captures schema drift by tracking any fields the source adds to its records.

Fields are stored as key-value rows, so a new field needs no code change, schema change or reload.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, inline, lit, struct, transform

from dealvault.cdc.envelope import (
    RECORD_TYPES,
    strip_decimal_markers,
    with_record_fields,
)
from dealvault.cdc.messages import UPSERT, decode, deduplicate_messages, has_status
from dealvault.functions.hashing import vault_hash
from dealvault.functions.times import HIGH_DATE, instant
from dealvault.operators.joins import MaterializedLookup
from dealvault.operators.picking import last_by
from dealvault.operators.sequences import (
    with_window_columns,
    lead_struct,
    position,
    lag_struct,
    running_sum,
)
from dealvault.schemas import CHANGE_ORDER, PRODUCT_ID
from dealvault.session import resolve_job_dir
from dealvault.sources.inputs import stream_input
from dealvault.sources.merging import UpsertTable
from dealvault.sources.tables import Layout, Table
from dealvault.streaming.batches import MicroBatch, consume_messages

KNOWN_FIELDS = [*RECORD_TYPES, "operation_type"]
PRODUCT_FIELD_KEY = [PRODUCT_ID, "field_name"]


def extract_extra_fields(messages: DataFrame) -> DataFrame:
    """Return deduplicated upserts with their non-null unknown fields in ``extras``, which may be empty."""
    upserts = with_record_fields(decode(messages).filter(has_status(UPSERT)))
    unknown_fields = F.filter(
        "fields", lambda field: field.value.isNotNull() & ~field.key.isin(KNOWN_FIELDS)
    )
    extra_fields = transform(
        unknown_fields,
        lambda field: struct(
            field.key.alias("field_name"),
            strip_decimal_markers(field.value).alias("field_value"),
        ),
    )
    return deduplicate_messages(
        upserts, PRODUCT_ID, "change_time", extra_fields.alias("extras")
    )


class SchemaDriftTracker:
    """Stores all upserts with their extra fields and maintains a satellite of each value's validity intervals.

    A late upsert can split an interval but never merges two, so the satellite only needs inserts and updates.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.upserts = Table(
            spark, f"{root}/new_attribute_sightings", Layout(["change_time"])
        )
        self.satellite = UpsertTable(
            spark, f"{root}/sat_new_attributes", [*PRODUCT_FIELD_KEY, "version_no"]
        )

    def process(self, batch: MicroBatch) -> None:
        batch.store({self.upserts: extract_extra_fields(batch.rows)})

    def catch_up(self) -> None:
        """Recompute each affected product's intervals, starting from its earliest unprocessed change."""
        processed_version = self.satellite.progress.get("upserts_version", 0)
        latest_version = self.upserts.version
        if self.satellite.exists and not self.upserts.stored_rows(processed_version):
            return
        earliest_changes = (
            self.upserts.read(processed_version)
            .groupBy(PRODUCT_ID)
            .agg(F.min("change_time").alias("since"))
        )
        affected_products = MaterializedLookup(
            earliest_changes, earliest=F.min("since").cast("string")
        )
        min_change_time = lit(affected_products.tally["earliest"]).cast("timestamp_ntz")
        recent_upserts = self.upserts.read().filter(
            col("change_time") >= min_change_time
        )
        intervals = _build_intervals(
            affected_products.add_to(recent_upserts, [PRODUCT_ID], "inner").filter(
                "change_time >= since"
            )
        )
        if self.satellite.exists:
            intervals = intervals.unionByName(self._runs_before(affected_products))
        self.satellite.append(
            _merge_intervals(intervals), upserts_version=latest_version
        )

    def _runs_before(self, affected_products: MaterializedLookup) -> DataFrame:
        """Return each field's last interval starting before ``since``. If it reaches ``since``, it can merge with step 1."""
        versions = affected_products.add_to(
            self.satellite.merged(affected_products.rows.select(PRODUCT_ID)),
            [PRODUCT_ID],
            "inner",
        )
        return last_by(
            versions.filter("valid_from < since"), PRODUCT_FIELD_KEY, ["version_no"]
        ).selectExpr(
            *PRODUCT_FIELD_KEY,
            "field_value",
            "if(valid_to >= since, 0L, -1L) AS step",
            "valid_from",
            "least(valid_to, since) AS valid_to",
            "version_no AS counts_as",
        )


def sat_new_attributes(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Track the history of every field outside the business columns as change-time intervals per value."""
    tracker = SchemaDriftTracker(spark, resolve_job_dir(spark, location))
    consume_messages(
        stream_input(spark, data_dir, "cdc_messages"), tracker.upserts, tracker.process
    )
    tracker.catch_up()
    return tracker.satellite.merged()


def _build_intervals(upserts: DataFrame) -> DataFrame:
    """Build one interval per upsert and extra field, ending at the next upsert. ``step`` numbers each product's upserts."""
    numbered = with_window_columns(
        upserts,
        [PRODUCT_ID],
        CHANGE_ORDER,
        step=position(),
        next=lead_struct("change_time"),
    )
    return numbered.select(
        PRODUCT_ID,
        inline("extras"),
        "step",
        col("change_time").alias("valid_from"),
        coalesce("next.change_time", instant(HIGH_DATE)).alias("valid_to"),
        lit(1).alias("counts_as"),
    )


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge consecutive intervals with the same value into numbered versions (gaps and islands)."""
    with_previous = with_window_columns(
        intervals, PRODUCT_FIELD_KEY, ["step"], before=lag_struct("step", "field_value")
    )
    version_increment = expr(
        "if(before.step = step - 1 AND before.field_value = field_value, 0, counts_as)"
    )
    numbered = with_window_columns(
        with_previous,
        PRODUCT_FIELD_KEY,
        ["step"],
        version_no=running_sum(version_increment),
    )
    group_columns = [
        PRODUCT_ID,
        vault_hash("product_hash_key"),
        "field_name",
        col("version_no").cast("int"),
        "field_value",
    ]
    return numbered.groupBy(*group_columns).agg(
        F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to")
    )

"""CDC payload audits: validation results, field-level changes and schema drift."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    transform,
    when,
)

from dealvault.cdc.envelope import RECORD_TYPES, parse_envelopes, with_record_fields
from dealvault.cdc.messages import (
    DELETE,
    REJECTED_STATUSES,
    TOMBSTONE,
    UPSERT,
    decode,
    deduplicate_messages,
    has_status,
    read_decoded,
    read_messages,
)
from dealvault.operators.columns import with_columns_no_codegen
from dealvault.schemas import (
    BUSINESS_COLUMNS,
    FINGERPRINT_COLUMNS,
    MESSAGE_ID,
    PRODUCT_ID,
)

# Keyed by a value's first character after string masking; any other value is a number.
JSON_TYPES = {"s": "string", "tf": "boolean", "[": "array", "{": "object"}


def cdc_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, rejected (by reason), duplicate and accepted messages per arrival date."""
    daily = (
        deduplicate_messages(
            read_decoded(spark, data_dir), "status", *FINGERPRINT_COLUMNS
        )
        .groupBy(
            "status",
            *FINGERPRINT_COLUMNS,
            col("msg_timestamp").cast("date").alias("arrival_date"),
        )
        .count()
    )
    # After aggregation, each change has one row per day, regardless of how often it was sent.
    first_day = F.min("arrival_date").over(
        Window.partitionBy("status", *FINGERPRINT_COLUMNS)
    )
    daily = daily.withColumn(
        "passes", has_status(UPSERT) & (col("arrival_date") == first_day)
    )

    def count_messages(*statuses: str) -> Column:
        return F.sum(when(has_status(*statuses), col("count")).otherwise(0))

    return daily.groupBy("arrival_date").agg(
        F.sum("count").alias("received"),
        count_messages(TOMBSTONE).alias("tombstones"),
        *(count_messages(status).alias(status) for status in REJECTED_STATUSES),
        count_messages(DELETE).alias("deletes"),
        (count_messages(UPSERT) - count_if("passes")).alias("duplicates"),
        count_if("passes").alias("accepted"),
        (count_messages(*REJECTED_STATUSES) / F.sum("count")).alias("reject_rate"),
    )


def cdc_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a field-level audit trail by comparing each update's before and after images."""
    decoded = decode(read_messages(spark, data_dir), before_image=True)
    updates = with_columns_no_codegen(
        decoded.filter(has_status(UPSERT) & (col("op") == "u")), old=col("before")
    )

    def build_field_diff(name: str) -> Column:
        old, new = col(f"old.{name}"), col(name)
        has_changed = ~old.eqNullSafe(new)
        if name == "product_rating":
            old = old.try_cast("decimal(38,2)")
            new = new.try_cast("decimal(38,2)")
        string_values = old.cast("string").alias("old_value"), new.cast("string").alias(
            "new_value"
        )
        return when(has_changed, struct(lit(name).alias("field_name"), *string_values))

    diffs = with_columns_no_codegen(
        updates.filter(col("old").isNotNull()),
        fields=array(*map(build_field_diff, BUSINESS_COLUMNS)),
    )
    changes = diffs.select(*MESSAGE_ID, PRODUCT_ID, inline("fields"))
    columns = [*MESSAGE_ID, "field_name", PRODUCT_ID, "old_value", "new_value"]
    return changes.filter(col("field_name").isNotNull()).select(*columns).distinct()


def cdc_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in change records, with first and last seen times."""
    records = with_record_fields(
        parse_envelopes(read_messages(spark, data_dir)), hide_strings=True
    )
    field_types = transform(
        "fields", lambda field: field.withField("value", _infer_json_type(field.value))
    )
    schema_stats = (
        deduplicate_messages(records, field_types.alias("fields"))
        .groupBy("fields")
        .agg(
            count("*").alias("messages"),
            F.min("msg_timestamp").alias("first"),
            F.max("msg_timestamp").alias("last"),
        )
    )
    return (
        schema_stats.select("messages", "first", "last", inline("fields"))
        .filter(col("value").isNotNull())
        .groupBy(col("key").alias("field_name"), col("value").alias("json_type"))
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .withColumn("expected", col("field_name").isin(*RECORD_TYPES, "operation_type"))
    )


def _infer_json_type(value: Column) -> Column:
    type_cases = (
        when(value.substr(1, 1).isin(*first_chars), json_type)
        for first_chars, json_type in JSON_TYPES.items()
    )
    return coalesce(*type_cases, when(value.isNotNull(), "number"))

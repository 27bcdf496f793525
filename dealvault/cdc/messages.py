"""CDC message decoding and validation. Invalid messages never raise an error.

All transformations are stateless and work on both batch and streaming DataFrames.
"""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nvl2, struct, when

from dealvault.cdc.envelope import (
    DELETE_FIELDS,
    RECORD_TYPES,
    strip_decimal_markers,
    parse_envelopes,
)
from dealvault.functions.text import parse_amount, parse_float, parse_bigint
from dealvault.functions.times import from_epoch_millis
from dealvault.operators.columns import (
    ensure_min_partitions,
    with_columns_no_pushdown,
    with_columns_no_codegen,
)
from dealvault.schemas import (
    ARRIVAL_ORDER,
    BUSINESS_COLUMNS,
    DELETE_OPERATION,
    OPERATIONS,
    PRODUCT_ID,
)
from dealvault.sources.inputs import read_input

UPSERT = "upsert"
DELETE = "delete"
TOMBSTONE = "tombstone"
ACCEPTED_STATUSES = [UPSERT, DELETE]
REJECTED_STATUSES = ["malformed", "unknown_op", "missing_field", "bad_type"]

# Upserts require all of these fields; deletes require only the first.
REQUIRED_FIELDS = [
    PRODUCT_ID,
    "product_name",
    "category",
    "price",
    "revenue",
    "sale_month",
]


def decode(messages: DataFrame, before_image: bool = False) -> DataFrame:
    """Add ``status``, ``field_name``, ``shape``, ``path``, ``op``, ``change_time`` and the typed record.

    ``field_name`` is the first invalid field of a message rejected as ``missing_field`` or ``bad_type``.
    ``change_time`` falls back to the arrival time. For delete envelopes, only the id and timestamp are
    read. ``before_image`` adds ``before``, a typed struct that is null if the message has no before image.
    """
    df = parse_envelopes(messages, RECORD_TYPES if before_image else DELETE_FIELDS)
    df = with_columns_no_codegen(df, **_cast_validation_fields())
    df = with_columns_no_pushdown(df, **_build_status_columns())
    return df.select(
        *messages.columns,
        *_build_decoded_columns(),
        *([_build_before_image()] if before_image else []),
    )


def has_status(*statuses: str) -> Column:
    return col("status").isin(*statuses)


def deduplicate_messages(decoded: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the ``ARRIVAL_ORDER`` columns and ``columns``, dropping redelivered messages.

    Redelivered messages are identical in every column, so it is safe to deduplicate after the projection.
    """
    return decoded.select(*ARRIVAL_ORDER, *columns).distinct()


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_input(spark, data_dir, "cdc_messages"))


def read_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode(read_messages(spark, data_dir))


def _get_raw_field(name: str) -> Column:
    return col(f"record_{name}")


def _cast_field(name: str, raw_value: Column) -> Column:
    """Cast a field to its declared type, returning null if it is missing or cannot be parsed."""
    match RECORD_TYPES[name]:
        case "string":
            return strip_decimal_markers(raw_value)
        case "bigint":
            return parse_bigint(strip_decimal_markers(raw_value))
        case "float":
            return parse_float(strip_decimal_markers(raw_value))
    return parse_amount(strip_decimal_markers(raw_value))


# The expressions below are cached because they are expensive to build and identical for every batch.


@cache
def _cast_validation_fields() -> dict[str, Column]:
    return {
        name: _cast_field(name, _get_raw_field(name))
        for name in (*REQUIRED_FIELDS, "change_timestamp")
    }


@cache
def _build_status_columns() -> dict[str, Column]:
    has_invalid_field = _find_first_null_field(map(col, REQUIRED_FIELDS)).isNotNull()
    status = (
        when(coalesce("msg_value", lit("")) == "", TOMBSTONE)
        .when(col("op").isNull(), "malformed")
        .when(~col("op").isin(OPERATIONS), "unknown_op")
        .when(
            has_invalid_field,
            nvl2(
                _find_first_null_field(map(_get_raw_field, REQUIRED_FIELDS)),
                lit("missing_field"),
                lit("bad_type"),
            ),
        )
        .when(col("op") == DELETE_OPERATION, DELETE)
        .otherwise(UPSERT)
    )
    return {
        "status": status,
        "change_time": coalesce(
            from_epoch_millis(col("change_timestamp")), "msg_timestamp"
        ),
    }


@cache
def _build_decoded_columns() -> list[Column | str]:
    invalid_field = when(
        has_status("missing_field"),
        _find_first_null_field(map(_get_raw_field, REQUIRED_FIELDS)),
    ).when(has_status("bad_type"), _find_first_null_field(map(col, REQUIRED_FIELDS)))
    record_columns = (
        (
            name
            if name in REQUIRED_FIELDS
            else _cast_field(name, _get_raw_field(name)).alias(name)
        )
        for name in BUSINESS_COLUMNS
    )
    shape = when(col("path") == "$", "flat").otherwise("envelope")
    return [
        "status",
        invalid_field.alias("field_name"),
        shape.alias("shape"),
        "path",
        "op",
        "change_time",
        *record_columns,
    ]


@cache
def _build_before_image() -> Column:
    fields = (
        _cast_field(name, col(f"before_{name}")).alias(name)
        for name in BUSINESS_COLUMNS
    )
    return when(col("has_before"), struct(*fields)).alias("before")


def _find_first_null_field(required_columns: Iterable[Column]) -> Column:
    """Return the name of the first required field whose value is null."""
    key, *non_key_columns = required_columns
    name = when(key.isNull(), PRODUCT_ID).when(col("op") == DELETE_OPERATION, None)
    for field, value in zip(REQUIRED_FIELDS[1:], non_key_columns):
        name = name.when(value.isNull(), field)
    return name

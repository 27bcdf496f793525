"""Extraction of the operation and record from a CDC message's JSON payload.

An envelope ``{"op", "before", "after"}`` holds its record in ``before`` for deletes and in ``after``
otherwise; its op defaults to ``c``. An object with ``operation_type`` and none of those three keys
is a flat message, with the record fields at the top level. JSON nulls are treated as missing.

Each message is parsed once, by ``from_json`` with every field as a string. That would round-trip decimals
through a double, so they are first quoted and tagged with a marker that ``strip_decimal_markers`` removes.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    concat,
    from_json,
    isnotnull,
    isnull,
    lit,
    map_entries,
    regexp_replace,
    replace,
    size,
    try_element_at,
    when,
)

from dealvault.operators.columns import with_columns_no_pushdown
from dealvault.schemas import BUSINESS_TYPES, DELETE_OPERATION, PRODUCT_ID

RECORD_TYPES = {**BUSINESS_TYPES, "change_timestamp": "bigint"}
DELETE_FIELDS = [PRODUCT_ID, "change_timestamp"]

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# A Unicode noncharacter, reserved for internal use.
DECIMAL_MARKER = "\ufdd0"
JSON_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# Each pattern resumes at the end of its previous match and skips whole strings, so it never matches inside one.
NEXT_DECIMAL_PATTERN = (
    rf'\G((?:{JSON_STRING_PATTERN}|[^"0-9-]++|(?!-0)-?[0-9]++(?![.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,}\]])"
)
NEXT_STRING_VALUE_PATTERN = (
    rf'\G((?:[^"]++|{JSON_STRING_PATTERN}(?=\s*+:))*+){JSON_STRING_PATTERN}'
)

# Spark's parsers ignore trailing content after a complete value. To detect it, parse the payload
# as the first element of an array and check that the second element is the sentinel.
SENTINEL_WRAPPER = '{"sealed":[', ',{"op":"end of message"}]}'
HAS_SENTINEL_SQL = (
    "size(parsed.sealed) = 2 AND get(parsed.sealed, 1).op = 'end of message'"
)

IS_FLAT_SQL = """
    body.operation_type IS NOT NULL
    AND body.op IS NULL AND body.before IS NULL AND body.after IS NULL AND parsed.fault IS NULL
"""


def parse_envelopes(
    messages: DataFrame, before_fields: Collection[str] = DELETE_FIELDS
) -> DataFrame:
    """Add ``op``, ``path``, ``has_before`` and the string columns ``record_*`` and ``before_*``.

    ``op`` is null unless the payload is a single JSON object. ``path`` is the JSON path of the record.
    For delete envelopes, the record contains only ``DELETE_FIELDS``.
    """
    op = _build_shape_case_sql(
        flat="body.operation_type", delete="body.op", other="coalesce(body.op, 'c')"
    )
    path = _build_shape_case_sql(flat="'$'", delete="'$.before'", other="'$.after'")
    record = _build_shape_case_sql(
        flat=_build_record_struct_sql("body"),
        delete=_build_record_struct_sql("body.before", DELETE_FIELDS),
        other=_build_record_struct_sql("body.after"),
    )
    before = ", ".join(f"body.before.{name} AS before_{name}" for name in before_fields)
    output_struct = f"struct({op} AS op, {path} AS path, record.*, body.before IS NOT NULL AS has_before, {before})"
    prefix, suffix = map(lit, SENTINEL_WRAPPER)
    reparsed = from_json(
        "sealed_text", "sealed array<string>, fault string", STRICT_JSON_OPTIONS
    )
    # The corrupt record column is set both for malformed JSON and for a non-object before or after.
    # Only those rows are parsed a second time, to distinguish the two cases.
    is_well_formed = F.expr(HAS_SENTINEL_SQL) & (
        isnull("parsed.fault") | reparsed["fault"].isNull()
    )
    return (
        messages.withColumn("sealed_text", concat(prefix, _quote_decimals(), suffix))
        .withColumn(
            "parsed",
            from_json(
                "sealed_text", _build_wrapper_schema(before_fields), STRICT_JSON_OPTIONS
            ),
        )
        .withColumn("body", when(is_well_formed, col("parsed.sealed")[0]))
        .selectExpr("*", f"{record} AS record")
        # As in ``with_columns_no_pushdown``, the generator blocks filter pushdown, which would reparse the JSON.
        .selectExpr(*messages.columns, f"inline(array({output_struct}))")
    )


def strip_decimal_markers(field: Column) -> Column:
    """Remove decimal markers and their quotes from a parsed field, restoring the original numeric literals."""
    unquoted = replace(
        replace(field, lit(f'"{DECIMAL_MARKER}')), lit(f'{DECIMAL_MARKER}"')
    )
    # One contains check is far cheaper than three no-op replacements.
    return when(
        field.contains(DECIMAL_MARKER), replace(unquoted, lit(DECIMAL_MARKER))
    ).otherwise(field)


def with_record_fields(parsed: DataFrame, hide_strings: bool = False) -> DataFrame:
    """Add ``fields``: the ``key``/``value`` entries of the record at ``path``, or null if it is not an object.

    Duplicate keys keep their last value. Values still need ``strip_decimal_markers``. ``hide_strings``
    masks every string value as "s", so that a value's first character identifies its type.
    """
    json_text = (
        regexp_replace("msg_value", NEXT_STRING_VALUE_PATTERN, '$1"s"')
        if hide_strings
        else _quote_decimals()
    )
    df = with_columns_no_pushdown(
        parsed, outer=_members(when(isnotnull("path"), json_text))
    )
    images = F.filter(
        "outer", lambda member: concat(lit("$."), member.key) == col("path")
    )
    image_members = _members(try_element_at(images, lit(-1)).value)
    df = with_columns_no_pushdown(
        df, members=when(col("path") == "$", col("outer")).otherwise(image_members)
    )
    keys = col("members.key")
    deduplicated = F.filter(
        "members",
        lambda member, index: ~array_contains(
            F.slice(keys, index + 2, size(keys)), member.key
        ),
    )
    fields = when(array_distinct(keys) == keys, col("members")).otherwise(deduplicated)
    return df.select(*parsed.columns, fields.alias("fields"))


def may_be_delete() -> Column:
    """Return a delete prefilter that avoids parsing most messages. JSON can encode "d" in only these two ways."""
    return col("msg_value").contains('"d"') | col("msg_value").contains(r'"\u0064"')


def _quote_decimals() -> Column:
    return regexp_replace(
        "msg_value", NEXT_DECIMAL_PATTERN, f'$1"{DECIMAL_MARKER}$2{DECIMAL_MARKER}"'
    )


def _members(json_text: Column) -> Column:
    return map_entries(from_json(json_text, "map<string, string>"))


def _build_wrapper_schema(before_fields: Collection[str]) -> str:
    record, before = (
        ", ".join(f"{name}: string" for name in names)
        for names in (RECORD_TYPES, before_fields)
    )
    body = f"struct<op: string, operation_type: string, before: struct<{before}>, after: struct<{record}>, {record}>"
    return f"sealed array<{body}>, fault string"


def _build_shape_case_sql(flat: str, delete: str, other: str) -> str:
    """Build a CASE expression with branches for flat messages, delete envelopes and other envelopes."""
    return f"""CASE
        WHEN {IS_FLAT_SQL} THEN {flat}
        WHEN body.op = '{DELETE_OPERATION}' THEN {delete}
        WHEN body IS NOT NULL THEN {other}
    END"""


def _build_record_struct_sql(
    parent: str, fields: Collection[str] = RECORD_TYPES
) -> str:
    """Build SQL for a full record struct, reading ``fields`` from ``parent`` and setting the rest to null."""
    field_exprs = {
        name: f"{parent}.{name}" if name in fields else "NULL" for name in RECORD_TYPES
    }
    return (
        "struct("
        + ", ".join(f"{expr} AS record_{name}" for name, expr in field_exprs.items())
        + ")"
    )

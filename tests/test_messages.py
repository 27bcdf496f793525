"""Tests for the CDC message decoder against a reference built on Python's JSON parser.

All messages are synthetic, and many are intentionally malformed.
"""

import json
import re
import struct
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest

from dealvault.cdc.contents import cdc_schema_drift
from dealvault.cdc.messages import REJECTED_STATUSES, REQUIRED_FIELDS, decode
from dealvault.cdc.records import cdc_delete_records
from dealvault.functions.times import EPOCH
from dealvault.schemas import BUSINESS_COLUMNS, BUSINESS_TYPES, MESSAGE_TYPES
from dealvault.sources.inputs import from_kafka_records
from tests.support.rows import make_df, make_message, at_minute, write_inputs

FIELDS = {
    "product_base_id": "12",
    "product_name": '"S\\u1eefa \\"t\\u1eafm\\" 🎁"',
    "category": '"Body Care"',
    "product_rating": "4.3",
    "revenue": '"100.5"',
    "sale_month": '"2025-05"',
    "price": "250000.0",
    "quantity": "3",
    "change_timestamp": "1746058521007",
}
NUMBER_LITERALS = """
    0 -0 -5 12.0 1e2 1.005 -1.005 0.004 1.00499999999999999999 1234567890123456.78 9999999999999999.994
    9999999999999999.995 1e16 1e400 1e-400 9223372036854775807 9223372036854775808 true null [1] {"a":1}
    "12" "+12" "012" "12." ".5" "1,000" "1e3" "1E-999999999" "1e999999999" "NaN" "Infinity" "0x1F" "12d" "" "١٢"
    "\\t12\\n" "12\\u00a0" "1.00499999999999999999" "0.0000000000000000000000000000000000000000012e45"
""".split()


class RawJsonNumber(str):
    """The original source text of a JSON number."""


def make_record_json(**changes):
    fields = (
        f'"{name}":{value}'
        for name, value in (FIELDS | changes).items()
        if value is not None
    )
    return "{" + ",".join(fields) + "}"


def cast_value(value, data_type):
    if data_type == "string" and value is not None:
        return (
            value
            if isinstance(value, str)
            else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        )
    pattern = (
        r"[+-]?[0-9]+"
        if data_type == "bigint"
        else r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
    )
    if not isinstance(value, str) or not re.fullmatch(pattern, value.strip(" \t\r\n")):
        return None
    if data_type == "bigint":
        return int(value) if -(2**63) <= int(value) < 2**63 else None
    if data_type == "float":
        return (
            struct.unpack("f", struct.pack("f", float(value)))[0]
            if abs(float(value)) < 3e38
            else None
        )
    amount = (
        Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if abs(float(value)) < 1e17
        else 10**17
    )
    return amount if abs(amount) < 10**16 else None


def reference_decode(payload, arrival_time):
    """Return the expected decoder output, limited to the fields defined for the message's status."""
    if not payload:
        return {"status": "tombstone"}
    try:
        body = json.loads(
            payload,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=int,
        )
    except ValueError:
        body = None
    if not isinstance(body, dict):
        return {"status": "malformed"}
    body = {name: value for name, value in body.items() if value is not None}
    is_flat = "operation_type" in body and not body.keys() & {"op", "before", "after"}
    op = body["operation_type"] if is_flat else body.get("op", "c")
    if op not in ("c", "u", "r", "d"):
        return {"status": "unknown_op"}
    record = body if is_flat else body.get("before" if op == "d" else "after")
    record = record if isinstance(record, dict) else {}
    typed_values = {
        name: cast_value(record.get(name), BUSINESS_TYPES[name])
        for name in (BUSINESS_COLUMNS[:1] if op == "d" else BUSINESS_COLUMNS)
    }
    for status, fields in (("missing_field", record), ("bad_type", typed_values)):
        for name in REQUIRED_FIELDS[:1] if op == "d" else REQUIRED_FIELDS:
            if fields.get(name) is None:
                return {"status": status, "field_name": name}
    millis = cast_value(record.get("change_timestamp"), "bigint")
    change_time = (
        arrival_time
        if millis is None or abs(millis) > 2e14
        else EPOCH + timedelta(milliseconds=millis)
    )
    shape = "flat" if is_flat else "envelope"
    return {
        "status": "delete" if op == "d" else "upsert",
        "shape": shape,
        "op": op,
        "change_time": change_time,
        **typed_values,
    }


def assert_decoding_matches_reference(spark, payloads):
    messages_df = make_df(
        spark,
        "cdc_messages",
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
    )
    rows = decode(messages_df).toArrow().to_pylist()
    assert len(rows) == len(payloads)
    mismatches = [
        (row["msg_value"], name, row[name], expected)
        for row in rows
        for name, expected in reference_decode(
            row["msg_value"], at_minute(row["msg_offset"])
        ).items()
        if row[name] != expected
    ]
    assert not mismatches


@pytest.mark.parametrize(
    "shape", ['{"op":"u","after":%s}', '{"op":"d","before":%s}', "%s"]
)
def test_parses_numbers_from_original_literals(spark, shape):
    fields = [
        "product_base_id",
        "price",
        "revenue",
        "quantity",
        "product_rating",
        "change_timestamp",
    ]
    records = [
        make_record_json(**{name: literal}, operation_type='"r"')
        for name in fields
        for literal in [*NUMBER_LITERALS, None]
    ]
    assert_decoding_matches_reference(spark, [shape % record for record in records])


def test_classifies_all_envelope_field_combinations(spark):
    ops = [None, "null", '"c"', '"d"', '"U"', '""', "1", '{"a":"u"}']
    row_images = [
        None,
        "null",
        "{}",
        "5",
        '""',
        "[]",
        "[{}]",
        "true",
        json.dumps(make_record_json()),
        make_record_json(),
    ]
    payloads = [
        make_record_json(op=op, before=before, operation_type=flat_op, after=after)
        for op in ops
        for before in row_images
        for after in row_images
        for flat_op in (None, '"u"', '"d"', '"x"')
    ]
    assert_decoding_matches_reference(spark, payloads)


def test_non_string_values_in_string_fields_decode_as_json_text(spark):
    values = [
        "12",
        "-1.5",
        "true",
        '["b","a"]',
        '{"z":"é","a":[null]}',
        '""',
        "null",
        None,
    ]
    values += ["2025.10", "12345678.5", "1E+2", "-0", "1e400", r'"1.50, \"a\": 2.50}"']
    fields = ["product_name", "category", "brand", "sale_month"]
    assert_decoding_matches_reference(
        spark,
        [
            f'{{"after":{make_record_json(**{name: value})}}}'
            for name in fields
            for value in values
        ],
    )


def test_preserves_float_literals_in_nested_values(spark):
    nested_json = '{"price":2.50,"list":[1e3,"1.0",-0.0]}'
    messages_df = make_df(
        spark,
        "cdc_messages",
        [make_message(0, f'{{"after":{make_record_json(brand=nested_json)}}}')],
    )
    assert decode(messages_df).first().brand == nested_json


def test_schema_drift_reports_json_types_using_last_value_of_duplicate_keys(
    spark, tmp_path
):
    record = r'{"a":"x","a":1e400,"b":"12","c":"true","d":false,"e":["]"],"f":{"a":1,"a":2},"g":1,"g":null,"h\"":"{"}'
    payloads = [
        f'{{"after":5,"op":"x","after":{record}}}',
        f'{{"after":{record}}}',
        json.dumps({"after": record}),
    ]
    data_dir = write_inputs(
        tmp_path,
        cdc_messages=[
            make_message(offset, payload) for offset, payload in enumerate(payloads)
        ],
    )
    expected_types = {
        "a": "number",
        "b": "string",
        "c": "string",
        "d": "boolean",
        "e": "array",
        "f": "object",
        'h"': "string",
    }
    drift_df = cdc_schema_drift(spark, data_dir).select(
        "field_name", "json_type", "messages"
    )
    assert sorted(drift_df.collect()) == [
        (name, json_type, 2) for name, json_type in expected_types.items()
    ]


def test_payload_must_be_exactly_one_strict_json_object(spark):
    valid_payload = f'{{"after":{make_record_json()}}}'
    wrappers = [
        "%s x",
        "%s}",
        "%s,",
        "%s{}",
        "%s,{}",
        "%s,5",
        "[%s]",
        '%s],"x":[1',
        "%s]}",
        " \n%s\t",
        "\ufeff%s",
    ]
    fragments = [
        "NaN",
        "'a'",
        "01",
        "+1",
        "1.",
        "tru",
        '"\\x"',
        '"a\nb"',
        "[1,]",
        "{a:1}",
        "/*c*/1",
        '1,"price":7',
    ]
    payloads = [
        None,
        "",
        " ",
        "null",
        "42",
        '"text"',
        "[]",
        "{}",
        valid_payload[:-1],
        *(wrapper % valid_payload for wrapper in wrappers),
    ]
    payloads += [
        f'{{"after":{make_record_json(**{name: fragment})}}}'
        for fragment in fragments
        for name in ("brand", "unknown")
    ]
    assert_decoding_matches_reference(spark, payloads)


def test_decoder_matches_reference_on_fuzzed_payloads(spark):
    rng = Random(0)
    valid_payloads = [
        f'{{"op":"u","before":{make_record_json()},"after":{make_record_json()}}}',
        make_record_json(operation_type='"u"'),
    ]

    def corrupt(payload):
        start = rng.randrange(len(payload))
        return (
            payload[:start]
            + rng.choice(["", *'{}[]",:\\ 0e.-'])
            + payload[start + rng.choice([0, 1, 1, 5, 999]) :]
        )

    assert_decoding_matches_reference(
        spark, [corrupt(rng.choice(valid_payloads)) for _ in range(5000)]
    )


def test_records_deletes_with_literal_or_unicode_escaped_op(spark, tmp_path):
    payloads = [
        f'{{"op" : {op},"before":{{"product_base_id":0}}}}'
        for op in ('"d"', r'"\u0064"', '"D"', '["d"]')
    ]
    data_dir = write_inputs(
        tmp_path,
        cdc_messages=[
            make_message(offset, payload) for offset, payload in enumerate(payloads)
        ],
    )
    assert sorted(
        cdc_delete_records(spark, data_dir).select("msg_offset").collect()
    ) == [(0,), (1,)]


def test_rejects_pathological_payloads_without_raising(spark):
    payloads = [
        "[" * 100_000,
        '{"after":' * 5000 + "1" + "}" * 5000,
        f'{{"after":{make_record_json(price="9" * 5000)}}}',
        "\0",
    ]
    messages_df = make_df(
        spark,
        "cdc_messages",
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
    )
    assert {
        status for (status,) in decode(messages_df).select("status").collect()
    } <= set(REJECTED_STATUSES)


def test_converts_kafka_records_to_landed_message_schema(spark):
    arrival_time = datetime(2025, 5, 1, 2, 3, 4, 5000)
    kafka_df = spark.createDataFrame(
        [(b"7", "{é}".encode(), 2, 40, arrival_time.replace(tzinfo=UTC))],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    messages_df = from_kafka_records(kafka_df)
    assert dict(messages_df.dtypes) == MESSAGE_TYPES
    assert messages_df.collect() == [("7", "{é}", 2, 40, arrival_time)]

"""Tests for the hashing and timestamp functions."""

import hashlib
from datetime import datetime

from pyspark.sql.functions import lit

from dealvault.functions import hashing
from dealvault.functions.hashing import HASHED_COLUMNS, content_digest, vault_hash
from dealvault.functions.times import (
    floor_minutes,
    from_epoch_millis,
    instant,
    parse_month_index,
    to_epoch_millis,
)
from dealvault.monitoring.collisions import hash_collision_audit
from tests.support.rows import make_df, product, write_inputs


def test_vault_hash_is_first_60_bits_of_md5(spark):
    row = product(
        -3,
        deal_name="Đồ 'uống'",
        product_name=" a||b🎁",
        price="0.5",
        revenue=-1200,
        quantity=0,
    )
    hashes = (
        make_df(spark, "stg_products", [row])
        .select(*map(vault_hash, HASHED_COLUMNS))
        .first()
    )
    hash_inputs = [
        "-3",
        "Đồ 'uống'",
        "-3||Đồ 'uống'",
        " a||b🎁||0.50||-1200.00",
        "-1200.00||2025-05||0",
    ]
    assert list(hashes) == [
        int(hashlib.md5(text.encode()).hexdigest()[:15], 16) for text in hash_inputs
    ]


def test_vault_hash_treats_null_as_empty_string(spark):
    actual = (
        make_df(spark, "stg_products", [product(quantity=None)])
        .select(vault_hash("revenue_hash_diff"))
        .first()
    )
    assert actual == (int(hashlib.md5(b"100.00||2025-05||").hexdigest()[:15], 16),)


def test_content_digest_distinguishes_nulls_and_adjacent_columns(spark):
    value_pairs = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        (None, None),
        ("null", None),
    ]
    rows = [product(brand=brand, product_image=image) for brand, image in value_pairs]
    rows += [product(product_rating=0.0), product(product_rating=-0.0)]
    assert (
        make_df(spark, "products", rows).select(content_digest()).distinct().count()
        == len(rows) - 1
    )


def test_time_functions_ignore_session_timezone_and_support_pre_epoch_dates(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 34, 59, 999000)
    pre_epoch_time = datetime(1969, 12, 31, 23, 58)
    result_df = spark.range(1).select(
        from_epoch_millis(to_epoch_millis(instant(dst_gap_time))),
        floor_minutes(instant(dst_gap_time), 5),
        floor_minutes(instant(pre_epoch_time), 5),
        to_epoch_millis(instant(pre_epoch_time)),
        from_epoch_millis(lit(2**63 - 1)),
    )
    assert [column[0].as_py() for column in result_df.toArrow().columns] == [
        dst_gap_time,
        datetime(2025, 3, 9, 2, 30),
        datetime(1969, 12, 31, 23, 55),
        -120_000,
        None,
    ]


def test_parse_month_index_returns_null_for_malformed_months(spark):
    months = [
        "2024-12",
        "2025-01",
        "2025-13",
        "2025-00",
        "2025-1",
        "2025-01\n",
        "202501",
        "",
    ]
    indexes = (
        spark.range(1)
        .select(*(parse_month_index(lit(month)) for month in months))
        .first()
    )
    assert indexes[1] - indexes[0] == 1
    assert set(indexes[2:]) == {None}


def test_audit_detects_collisions_in_truncated_hash(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(hashing, "HEX_DIGITS", 1)
    data_dir = write_inputs(
        tmp_path, stg_products=[product(key) for key in range(200)] * 2
    )
    counts_by_hash = {
        row.hash_name: (row.inputs, row.collisions)
        for row in hash_collision_audit(spark, data_dir).collect()
    }
    assert counts_by_hash["product_hash_key"] == (200, 200 - 16)
    assert counts_by_hash["deal_hash_key"] == (1, 0)

"""Tests for table storage: atomic loads, partitioning, upserts and compaction."""

from collections import Counter
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from dealvault.session import resolve_job_dir, create_local_df
from dealvault.sources import tables
from dealvault.sources.compaction import (
    compact,
    compact_deals,
    remove_rows,
    with_file_metadata,
)
from dealvault.sources.merging import UpsertTable
from dealvault.sources.products import MONTHLY_LAYOUT, store_by_month
from dealvault.sources.tables import Layout, Load, Table, deal_layout
from dealvault.vault.staging import bulk_load, staging_table
from tests.support.results import to_multiset
from tests.support.rows import BASE_TIME, make_df, product

DEAL_NAMES = [
    "",
    " ",
    "a",
    "A",
    "007",
    "7",
    "a/b",
    "..",
    "50% = 'x'",
    "Đồ uống",
    "x" * 400,
]
DEAL_NAMES.append("__HIVE_DEFAULT_PARTITION__")


def staged(spark, ids, deals=("Soap",)):
    return make_df(
        spark,
        "stg_products",
        [product(key, deal_name=deal) for key in ids for deal in deals],
    )


def get_partition_files(table, deal):
    return set(
        with_file_metadata(table.read(partitions=[deal])).select("file").collect()
    )


def test_load_is_not_visible_until_committed(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(3), mark=1)
    uncommitted_load = table.write(spark.range(10))
    assert (table.read().count(), table.progress, len(table.unused_folders)) == (
        3,
        {"mark": 1},
        1,
    )
    table.append(spark.range(2), mark=2)
    assert (table.read().count(), table.read(after=1).count(), table.progress) == (
        5,
        2,
        {"mark": 2},
    )
    with pytest.raises(FileExistsError):
        uncommitted_load.commit()


def test_task_failure_aborts_load_without_committing_rows(spark, tmp_path):
    staging = staging_table(spark, str(tmp_path))
    bulk_load(staged(spark, [1]), staging)
    failing_column = when(
        col("product_base_id") == 5, raise_error("disk full")
    ).otherwise("x")
    with pytest.raises(PySparkException, match="disk full"):
        bulk_load(
            staged(spark, range(9))
            .repartition(3)
            .withColumn("product_name", failing_column),
            staging,
        )
    assert staging.read().count() == 1


def test_staging_rejects_schema_mismatch(spark, tmp_path):
    invalid_df = staged(spark, [1]).withColumn("price", lit(1.5)).drop("brand")
    with pytest.raises(ValueError, match="brand is missing.*price is double"):
        bulk_load(invalid_df, staging_table(spark, str(tmp_path)))


def test_arbitrary_deal_names_map_to_distinct_replaceable_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), deal_layout())
    table.append(staged(spark, [1], DEAL_NAMES))
    assert len(
        {partition_dir.name.lower() for partition_dir in tmp_path.glob("load=*/deal*")}
    ) == len(DEAL_NAMES)
    table.replace(staged(spark, [2], ["a"]), partitions=["a", "", "007"])
    unchanged_rows = [(name, 1) for name in DEAL_NAMES if name not in ("a", "", "007")]
    assert to_multiset(table.read().select("deal_name", "product_base_id")) == Counter(
        [*unchanged_rows, ("a", 2)]
    )
    assert table.read(partitions=["Đồ uống"]).select("deal_name").collect() == [
        ("Đồ uống",)
    ]


def test_overwriting_one_month_preserves_other_partitions(spark, tmp_path):
    def make_source_df(price):
        return make_df(
            spark,
            "products",
            [
                product(price=price, updated_at=BASE_TIME.replace(month=month))
                for month in (4, 5)
            ],
        )

    table = Table(spark, str(tmp_path), MONTHLY_LAYOUT)
    store_by_month(make_source_df(1), table)
    store_by_month(make_source_df(2), table, months=[202505])
    assert sorted(table.read().select("yyyymm", "price").collect()) == [
        (202504, 1),
        (202505, 2),
    ]


def test_recent_upserts_are_merged_without_rewriting_large_old_load(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LOADS", 3)
    table = UpsertTable(spark, str(tmp_path / "table"), ["key"])
    expected = {}

    def upsert_and_verify(updates):
        expected.update(updates)
        table.append(
            create_local_df(
                spark, list(updates.items()), {"key": "int", "value": "int"}
            )
        )
        assert len(table.folders) <= 3
        assert sorted(table.merged().collect()) == sorted(expected.items())

    upsert_and_verify(dict.fromkeys(range(20), 0))
    (large_load_dir,) = table.folders
    for load_id in range(1, 5):
        upsert_and_verify({load_id: -load_id, load_id + 1: -load_id})
    assert large_load_dir in table.folders
    upsert_and_verify(dict.fromkeys(range(10, 40), 7))
    upsert_and_verify({0: 1})
    assert large_load_dir not in table.folders
    for table_to_compact in (Table.all_in(spark, str(tmp_path))["table"], table):
        upsert_and_verify({0: expected[0] + 1})
        assert compact(table_to_compact) and len(table.folders) == 1
        assert sorted(table.merged().collect()) == sorted(expected.items())


def test_load_dir_count_stays_bounded_over_many_appends(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for index in range(100):
        previous_version = table.version
        table.append(spark.range(index, index + 1, numPartitions=1))
        assert len(table.folders) <= tables.MAX_LOADS
        assert table.stored_rows(after=previous_version) == 1
    assert to_multiset(Table(spark, str(tmp_path)).read()) == to_multiset(
        spark.range(100)
    )


@pytest.fixture
def fragmented(spark, tmp_path):
    table = Table(spark, str(tmp_path), deal_layout())
    for ids in ([5, 1], [3, 3], [4, 1]):
        table.append(staged(spark, ids, ["a", "A"]))
    return table


def test_compaction_preserves_rows_in_fewer_sorted_files(fragmented):
    rows_before = to_multiset(fragmented.read())
    assert sorted(compact_deals(fragmented).collect()) == [
        ("A", 6, 4, 600, 3, 1),
        ("a", 6, 4, 600, 3, 1),
    ]
    assert to_multiset(fragmented.read()) == rows_before
    assert fragmented.read(after=3).isEmpty()
    for file_uri in fragmented.read().inputFiles():
        ids = pyarrow.parquet.ParquetFile(urlparse(file_uri).path).read(
            ["product_base_id"]
        )
        assert ids.column(0).to_pylist() == [1, 1, 3, 3, 4, 5]


def test_compaction_skips_files_at_target_size(fragmented):
    assert not compact(fragmented, target_bytes=100)


def test_compaction_skips_unfragmented_partitions(spark, fragmented):
    fragmented.append(staged(spark, [7], ["whole"]))
    files_before = get_partition_files(fragmented, "whole")
    assert compact(fragmented) and not compact(fragmented)
    assert get_partition_files(fragmented, "whole") == files_before


def test_compaction_splits_large_partition_into_non_overlapping_key_ranges(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), Layout(["id"]))
    table.append(
        spark.range(4000)
        .selectExpr("id", "sha2(string(id), 256) AS text")
        .repartition(40)
    )
    assert compact(table, target_bytes=100_000)
    key_ranges = sorted(
        with_file_metadata(table.read())
        .groupBy("file")
        .agg(F.min("id"), F.max("id"))
        .drop("file")
        .collect()
    )
    assert 1 < len(key_ranges) < 6
    assert all(
        previous_max < next_min
        for (_, previous_max), (next_min, _) in pairwise(key_ranges)
    )


def test_remove_rows_rewrites_only_affected_files(spark, fragmented):
    files_before = get_partition_files(fragmented, "a") | get_partition_files(
        fragmented, "A"
    )
    for _ in range(2):
        remove_rows(
            fragmented,
            staged(spark, [5, 99], ["a"]).select("product_base_id", "deal_name"),
        )
    assert (
        fragmented.read().count(),
        fragmented.version,
        fragmented.stored_rows(after=3),
    ) == (11, 4, 0)
    assert (
        len(
            files_before
            - get_partition_files(fragmented, "a")
            - get_partition_files(fragmented, "A")
        )
        == 1
    )
    (superseded_dir,) = fragmented.unused_folders
    assert (spark.read.parquet(superseded_dir).count(), fragmented.stored_rows()) == (
        2,
        11,
    )


def test_interrupted_compaction_leaves_table_unchanged(fragmented, monkeypatch):
    def interrupt_commit(load):
        raise InterruptedError

    rows_before = to_multiset(fragmented.read())
    monkeypatch.setattr(Load, "commit", interrupt_commit)
    with pytest.raises(InterruptedError):
        compact(fragmented)
    assert to_multiset(fragmented.read()) == rows_before


def test_compaction_aborts_on_concurrent_append(spark, fragmented, monkeypatch):
    original_rewrite = Table.rewrite

    def rewrite_then_append(*args, **kwargs):
        load = original_rewrite(*args, **kwargs)
        fragmented.append(staged(spark, [9]))
        return load

    monkeypatch.setattr(Table, "rewrite", rewrite_then_append)
    with pytest.raises(FileExistsError):
        compact(fragmented)
    assert fragmented.read().count() == 13


def test_resolve_job_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_job_dir(SimpleNamespace(sparkContext=context, conf={}), None)


def test_resolve_job_dir_defaults_to_path_under_checkpoint_dir(spark):
    assert Path(urlparse(resolve_job_dir(spark, None)).path).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )

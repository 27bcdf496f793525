"""Tests for how compaction distributes work across Spark tasks."""

from collections import Counter
from pathlib import Path

from dealvault.sources.compaction import compact
from dealvault.sources.tables import Layout, Table
from tests.support.results import to_multiset


def make_fragmented_table(spark, path, num_rows, partition_expr):
    table = Table(spark, str(path), Layout(["id"], "shelf", rebalance=False))
    table.append(
        spark.range(num_rows)
        .selectExpr("id", f"{partition_expr} AS shelf", "md5(string(id)) AS text")
        .repartition(12)
    )
    return table


def test_small_partitions_are_written_by_multiple_tasks(spark, tmp_path):
    table = make_fragmented_table(spark, tmp_path, 100, "id % 8")
    assert compact(table)
    files = table.read().inputFiles()
    assert len(files) == 8
    assert len({Path(file).name.split("-")[1] for file in files}) > 2


def test_only_large_partitions_are_split_into_multiple_files(spark, tmp_path):
    table = make_fragmented_table(spark, tmp_path, 6000, "if(id < 100, id % 2, 2)")
    rows_before = to_multiset(table.read())
    assert compact(table, target_bytes=80_000)
    file_counts = Counter(Path(file).parent.name for file in table.read().inputFiles())
    assert (
        file_counts["shelf=0"] == file_counts["shelf=1"] == 1 < file_counts["shelf=2"]
    )
    assert to_multiset(table.read()) == rows_before

"""Tests for deleting rows from a table with many partitions."""

from dealvault.sources.compaction import remove_rows
from dealvault.sources.tables import Table, deal_layout


def test_partition_dirs_are_precomputed_and_row_counts_reflect_deletes(
    spark, tmp_path, capsys
):
    table = Table(spark, str(tmp_path), deal_layout())
    deals = [f"deal {index}" for index in range(5)]
    table.append(
        spark.range(60).selectExpr(
            "id AS product_base_id", "concat('deal ', id % 12) AS deal_name"
        )
    )
    table.read(partitions=deals).explain("formatted")
    assert "regexp_replace" not in capsys.readouterr().out
    remove_rows(table, spark.range(5).toDF("product_base_id"))
    assert (
        table.stored_rows(),
        table.read().count(),
        table.read(partitions=deals).count(),
    ) == (55, 55, 20)
    assert table.read(partitions=[]).isEmpty()

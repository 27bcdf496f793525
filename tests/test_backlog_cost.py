"""Tests for the read and shuffle cost of backlog processing."""

from datetime import datetime

import pytest

from dealvault.operators import joins
from dealvault.plans.recovery import Backlog
from dealvault.sources.tables import Table
from dealvault.vault.models import SAT_PRODUCT
from dealvault.vault.staging import bulk_load
from dealvault.vault.warehouse import Warehouse
from tests.support.results import to_multiset
from tests.support.rows import (
    make_df,
    append_inputs,
    make_message,
    product,
    write_inputs,
)
from tests.support.warehouses import SOAP


@pytest.fixture
def shuffled(monkeypatch):
    """Record the left-side row count of each shuffle join, with the broadcast threshold set to 100 rows."""
    row_counts, original_lookup = [], joins.lookup
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    monkeypatch.setattr(
        joins,
        "lookup",
        lambda df, *args: row_counts.append(df.count()) or original_lookup(df, *args),
    )
    return row_counts


def test_large_semi_join_shuffles_few_unmatched_rows(spark, shuffled):
    keys_df = spark.range(0, 20_000, 100)
    assert to_multiset(joins.semi_join(spark.range(20_000), keys_df)) == to_multiset(
        keys_df
    )
    assert 200 <= sum(shuffled) < 400


def test_large_semi_join_matches_keys_of_narrower_type(spark, shuffled):
    keys_df = spark.range(0, 2000, 10).selectExpr("int(id) AS id")
    assert to_multiset(joins.semi_join(spark.range(2000), keys_df)) == to_multiset(
        keys_df
    )


def test_large_load_of_mostly_new_keys_avoids_shuffle(spark, tmp_path, shuffled):
    table = Table(spark, str(tmp_path))
    new_df = spark.range(1, 600, 2)
    table.append(spark.range(0, 600, 2))
    assert to_multiset(
        joins.filter_new_keys(new_df.union(spark.range(0, 20, 2)), table, ["id"])
    ) == to_multiset(new_df)
    assert not shuffled


def test_catch_up_finds_earlier_loads_of_version_with_null_columns(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    row = product(product_name=None) | {"price": None}
    for staged_row in (
        row | {"load_date": datetime(2025, 1, 5), "record_source": "initial_load"},
        row,
    ):
        bulk_load(make_df(spark, "stg_products", [staged_row]), warehouse.staging)
        warehouse.catch_up()
    assert (
        warehouse.read(SAT_PRODUCT).select("record_source").collect()
        == [("initial_load",)] * 2
    )
    assert [
        warehouse.staging.read_through(version).count() for version in range(3)
    ] == [0, 1, 2]


def test_backlog_in_one_of_many_files_is_parsed_in_parallel(
    spark, tmp_path, monkeypatch
):
    num_consumed = spark.sparkContext.defaultParallelism
    pending_messages = [make_message(num_consumed + i, product(i)) for i in range(40)]
    data_dir = write_inputs(
        tmp_path / "in", cdc_messages=pending_messages, deal_rules=[SOAP]
    )
    for offset in range(num_consumed):
        append_inputs(data_dir, cdc_messages=[make_message(offset, product())])
    backlog = Backlog(Warehouse(spark, str(tmp_path / "out")), data_dir)
    partition_ids = set()
    original_process = backlog.consumer.process

    def process_spy(batch, settled):
        partition_ids.update(batch.rows.selectExpr("spark_partition_id()").collect())
        original_process(batch, settled)

    monkeypatch.setattr(backlog.consumer, "process", process_spy)
    assert backlog.work_off({0: num_consumed}) == {0: 40}
    assert len(partition_ids) >= min(num_consumed, 2)

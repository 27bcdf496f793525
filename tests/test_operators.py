"""Tests for the DataFrame operators: correctness against naive implementations, and skew handling."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lag,
    lead,
    row_number,
    spark_partition_id,
    struct,
)

from dealvault.operators import joins, sequences
from dealvault.operators.components import connected_components
from dealvault.operators.joins import collect_bounded, lookup, semi_join, anti_join
from dealvault.operators.picking import first_by, last_by
from dealvault.operators.sequences import with_window_columns
from dealvault.session import create_local_df
from tests.support.results import to_multiset


def make_skewed_df(spark, num_rows):
    """Build a skewed DataFrame in which every third row has key 0."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 997) AS key",
        "xxhash64(id) AS time",
        "nullif(id % 7, 0) AS value",
    )


def get_max_partition_size(df):
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize(
    ("unsliced_rows", "broadcast_bytes"), [(50, 0), (50, 2**20), (100_000, 2**20)]
)
def test_with_window_columns_matches_native_window_functions(
    spark, monkeypatch, keys, unsliced_rows, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(sequences, "UNSLICED_ROWS", unsliced_rows)
    df = make_skewed_df(spark, 3000)
    value = col("value")
    window = Window.partitionBy(*keys).orderBy("time")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    cases = [
        (sequences.position(), row_number().over(window)),
        (sequences.running_sum(col("key")), F.sum("key").over(window)),
        (sequences.preceding_max(value), F.max(value).over(preceding_window)),
        (sequences.preceding_min(value), F.min(value).over(preceding_window)),
        (sequences.lag_struct("value"), lag(struct(value)).over(window)),
        (sequences.lead_struct("value"), lead(struct(value)).over(window)),
    ]
    actual_df = with_window_columns(
        df,
        keys,
        ["time"],
        **{f"result_{index}": window_op for index, (window_op, _) in enumerate(cases)},
    )
    expected_df = df.select("*", *(column for _, column in cases))
    assert set(actual_df.collect()) == set(expected_df.collect())


def test_with_window_columns_distributes_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(sequences, "UNSLICED_ROWS", 500)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = with_window_columns(
        make_skewed_df(session, 60_000), ["key"], ["time"], number=sequences.position()
    )
    assert get_max_partition_size(numbered_df.filter("number > 0")) < 60_000 / 4


def test_lookup_allows_aqe_skew_join_between_aggregations(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = make_skewed_df(session, 60_000)
    result_df = (
        lookup(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("time"), F.max("count"))
    )
    assert len(result_df.collect()) == 997
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


def test_first_by_and_last_by_sort_nulls_first_and_select_whole_rows(spark):
    data = [(1, 5, None, "z"), (1, 5, "", None), (1, 4, "b", "y"), (1, None, "c", "x")]
    data = create_local_df(
        spark, data, {"key": "int", "time": "int", "brand": "string", "shop": "string"}
    )
    assert last_by(data, ["key"], ["time"], rows_seen=F.count("*")).collect() == [
        (1, 5, "", None, 4)
    ]
    assert first_by(data, ["key"], ["time"]).collect() == [(1, None, "c", "x")]


@pytest.mark.parametrize("limit", [0, 1000])
@pytest.mark.parametrize("wanted", [[], [0, 0, 5, 2000]])
def test_semi_and_anti_join_with_and_without_broadcast(
    spark, monkeypatch, limit, wanted
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", limit)
    df = make_skewed_df(spark, 3000)
    keys_df = create_local_df(spark, [(key,) for key in wanted], {"key": "bigint"})
    assert to_multiset(semi_join(df, keys_df)) == to_multiset(
        df.filter(col("key").isin(wanted))
    )
    assert to_multiset(anti_join(df, keys_df)) == to_multiset(
        df.filter(~col("key").isin(wanted))
    )


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 3 rules"):
        collect_bounded(spark.range(4), 3, "rules")


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(0)
    edges = [(node, node + 1) for node in range(500)] + [
        (1000, node) for node in range(1000, 1300)
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(220)
    ]
    expected = []
    for edge in map(set, edges):
        overlapping = [component for component in expected if component & edge]
        expected = [
            component for component in expected if component not in overlapping
        ] + [edge.union(*overlapping)]
    components_df = connected_components(
        create_local_df(spark, edges, {"a": "bigint", "b": "bigint"})
    )
    actual = components_df.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(map(sorted, expected))

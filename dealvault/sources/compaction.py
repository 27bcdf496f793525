"""Partial table rewrites for small-file compaction and row deletion."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    struct,
    xxhash64,
)

from dealvault.operators.joins import collect_bounded, semi_join, anti_join
from dealvault.schemas import AMOUNT_TOTAL_TYPE
from dealvault.session import materialize
from dealvault.sources.tables import Table

MAX_PARTITIONS = 100_000
TARGET_FILE_BYTES = 128 * 2**20
# Run several tasks per core to balance the load when partition sizes are skewed.
TASKS_PER_CORE = 4


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Add the path hash (``file``) and size (``file_bytes``) of each row's source file."""
    return df.selectExpr(
        "*",
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_size AS file_bytes",
    )


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> bool:
    """Compact partitions whose files average at most half the target size. Return whether any were rewritten.

    A partition within the target size becomes one file; larger ones are range-partitioned by the table's
    sort order. The rewrite is committed only if row counts match and no other load was committed meanwhile.
    """
    layout = table.layout
    partition_column = col(layout.partition) if layout.partition else lit("")
    files_df = (
        with_file_metadata(table.read())
        .select(partition_column.alias("partition"), "file", "file_bytes")
        .distinct()
    )
    partition_sizes = files_df.groupBy("partition").agg(
        F.sum("file_bytes").alias("bytes"), count("*").alias("files")
    )
    fragmented_df = partition_sizes.filter(
        f"files > 1 AND 2 * bytes <= files * {target_bytes:d}"
    ).drop("files")
    if layout.streamed or not (
        partition_sizes := dict(
            collect_bounded(fragmented_df, MAX_PARTITIONS, "partitions")
        )
    ):
        return False
    expected_counts = []

    def count_and_repartition(df: DataFrame) -> DataFrame:
        expected_counts.append(df.count())
        return _repartition_for_write(
            df, partition_column, layout.order, partition_sizes, target_bytes
        )

    load = table.rewrite(
        count_and_repartition,
        partitions=list(partition_sizes) if layout.partition else None,
        rebalance=False,
    )
    if [load.row_count] != expected_counts:
        raise RuntimeError(
            f"compacting {table.path} gave {load.row_count} rows instead of {expected_counts[0]}"
        )
    load.commit()
    return True


def remove_rows(table: Table, keys: DataFrame) -> None:
    """Delete rows that match ``keys``, rewriting only the affected loads and partitions."""
    if not table.stored_rows():
        return
    keys, partition_column = materialize(keys.distinct()), table.layout.partition
    matched_df = semi_join(table.read(with_load=True), keys)
    loads, partitions = matched_df.agg(
        collect_set("load"),
        collect_set(partition_column) if partition_column else lit(None),
    ).first()
    if loads:
        table.rewrite(lambda df: anti_join(df, keys), loads, partitions).commit()


def compact_deals(table: Table) -> DataFrame:
    """Compact a staging table and return control totals and before/after file counts per deal."""
    files_before_df = (
        with_file_metadata(table.read())
        .groupBy("deal_name")
        .agg(count_distinct("file").alias("files_before"))
    )
    compact(table)
    df = table.read()
    files_after_df = (
        with_file_metadata(df)
        .groupBy("deal_name")
        .agg(count_distinct("file").alias("files_after"))
    )
    totals_df = df.groupBy(*df.columns).agg(
        count("*").alias("copies"), F.sum("revenue").alias("revenue_total")
    )
    totals_df = totals_df.groupBy("deal_name").agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("distinct_rows"),
        F.sum("revenue_total").cast(AMOUNT_TOTAL_TYPE).alias("revenue_total"),
    )
    return totals_df.join(files_before_df, "deal_name").join(
        files_after_df, "deal_name"
    )


def _repartition_for_write(
    df: DataFrame,
    partition_column: Column,
    sort_columns: Sequence[str],
    partition_sizes: dict,
    target_bytes: int,
) -> DataFrame:
    """Distribute small partitions across cores by hash, and split large ones by range into one task per file."""
    large_partitions = {
        name: size
        for name, size in partition_sizes.items()
        if size > target_bytes and name is not None
    }
    small_sizes = [
        size for name, size in partition_sizes.items() if name not in large_partitions
    ]
    is_large = coalesce(partition_column.isin(list(large_partitions)), lit(False))
    repartitioned_dfs = []
    if large_partitions:
        # The row hash acts as a salt, so a skewed key can be split across ranges.
        range_key = struct(*sort_columns, xxhash64(*df.columns))
        num_tasks = math.ceil(sum(large_partitions.values()) / target_bytes)
        repartitioned_dfs.append(
            df.filter(is_large).repartitionByRange(
                num_tasks, partition_column, range_key
            )
        )
    if small_sizes:
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        num_tasks = min(
            len(small_sizes),
            TASKS_PER_CORE * max(num_cores, math.ceil(sum(small_sizes) / target_bytes)),
        )
        repartitioned_dfs.append(
            df.filter(~is_large).repartition(num_tasks, partition_column)
        )
    return reduce(DataFrame.union, repartitioned_dfs)

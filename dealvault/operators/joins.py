"""Joins that tolerate key skew on the left side. Inputs are broadcast only once their size is known."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit
from pyspark.sql.types import NumericType, TimestampNTZType

from dealvault.operators.columns import with_columns_no_pushdown
from dealvault.session import ObservedMetrics, materialize, materialize_with_count
from dealvault.sources.tables import Table

# Broadcast limits. The row limit always applies; variable-width columns must also fit the byte limit.
BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 64 * 2**20


def lookup(
    rows: DataFrame, details: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to ``details``, which has one or a few rows per key, allowing skewed partitions to be split.

    Adaptive query execution splits a skewed join partition across tasks, but only if neither the
    upstream nor the downstream aggregation shares the join's partitioning. Joining on copies of
    the join keys prevents that sharing.
    """
    key_copies = {f"_key_{name}": name for name in keys}
    right = with_columns_no_pushdown(details, **key_copies).drop(*keys)
    return (
        with_columns_no_pushdown(rows, **key_copies)
        .join(right, list(key_copies), how)
        .drop(*key_copies)
    )


class MaterializedLookup:
    """A lookup table that is materialized and measured once, and broadcast in joins only if it is small enough."""

    def __init__(self, rows: DataFrame, **aggregates: Column):
        self.tally = ObservedMetrics(
            bytes=expr("sum(octet_length(to_json(struct(*))))"), **aggregates
        )
        self.rows = materialize(self.tally.watch(rows))

    def add_to(
        self, rows: DataFrame, keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        if (
            self.tally.rows <= BROADCAST_ROWS
            and (self.tally["bytes"] or 0) <= BROADCAST_BYTES
        ):
            return rows.join(broadcast(self.rows), list(keys), how)
        return lookup(rows, self.rows, keys, how)


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that have a match in ``keys``, joining on all of its columns.

    Small key sets, such as a micro-batch's, are broadcast to avoid shuffling a large table. The key
    range is pushed down to the scan, which skips row groups with older offsets and load dates. For
    larger key sets, a Bloom filter reduces the rows before the shuffle.
    """
    keys, key_count, in_range = _materialize_with_key_range(
        keys.distinct(), keys.columns
    )
    if not key_count:
        return rows.limit(0)
    rows = rows.filter(in_range)
    return _filter_by_keys(
        _apply_bloom_filter(rows, keys) if key_count > BROADCAST_ROWS else rows,
        keys,
        key_count,
        "left_semi",
    )


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that have no match in ``keys``, joining on all of its columns."""
    keys, key_count = materialize_with_count(keys.distinct())
    return _filter_by_keys(rows, keys, key_count, "left_anti") if key_count else rows


def filter_new_keys(rows: DataFrame, table: Table, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``table``, keeping duplicates. Keys must be non-null.

    The table's keys are shuffled only if both sides are large, and ``rows`` only if many of its keys may already exist.
    """
    max_key_count = table.stored_rows()
    if not max_key_count:
        return rows
    existing_keys = table.read().select(*keys)
    if max_key_count > BROADCAST_ROWS:
        rows, row_count, in_range = _materialize_with_key_range(rows, keys)
        existing_keys = existing_keys.filter(in_range)
        if row_count > BROADCAST_ROWS:
            return anti_join(
                rows, _apply_bloom_filter(existing_keys, rows.select(*keys))
            )
        existing_keys = _filter_by_keys(
            existing_keys, rows.select(*keys), row_count, "left_semi"
        ).distinct()
        max_key_count = row_count
    return _filter_by_keys(rows, existing_keys, max_key_count, "left_anti")


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small control table, such as rules or offsets. Raises ``ValueError`` if it exceeds ``limit`` rows."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"there are more than {limit} {description}")
    return collected


def _materialize_with_key_range(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, int, Column]:
    """Return the materialized rows, their count and a min/max range predicate on the key columns."""
    column_types = dict(rows.dtypes)
    metrics = ObservedMetrics(
        **{
            name: expr(f"array(string(min({name})), string(max({name})))")
            for name in keys
        }
    )
    rows = materialize(metrics.watch(rows))
    if not metrics.rows:
        return rows, 0, lit(False)
    predicates = (
        col(name).between(
            *(lit(bound).cast(column_types[name]) for bound in metrics[name])
        )
        for name in keys
    )
    return rows, metrics.rows, reduce(operator.and_, predicates)


def _apply_bloom_filter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows that match ``keys``, plus a few false positives. Each key sets three bits in one 64-bit word."""
    if rows.select(*keys.columns).dtypes != keys.dtypes:
        # Skip the filter, since equal values of different types hash differently.
        return rows
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    word_index = expr(f"pmod(shiftright({key_hash}, 18), {max(BROADCAST_ROWS, 1):d})")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = materialize(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    might_contain = (col("_word") == word_index) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def _filter_by_keys(
    rows: DataFrame, keys: DataFrame, max_key_count: int, how: str
) -> DataFrame:
    is_fixed_width = all(
        isinstance(field.dataType, (NumericType, TimestampNTZType))
        for field in keys.schema
    )
    if is_fixed_width and max_key_count <= BROADCAST_ROWS:
        return rows.join(broadcast(keys), keys.columns, how).selectExpr(*rows.columns)
    return lookup(rows, keys, keys.columns, how)

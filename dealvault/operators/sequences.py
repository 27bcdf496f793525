"""Window functions for skewed keys that have too many rows for one task.

``Window.partitionBy(key)`` sends all rows of a key to one task. ``with_window_columns`` instead
range-partitions large keys into slices at sampled boundaries, evaluates the window within each
slice, and adjusts the results with a carry computed from the key's other slices. The carries take
one row per slice. Sampling affects only the slice boundaries, never the result.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
)

from dealvault.operators.columns import with_columns_no_pushdown
from dealvault.operators.joins import MaterializedLookup
from dealvault.session import materialize_with_count

# Inputs with at most this many rows in total are not sliced.
UNSLICED_ROWS = 100_000
# Use several slices per shuffle partition to balance the load when slices are distributed unevenly.
SLICES_PER_PARTITION = 16
MAX_SLICES = 65_536
SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed slice by slice.

    ``local`` evaluates the function within a slice. ``summary`` aggregates a slice to one value, given
    the sort key as a struct. ``carry`` combines the other slices' summaries, and ``finish`` merges the
    local value with the carry, which is null for a key that was not sliced.
    """

    local: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, Column], Column]


def position() -> SlicedWindowFunction:
    """Compute the 1-based row number within each key."""
    return running_sum(lit(1))


def running_sum(value: Column) -> SlicedWindowFunction:
    """Compute the cumulative sum of a non-null value, including the current row."""
    return SlicedWindowFunction(
        local=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda sort_key: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        finish=lambda local, carry: local + coalesce(carry, lit(0)),
    )


def preceding_max(value: Column) -> SlicedWindowFunction:
    """Compute the maximum over the preceding rows, or null if there is none."""
    return _preceding_extreme(value, F.max, greatest)


def preceding_min(value: Column) -> SlicedWindowFunction:
    """Compute the minimum over the preceding rows, or null if there is none."""
    return _preceding_extreme(value, F.min, least)


def lag_struct(*columns: str) -> SlicedWindowFunction:
    """Get the previous row's ``columns`` as a struct, or null for the first row."""
    return _offset_function(struct(*columns), lag, max_by)


def lead_struct(*columns: str) -> SlicedWindowFunction:
    """Get the next row's ``columns`` as a struct, or null for the last row."""
    return _offset_function(struct(*columns), lead, min_by)


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **window_fns: SlicedWindowFunction,
) -> DataFrame:
    """Add one column per window function, partitioned by ``keys`` and sorted ascending by ``order_by``.

    Keys must not be null; with no keys, the window spans all rows. The ``order_by`` values must be
    unique within a key.
    """
    columns = rows.columns
    order_by = [name for name in order_by if name not in keys]
    if not keys:
        rows, keys = rows.withColumn("_all", lit(0)), ["_all"]
    rows, count = materialize_with_count(rows)
    boundaries = _find_slice_boundaries(rows, count, keys, order_by)
    if boundaries:
        max_boundaries = boundaries.tally["most"]
        carries = MaterializedLookup(
            _compute_carries(
                _with_slice_id(
                    boundaries.add_to(rows, keys, "inner"), order_by, max_boundaries
                ),
                keys,
                order_by,
                window_fns,
            )
        )
        rows = _with_slice_id(boundaries.add_to(rows, keys), order_by, max_boundaries)
        keys = [*keys, "_slice"]
        rows = carries.add_to(rows, keys)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    window_exprs = {name: fn.local(window) for name, fn in window_fns.items()}
    if boundaries:
        window_exprs = {
            name: window_fns[name].finish(local, col(f"_carry_{name}"))
            for name, local in window_exprs.items()
        }
    return rows.withColumns(window_exprs).selectExpr(*columns, *window_exprs)


def with_window_columns_allow_ties(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **window_fns: SlicedWindowFunction,
) -> DataFrame:
    """Like ``with_window_columns``, but break ties arbitrarily, so even duplicate rows can be sliced."""
    # ``with_window_columns`` materializes its input before shuffling, so these IDs are stable across task retries.
    with_ids_df = rows.withColumn("_copy", monotonically_increasing_id())
    return with_window_columns(
        with_ids_df, keys, [*order_by, "_copy"], **window_fns
    ).drop("_copy")


def _find_slice_boundaries(
    rows: DataFrame, count: int, keys: Sequence[str], order_by: list[str]
) -> MaterializedLookup | None:
    """Return the boundaries (``_cuts``) of each key larger than a slice, or None if no slicing is needed.

    The total number of boundaries is roughly capped at ``MAX_SLICES``.
    """
    if count <= UNSLICED_ROWS:
        return None
    conf = rows.sparkSession.conf
    num_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_slices = (
        int(num_partitions or conf.get("spark.sql.shuffle.partitions"))
        * SLICES_PER_PARTITION
    )
    rows_per_slice = math.ceil(count / min(num_slices, MAX_SLICES))
    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    boundaries = MaterializedLookup(
        rows.sample(stride / rows_per_slice, seed=0)
        .withColumn(
            "_sampled", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        .filter(col("_sampled") % stride == 0)
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct(*order_by))).alias("_cuts")),
        most=F.max(array_size("_cuts")),
    )
    return boundaries if boundaries.tally.rows else None


def _with_slice_id(rows: DataFrame, order_by: list[str], most: int) -> DataFrame:
    """Replace ``_cuts`` with ``_slice``, the number of boundaries at or before the row, using binary search.

    ``most`` is the maximum number of boundaries for any key.
    """
    # Building the struct at every step would make the generated method too large for the JVM to compile.
    rows = with_columns_no_pushdown(rows, _place=struct(*order_by)).withColumn(
        "_slice", lit(0)
    )
    for bit in reversed(range(most.bit_length())):
        candidate = col("_slice") + (1 << bit)
        boundary_reached = try_element_at("_cuts", candidate) <= col("_place")
        rows = rows.withColumn(
            "_slice", when(boundary_reached, candidate).otherwise(col("_slice"))
        )
    sliced_df = rows.drop("_cuts", "_place").withColumnRenamed("_slice", "_found")
    return with_columns_no_pushdown(sliced_df, _slice=col("_found"))


def _compute_carries(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: list[str],
    window_fns: dict[str, SlicedWindowFunction],
) -> DataFrame:
    summaries_df = sliced_df.groupBy(*keys, "_slice").agg(
        *(fn.summary(struct(*order_by)).alias(name) for name, fn in window_fns.items())
    )
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    carries = (
        fn.carry(col(name), slice_window).alias(f"_carry_{name}")
        for name, fn in window_fns.items()
    )
    return summaries_df.select(*keys, "_slice", *carries)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _preceding_extreme(
    value: Column, agg_fn: Callable, merge_fn: Callable
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        local=lambda window: agg_fn(value).over(_preceding_frame(window)),
        summary=lambda sort_key: agg_fn(value),
        carry=lambda summary, window: agg_fn(summary).over(_preceding_frame(window)),
        finish=merge_fn,
    )


def _offset_function(
    value: Column, offset_fn: Callable, boundary_fn: Callable
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        local=lambda window: offset_fn(value).over(window),
        summary=lambda sort_key: boundary_fn(value, sort_key),
        carry=lambda summary, window: offset_fn(summary).over(window),
        finish=coalesce,
    )

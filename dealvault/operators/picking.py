"""Select the first or last row per key by a given ordering.

These use aggregations rather than window functions, so each task partially aggregates its rows
of a hot key before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def last_by(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``, plus any ``aggs`` computed over all rows of the key.

    Nulls sort lowest, and the columns not in ``order_by`` break ties from left to right.
    """
    return _select_by_order("max", rows, keys, order_by, aggs)


def first_by(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``. See ``last_by`` for details."""
    return _select_by_order("min", rows, keys, order_by, aggs)


def _select_by_order(
    agg_name: str,
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: dict,
) -> DataFrame:
    columns = [name for name in rows.columns if name not in aggs]
    sort_columns = [
        name for name in dict.fromkeys([*order_by, *columns]) if name not in keys
    ]
    aggregated_df = rows.groupBy(*keys).agg(
        expr(f"{agg_name}(struct({', '.join(sort_columns)})) AS _picked"),
        *(agg.alias(name) for name, agg in aggs.items()),
    )
    return aggregated_df.selectExpr(
        *(name if name in keys else f"_picked.{name}" for name in columns), *aggs
    )

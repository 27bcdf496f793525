"""Merge-on-read tables: changes are appended at write time and merged at read time.

The cost of a micro-batch therefore scales with its changes, not with the size of the table.
"""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from dealvault.operators.joins import semi_join
from dealvault.operators.picking import last_by
from dealvault.sources.tables import Layout, Load, Table


class MergeOnReadTable(Table):
    """A table whose logical content is ``merge`` applied to all appended rows.

    ``merge`` must preserve the schema and return the same result regardless of how the rows were
    split into loads, as sum, min, max and last-write-wins do.
    """

    merges_loads = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        layout: Layout = Layout(),
    ):
        super().__init__(spark, path, layout)
        self.merge = merge

    def merged(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the merged rows, optionally filtered to those whose key columns match ``keys``."""
        return self._merged(
            self.read() if keys is None else semi_join(self.read(), keys)
        )

    def write(self, rows: DataFrame) -> Load:
        """Write changes to be merged into the table."""
        return super().write(self._prepare(rows))

    def write_replacement(
        self, rows: DataFrame, partitions: Sequence | None = None
    ) -> Load:
        return super().write_replacement(self._prepare(rows), partitions)

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame], *args: Any, **options: Any
    ) -> Load:
        return super().rewrite(
            lambda rows: transform(self._merged(rows)), *args, **options
        )

    def _prepare(self, rows: DataFrame) -> DataFrame:
        return self.merge(rows)

    def _merged(self, rows: DataFrame) -> DataFrame:
        """Apply ``merge``. Skipped for a single load, unless a writer unaware of ``merge`` compacted it."""
        state = self._state()
        return (
            rows
            if len(state["loads"]) == 1 and state["merges_loads"]
            else self.merge(rows)
        )


class UpsertTable(MergeOnReadTable):
    """A table with one row per key, taken from the latest load. Keys must be unique within a load."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(
            spark, path, lambda rows: last_by(rows, keys, ["revision"]), Layout(keys)
        )

    def merged(self, keys: DataFrame | None = None) -> DataFrame:
        return super().merged(keys).drop("revision")

    def _prepare(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("revision", lit(self.version + 1))


def make_aggregate_merge(
    keys: Sequence[str], **aggregates: Callable[[str], Column]
) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that groups by ``keys`` and aggregates each named column, preserving its type."""

    def merge(df: DataFrame) -> DataFrame:
        dtypes = dict(df.dtypes)
        agg_exprs = (
            aggregate(name).cast(dtypes[name]).alias(name)
            for name, aggregate in aggregates.items()
        )
        return df.groupBy(*keys).agg(*agg_exprs)

    return merge

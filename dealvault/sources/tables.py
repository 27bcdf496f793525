"""Parquet tables with atomic commits.

Spark writes each load to its own folder, ``<table>/load=<number>-<attempt>``. A small numbered
commit file in ``<table>/_commits`` then lists the folders that make up the table, together with
the writer's progress, such as a batch id or a polling watermark. A failure before the commit leaves
the table unchanged, so data and progress are always consistent. Files are never overwritten or
deleted, so a table can be rewritten from its own data without affecting concurrent readers.

Load compaction, file compaction and row deletion are all implemented as a ``rewrite`` of the
affected loads and partitions. A table supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    regexp_replace,
    substring,
    when,
    xxhash64,
)

from dealvault.schemas import PRODUCT_ID, to_ddl
from dealvault.session import ObservedMetrics
from dealvault.sources.files import ImmutableFileStore

# Number of loads that triggers compaction of the most recent ones into a single load.
MAX_LOADS = 24


@dataclass(frozen=True)
class Layout:
    """A table's partitioning and the sort order within its files.

    Each value of the ``partition`` column gets a folder, named after the value or, for free text,
    its ``safe_name``. Rebalancing writes a small partition as one file and splits a large one
    across many tasks. The files of a ``streamed`` table are never rewritten, since a streaming
    reader would reprocess them as new input.
    """

    order: Sequence[str] = ()
    partition: str | None = None
    safe_names: bool = False
    rebalance: bool = True
    streamed: bool = False

    @property
    def partition_columns(self) -> list[str]:
        return [self.partition] if self.partition else []

    @property
    def folder_column(self) -> str | None:
        return f"{self.partition}_folder" if self.safe_names else self.partition

    def in_partitions(self, values: Iterable) -> Column:
        """Return a predicate on the folder column that enables partition pruning.

        The names are constants in the query plan. ``F.transform`` would recompute them all on every evaluation.
        """
        literals = [lit(value) for value in values]
        names = (
            array(*map(safe_name, literals)).cast("array<string>")
            if self.safe_names
            else array(*literals)
        )
        return array_contains(names, col(self.folder_column))


def safe_name(text: Column) -> Column:
    """Return a short ASCII folder name: a slug plus a hash that disambiguates case and special characters."""
    slug = substring(regexp_replace(text, "[^A-Za-z0-9]+", "-"), 1, 40)
    return concat_ws("_", slug, F.hex(xxhash64(text)))


def deal_layout(*order: str) -> Layout:
    """Return a layout partitioned by deal and, by default, sorted by product within files."""
    return Layout(order or (PRODUCT_ID,), "deal_name", safe_names=True)


@dataclass(frozen=True)
class Load:
    """Rows that have been written and become visible in their table on ``commit``."""

    table: "Table"
    row_count: int
    state: dict

    def commit(self, **progress: object) -> "Load":
        """Atomically commit the load together with the writer's progress."""
        state = self.state | {"progress": self.state["progress"] | progress}
        self.table.commits.create(
            _commit_name(state["version"]), json.dumps(state).encode()
        )
        return self


class Table:
    """A Parquet table stored in a folder and created by its first committed load."""

    merges_loads = False

    def __init__(self, spark: SparkSession, path: str, layout: Layout = Layout()):
        self.spark = spark
        self.path = path
        self.layout = layout
        self.commits = ImmutableFileStore(spark, f"{path}/_commits")
        self._last = {"version": 0, "loads": [], "progress": {}}

    @staticmethod
    def find(spark: SparkSession, path: str) -> "Table | None":
        """Open the table at ``path`` with the layout from its latest commit, or return None if it does not exist."""
        table = Table(spark, path)
        state = table._state()
        if not state["version"]:
            return None
        table.layout = Layout(**state["layout"])
        return table

    @staticmethod
    def all_in(spark: SparkSession, root: str) -> dict[str, "Table"]:
        """Return the tables under ``root``, keyed by name."""
        names = ImmutableFileStore(spark, root).names("*")
        return {
            name: table
            for name in names
            if (table := Table.find(spark, f"{root}/{name}"))
        }

    def _state(self) -> dict:
        """Return the latest commit. Versions are contiguous, so an exponential search avoids a full listing."""
        state, step = self._last, 1
        version = state["version"]
        while step:
            found = self.commits.names(_commit_name(version + step))
            version, step = (
                (version + step, step * 2) if found else (version, step // 2)
            )
        if version > state["version"]:
            self._last = state = json.loads(
                self.commits.read_last(_commit_name(version))
            )
        return state

    @property
    def version(self) -> int:
        """The number of loads committed so far."""
        return self._state()["version"]

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def progress(self) -> dict:
        """The progress metadata that writers committed with their loads."""
        return self._state()["progress"]

    @property
    def folders(self) -> list[str]:
        """The load folders referenced by the latest commit."""
        return [f"{self.path}/load={load['name']}" for load in self._state()["loads"]]

    @property
    def unused_folders(self) -> list[str]:
        """Superseded or uncommitted load and partition folders. Safe to delete when no job is running."""
        existing = {
            f"{self.path}/{name}"
            for name in ImmutableFileStore(self.spark, self.path).names("load=*")
        }
        replaced = (
            f"{self.path}/load={load['name']}/{self.layout.folder_column}={name}"
            for load in self._state()["loads"]
            for name in load.get("replaced", ())
        )
        return sorted(existing.difference(self.folders).union(replaced))

    def stored_rows(self, after: int = 0) -> int:
        """Return the row count of ``read(after)`` from commit metadata, without scanning the data."""
        return sum(
            load["rows"] for load in self._state()["loads"] if load["version"] > after
        )

    def read(
        self,
        after: int = 0,
        partitions: Sequence | None = None,
        with_load: bool = False,
    ) -> DataFrame:
        """Read the table, optionally limited to ``partitions`` or to loads newer than version ``after``.

        The result includes older rows that were rewritten together with one of those loads.
        """
        state = self._state()
        if not state["version"]:
            raise FileNotFoundError(f"there is no table in {self.path} yet")
        rows = self._scan(
            state,
            [load for load in state["loads"] if load["version"] > after],
            partitions,
        )
        return rows.selectExpr(*state["columns"], *["load"] * with_load)

    def read_through(self, version: int) -> DataFrame:
        """Read the loads up to and including ``version``, the complement of ``read(after=version)``."""
        state = self._state()
        loads = [load for load in state["loads"] if load["version"] <= version]
        return self._scan(state, loads, None).selectExpr(*state["columns"])

    def write(self, rows: DataFrame) -> Load:
        """Write rows to be appended on commit."""
        if (
            len(loads := self._state()["loads"]) >= MAX_LOADS
            and not self.layout.streamed
        ):
            self.rewrite(lambda df: df, _select_loads_to_compact(loads)).commit()
        state = self._state()
        return self._write(rows, state, state["loads"])

    def write_replacement(
        self, rows: DataFrame, partitions: Sequence | None = None
    ) -> Load:
        """Write rows that overwrite the whole table, or the given partitions, on commit.

        A listed partition that receives no rows ends up empty.
        """
        state = self._state()
        return self._write(
            rows, state, self._without(state, state["loads"], partitions)
        )

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        loads: Collection[str] | None = None,
        partitions: Sequence | None = None,
        rebalance: bool = True,
    ) -> Load:
        """Rewrite all or the given loads and partitions with ``transform``. The rows do not count as newly loaded."""
        state = self._state()
        selected = [
            load for load in state["loads"] if loads is None or load["name"] in loads
        ]
        retained = [
            load for load in state["loads"] if load not in selected
        ] + self._without(state, selected, partitions)
        rows = transform(
            self._scan(state, selected, partitions).selectExpr(*state["columns"])
        )
        return self._write(rows, state, retained, selected[-1]["version"], rebalance)

    def append(self, rows: DataFrame, **progress: object) -> Load:
        return self.write(rows).commit(**progress)

    def replace(self, rows: DataFrame, partitions: Sequence | None = None) -> Load:
        return self.write_replacement(rows, partitions).commit()

    def _scan(
        self, state: dict, loads: list[dict], partitions: Sequence | None
    ) -> DataFrame:
        folder_columns = {"load": "string"} | (
            {self.layout.folder_column: "string"} if self.layout.safe_names else {}
        )
        rows = (
            self.spark.read.schema(to_ddl(state["columns"] | folder_columns))
            .option("basePath", self.path)
            .parquet(*(f"{self.path}/load={load['name']}" for load in loads))
        )
        for load in loads:
            if replaced := load.get("replaced"):
                rows = rows.filter(
                    (col("load") != load["name"])
                    | ~col(self.layout.folder_column).isin(replaced)
                )
        return (
            rows
            if partitions is None
            else rows.filter(self.layout.in_partitions(partitions))
        )

    def _without(
        self, state: dict, loads: list[dict], partitions: Sequence | None
    ) -> list[dict]:
        """Return the load entries that remain after excluding ``partitions``. None excludes all partitions."""
        if partitions is None or not loads:
            return []
        is_excluded = self.layout.in_partitions(partitions)
        folder = col(self.layout.folder_column)
        row_counts = (
            self._scan(state, loads, None)
            .groupBy("load", folder)
            .agg(count("*").alias("_rows"))
        )
        remaining_rows = F.sum(when(~is_excluded, col("_rows"))).alias("rows")
        load_stats = (
            row_counts.groupBy("load")
            .agg(remaining_rows, collect_set(when(is_excluded, folder)).alias("gone"))
            .collect()
        )
        loads_by_name = {load["name"]: load for load in loads}
        return [
            loads_by_name[name]
            | {
                "rows": row_count,
                "replaced": [*loads_by_name[name].get("replaced", ()), *excluded],
            }
            for name, row_count, excluded in sorted(load_stats)
            if row_count
        ]

    def _write(
        self,
        rows: DataFrame,
        state: dict,
        kept: list[dict],
        load_version: int | None = None,
        rebalance: bool = True,
    ) -> Load:
        columns = state["columns"] if kept else dict(rows.dtypes)
        require_columns(rows, columns, self.path)
        version = state["version"] + 1
        name = f"{version:06d}-{uuid.uuid4().hex[:12]}"
        row_count = self._write_files(
            rows.selectExpr(*columns), f"{self.path}/load={name}", rebalance
        )
        loads = [
            *kept,
            {"name": name, "version": load_version or version, "rows": row_count},
        ]
        loads.sort(key=lambda load: load["version"])
        metadata = {
            "columns": columns,
            "layout": asdict(self.layout),
            "merges_loads": self.merges_loads,
        }
        return Load(
            self, row_count, state | metadata | {"version": version, "loads": loads}
        )

    def _write_files(self, rows: DataFrame, folder: str, rebalance: bool) -> int:
        layout, metrics = self.layout, ObservedMetrics()
        partition_columns = [layout.folder_column] if layout.partition else []
        if layout.partition and layout.rebalance and rebalance:
            rows = rows.hint("rebalance", layout.partition)
        if layout.safe_names:
            rows = rows.withColumn(
                layout.folder_column, safe_name(col(layout.partition))
            )
        rows = metrics.watch(rows)
        if partition_columns or layout.order:
            rows = rows.sortWithinPartitions(*partition_columns, *layout.order)
        rows.write.partitionBy(*partition_columns).parquet(folder)
        return metrics.rows


def require_columns(
    rows: DataFrame, expected_types: dict[str, str], target: str
) -> None:
    """Raise ValueError if an expected column is missing or has a different type."""
    actual_types = dict(rows.dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {dtype}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise ValueError(f"the rows do not fit {target}: {'; '.join(mismatches)}")


def _select_loads_to_compact(loads: list[dict]) -> list[str]:
    """Select at least two loads to compact, skipping the oldest while it is larger than all newer ones combined."""
    while len(loads) > 2 and loads[0]["rows"] > sum(load["rows"] for load in loads[1:]):
        loads = loads[1:]
    return [load["name"] for load in loads]


def _commit_name(version: int) -> str:
    return f"{version:010d}.json"

"""Helpers for comparing job output with reference results computed by DuckDB from the same tables."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb

from dealvault.catalog import get_expected_sql, jobs, inline_sql_dependencies
from dealvault.schemas import INPUT_TABLES

# Job options matching the timestamps assumed by each job's reference SQL.
REFERENCE_OPTIONS = {
    **dict.fromkeys(
        ["extract_single_deal", "initial_load", "deal_backfill"],
        {"load_time": datetime(2025, 7, 1)},
    ),
    "source_resync": {"time": datetime(2025, 7, 1)},
    "warehouse_go_live": {"mark": datetime(2025, 5, 15)},
    "warehouse_catch_up": {
        "pauses": (datetime(2025, 6, 6, 12, 0), datetime(2025, 6, 6, 12, 5))
    },
}


def run_with_reference_options(spark, name, data_dir, **options):
    return jobs()[name](
        spark, str(data_dir), **REFERENCE_OPTIONS.get(name, {}), **options
    )


def duckdb_table(data_dir, query):
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return conn.sql(query).to_arrow_table()


def duckdb_rows(data_dir, query, uses=""):
    """Run a query and return its rows as tuples. The query may use the library's SQL definitions."""
    table = duckdb_table(
        data_dir, inline_sql_dependencies(f"-- uses: {uses}\n{query}\n")
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(data):
    """Convert a DataFrame or Arrow table to a multiset of rows, rounding floats to nine significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.9g}")
        return tuple(value) if isinstance(value, list) else value

    table = data.toArrow() if hasattr(data, "toArrow") else data
    return Counter(
        zip(*(map(normalize, column.to_pylist()) for column in table.columns))
    )


def assert_matches_reference(result, name, data_dir):
    """Assert that the Arrow table ``result`` has the same columns and rows as the job's reference SQL."""
    expected = duckdb_table(data_dir, get_expected_sql(name))
    assert result.column_names == expected.column_names
    assert to_multiset(result) == to_multiset(expected)


def prefetch_results(request, run):
    """Submit ``run(**params)`` to a thread pool for each selected test that uses the calling fixture.

    Spark query planning dominates the runtime on tiny tables, so running jobs concurrently is several times faster.
    Yields a dict of futures keyed by test node ID.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {item.nodeid: pool.submit(run, **item.callspec.params) for item in tests}
    pool.shutdown(cancel_futures=True)

"""Discovery of warehouse jobs and the reference SQL for their expected results.

A job is a public function whose first two parameters are ``spark`` and ``data_dir`` and whose
remaining parameters all have defaults. If plain SQL can express its result, ``sql/<job>.sql`` in
the job's package holds a DuckDB reference query that reads the input tables as views.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

PACKAGE_ROOT = Path(__file__).parent
JOB_PACKAGES = (
    "cdc",
    "enrichment",
    "marts",
    "monitoring",
    "plans",
    "rules",
    "sources",
    "streaming",
    "vault",
)
# A first line of "-- uses: a, b" makes a.sql and b.sql available as CTEs named a and b.
USES_DIRECTIVE = "-- uses:"


@cache
def jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    modules = [
        importlib.import_module(f"dealvault.{package}.{module.name}")
        for package in JOB_PACKAGES
        for module in pkgutil.iter_modules([str(PACKAGE_ROOT / package)])
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def get_expected_sql(name: str) -> str | None:
    """Return the self-contained DuckDB reference query for ``name``, or None if there is none."""
    return (
        inline_sql_dependencies(_find_sql_files()[name].read_text("utf-8"))
        if name in _find_sql_files()
        else None
    )


def inline_sql_dependencies(query: str) -> str:
    """Prepend the query's direct and transitive dependencies as CTEs."""
    definitions: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        first_line = sql.partition("\n")[0]
        for name in (
            first_line.removeprefix(USES_DIRECTIVE).replace(",", " ").split()
            if first_line.startswith(USES_DIRECTIVE)
            else ()
        ):
            definition = _find_sql_files()[name].read_text("utf-8")
            collect_dependencies(definition)
            definitions.setdefault(name, definition)

    collect_dependencies(query)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in definitions.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if definitions else query


@cache
def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path
        for package in JOB_PACKAGES
        for path in PACKAGE_ROOT.glob(f"{package}/sql/*.sql")
    }


def _is_job(function: Callable) -> bool:
    required = [
        name
        for name, param in inspect.signature(function).parameters.items()
        if param.default is param.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith(
        ("_", "read_")
    )

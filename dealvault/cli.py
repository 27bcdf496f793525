"""Command-line interface with one subcommand per job, plus warehouse maintenance commands."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dealvault.catalog import Job, jobs
from dealvault.session import build_session, create_local_df
from dealvault.sources.compaction import compact
from dealvault.sources.tables import Table
from dealvault.vault.history import HISTORY_TABLE, history_table
from dealvault.vault.warehouse import Warehouse

OPTION_TYPES = {
    datetime: datetime.fromisoformat,
    datetime | None: datetime.fromisoformat,
    int: int,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the warehouse CLI."""
    commands = {**jobs(), "sql": run_sql, "compact": compact_warehouse}
    run_command(
        "dealvault", "Jobs of a Data Vault warehouse for deals.", commands, argv
    )


def run_command(
    program: str,
    description: str,
    commands: Mapping[str, Job],
    argv: Sequence[str] | None = None,
) -> None:
    """Run the command selected by ``argv``, then preview the result or write it to Parquet."""
    options = vars(_build_parser(program, description, commands).parse_args(argv))
    command, master, output_path, num_rows = (
        options.pop(name) for name in ("command", "master", "output", "rows")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("dealvault").setLevel(logging.INFO)
    result_df = command(build_session(master), **options)
    if output_path:
        result_df.write.parquet(output_path)
    elif num_rows:
        result_df.show(num_rows, truncate=60)


def run_sql(spark: SparkSession, location: str, query: str) -> DataFrame:
    """Run Spark SQL over the staging and vault tables of a warehouse."""
    Warehouse(spark, location).create_views()
    return spark.sql(query)


def compact_warehouse(spark: SparkSession, location: str) -> DataFrame:
    """Compact small files in all tables at a location and return the folders no longer in use."""
    unused_folders = []
    for name, table in Table.all_in(spark, location).items():
        compact(history_table(spark, location) if name == HISTORY_TABLE else table)
        unused_folders += [(name, folder) for folder in table.unused_folders]
    return create_local_df(
        spark, unused_folders, {"table_name": "string", "unused_folder": "string"}
    )


def _build_parser(
    program: str, description: str, commands: Mapping[str, Job]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job in commands.items():
        job_doc = inspect.getdoc(job)
        summary = job_doc.partition("\n")[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=job_doc), job
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add an option for each job parameter after the SparkSession, plus the common options."""
    parser.set_defaults(command=job)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        add_option = partial(
            parser.add_argument,
            f"--{parameter.name.replace('_', '-')}",
            default=parameter.default,
        )
        if parameter.default is parameter.empty:
            add_option(required=True)
        elif parameter.annotation is bool:
            add_option(action=argparse.BooleanOptionalAction)
        elif parameter.annotation == Sequence[datetime]:
            add_option(type=datetime.fromisoformat, nargs="*")
        else:
            add_option(
                type=OPTION_TYPES.get(parameter.annotation, str),
                help="default: %(default)s",
            )
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    parser.add_argument("--output", help="a new folder for the result, as Parquet")
    parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="rows to show without --output; 0 skips the report",
    )

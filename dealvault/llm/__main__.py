"""Command-line interface for the corpus operators, with one subcommand per query."""

from collections.abc import Sequence

from dealvault.cli import run_command
from dealvault.llm.queries import QUERIES


def main(argv: Sequence[str] | None = None) -> None:
    commands = {query.__name__: query for query in QUERIES}
    run_command(
        "dealvault.llm",
        "Operators that turn a corpus into training data.",
        commands,
        argv,
    )


if __name__ == "__main__":
    main()

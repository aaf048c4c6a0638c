"""Command-line interface with one subcommand per job, for scheduled or manual runs.

The exit code is 0 on success, and 1 on a failed check or configuration error.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from farehouse.cli.arguments import ARGUMENTS, CommandContext
from farehouse.cli.commands import COMMANDS
from farehouse.errors import FarehouseError
from farehouse.queries.catalog import get_all_queries
from farehouse.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="farehouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (command, arguments) in COMMANDS.items():
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    _add_queries_epilog(subparsers.choices["query"])
    return parser


def _add_queries_epilog(parser: argparse.ArgumentParser) -> None:
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {inspect.getdoc(query).splitlines()[0]}"
        for name, query in get_all_queries().items()
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, creating a session if `spark` is not provided."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farehouse").setLevel(logging.INFO)
    command, _ = COMMANDS[args.command]
    try:
        command(
            CommandContext(spark or build_session(f"farehouse {args.command}"), args)
        )
    except FarehouseError as error:
        print(f"farehouse {args.command}: {error}", file=sys.stderr)
        return 1
    return 0

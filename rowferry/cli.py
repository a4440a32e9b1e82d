"""Run a replication job for a site, or a built-in query against an export."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from rowferry import commands
from rowferry.plans.catalog import all_queries, public_functions
from rowferry.session import disposable_staging, session_builder
from rowferry.sites import load_site

_OPTION_HELP = {
    "every": "keep running and look for new data at this interval in seconds; else stop once caught up"
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv`` and show or write its result."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    command, config, output, num_rows = (
        options.pop(name) for name in ("command", "config", "output", "rows")
    )
    if command is queries:
        return queries()
    if command is not query and config is None:
        parser.error("this command needs --config")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rowferry").setLevel(logging.INFO)
    spark = (
        SparkSession.getActiveSession()
        or session_builder(f"rowferry {command.__name__}").getOrCreate()
    )
    with disposable_staging(spark):
        try:
            result = command(
                spark if command is query else load_site(spark, config), **options
            )
        except ValueError as error:
            parser.exit(2, f"{parser.prog}: {error}\n")
        if result is not None and output:
            result.write.parquet(output)
        elif result is not None:
            result.show(num_rows, truncate=60)


def query(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Run a built-in query against the Parquet export of a shop site in FOLDER."""
    if name not in all_queries():
        raise ValueError(f"there is no query {name}; the command 'queries' lists them")
    return all_queries()[name](spark, folder)


def queries() -> None:
    """List the built-in queries."""
    for name, func in all_queries().items():
        print(f"{name:30} {_get_docstring_summary(func)}")


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rowferry", description=__doc__)
    parser.add_argument("--config", help="the site's TOML file")
    parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    parser.add_argument(
        "--rows", type=int, default=40, help="how many rows of the result to show"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (*public_functions(commands).values(), query, queries):
        name = command.__name__.replace("_", "-")
        _add_arguments(
            subparsers.add_parser(
                name, help=_get_docstring_summary(command), description=command.__doc__
            ),
            command,
        )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add a CLI argument for each parameter after the first: an option if it has a default, otherwise positional."""
    parser.set_defaults(command=command)
    type_hints = get_type_hints(command)
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        param_type, *_ = get_args(type_hints[name]) or [type_hints[name]]
        flag = f"--{name.replace('_', '-')}"
        converter = _instant if param_type is datetime else param_type
        if parameter.default is parameter.empty:
            parser.add_argument(name, type=converter, metavar=name.upper())
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        else:
            help_text = _OPTION_HELP.get(name, "default: %(default)s")
            parser.add_argument(
                flag, type=converter, default=parameter.default, help=help_text
            )


def _instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)

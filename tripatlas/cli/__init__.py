"""Command-line interface: ``python -m tripatlas COMMAND ...``."""

import argparse
from collections.abc import Sequence

from pyspark.errors import AnalysisException, SparkRuntimeException

from tripatlas.cli import building, serving, upkeep
from tripatlas.operators.requests import REQUEST_RANGES, Request
from tripatlas.queries.catalog import all_queries
from tripatlas.session import get_or_create_session

# Raised for missing or already existing paths, rejected updates, and malformed lines in strict mode.
_INPUT_ERRORS = (
    FileExistsError,
    FileNotFoundError,
    ValueError,
    AnalysisException,
    SparkRuntimeException,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for query in all_queries().values():
            print(f"{query.name:30}{query.purpose}")
        return
    if "weekday_number" in options:
        try:
            options.request = Request(
                *(getattr(options, name) for name in REQUEST_RANGES)
            )
        except ValueError as error:
            parser.error(str(error))
    try:
        result_df = options.run(get_or_create_session(options.master), options)
        if result_df is not None:
            result_df.show(options.rows, truncate=False)
    except _INPUT_ERRORS as error:
        if options.traceback:
            raise
        raise SystemExit(f"{parser.prog}: error: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tripatlas", description="Build and query an index of taxi trips."
    )
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of a result to print"
    )
    parser.add_argument(
        "--traceback",
        action="store_true",
        help="show where an error in the input was found",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (building, serving, upkeep):
        module.commands.add_to(subparsers)
    subparsers.add_parser("list", help="List the named queries.")
    return parser

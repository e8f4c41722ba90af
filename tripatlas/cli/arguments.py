"""Subcommand registration helpers and shared CLI arguments."""

from argparse import Namespace
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tripatlas.operators.requests import REQUEST_RANGES
from tripatlas.sources.index_text import RECORD_FORMATS, read_saved_index
from tripatlas.sources.tables import read_index_table

# A subcommand handler. If it returns a DataFrame, the CLI prints it.
Action = Callable[[SparkSession, Namespace], DataFrame | None]


class Argument:
    """The name and keyword arguments to pass to ``ArgumentParser.add_argument``."""

    def __init__(self, name: str, **settings: Any):
        self.name = name
        self.settings = settings


class CommandGroup:
    """A group of subcommands registered by decorator. Each handler's docstring is used as its help text."""

    def __init__(self) -> None:
        self._declared: list[tuple[str, Action, tuple[Argument, ...]]] = []

    def add(self, name: str, *arguments: Argument) -> Callable[[Action], Action]:
        def register(handler: Action) -> Action:
            self._declared.append((name, handler, arguments))
            return handler

        return register

    def add_to(self, subparsers: Any) -> None:
        for name, handler, arguments in self._declared:
            parser = subparsers.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            )
            parser.set_defaults(run=handler)
            for argument in arguments:
                parser.add_argument(argument.name, **argument.settings)


def make_format_option(default: str, *other_formats: str) -> Argument:
    return Argument(
        "--form",
        choices=[default, *other_formats],
        default=default,
        help="how the index is saved",
    )


def load_index(spark: SparkSession, path: str, index_format: str) -> DataFrame:
    """Read the index at ``path`` in the format selected by ``--form``."""
    return (
        read_index_table(spark, path)
        if index_format == "table"
        else read_saved_index(spark, path, RECORD_FORMATS[index_format])
    )


RAW_FILES_ARG = Argument("source", help="raw trip CSV file, folder or glob")
ROOT_ARG = Argument(
    "--root",
    help="folder under which files are named; by default the one that holds the source",
)
TRIPS_ARG = Argument("trips", help="Parquet table of typed trips")
REQUESTS_ARG = Argument("requests", help="Parquet table of requests")
INDEX = Argument("index", help="saved index")
TARGET_ARG = Argument("target", help="folder to write, replacing earlier output")
STORE_ARG = Argument(
    "store", help="folder in which the job keeps its tables between runs"
)
INDEX_FORMAT_ARG = make_format_option("tuple", "pair", "table")
STRICT_ARG = Argument(
    "--strict", action="store_true", help="fail at a bad line instead of dropping it"
)
REPLACE_ARG = Argument(
    "--replace",
    action="store_true",
    help="replace earlier output instead of refusing to",
)
HEADER_ARGS = (
    Argument(
        "--header",
        default=True,
        help="text of the header; by default each file's first line",
    ),
    Argument(
        "--no-header",
        dest="header",
        action="store_false",
        help="the files have no header",
    ),
)
REQUEST_ARGS = tuple(
    Argument(
        option, dest=name, type=int, required=True, help=f"{min_value} to {max_value}"
    )
    for option, (name, (min_value, max_value)) in zip(
        ("--weekday", "--hour", "--pickup", "--dropoff"),
        REQUEST_RANGES.items(),
        strict=True,
    )
)

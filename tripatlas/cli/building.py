"""CLI commands for ingesting trips and building indexes."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tripatlas.cli import arguments as args
from tripatlas.cli.arguments import Argument, CommandGroup
from tripatlas.operators.file_audits import audit_trip_files
from tripatlas.operators.index import build_index
from tripatlas.plans import builds, loads
from tripatlas.schema import TRIP_VALUES_SCHEMA
from tripatlas.sources.index_text import RECORD_FORMATS, read_saved_index
from tripatlas.sources.tables import read_table, write_index_table
from tripatlas.sources.trip_csv import read_trip_lines

commands = CommandGroup()

_BUILDS = {
    "csv": builds.build_index_from_csv,
    "sql": builds.build_index_sql,
    "pair": builds.build_index_pair,
}


@commands.add(
    "build",
    args.RAW_FILES_ARG,
    args.TARGET_ARG,
    Argument(
        "--builder",
        choices=_BUILDS,
        default="csv",
        help="which lines to accept and which form to save",
    ),
    args.STRICT_ARG,
    *args.HEADER_ARGS,
)
def build(spark: SparkSession, options: Namespace) -> None:
    """Build a text index from raw trip files."""
    _BUILDS[options.builder](
        spark,
        options.source,
        options.target,
        strict=options.strict,
        header=options.header,
    )


@commands.add("rebuild", args.RAW_FILES_ARG, args.TARGET_ARG, *args.HEADER_ARGS)
def rebuild(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build all three text indexes and look up the example requests in each."""
    return builds.rebuild_and_lookup(
        spark, options.source, options.target, header=options.header
    )


@commands.add("ingest", args.RAW_FILES_ARG, args.TARGET_ARG, args.STRICT_ARG)
def ingest(spark: SparkSession, options: Namespace) -> None:
    """Load raw trip files into a typed table."""
    loads.ingest_trips(spark, options.source, options.target, strict=options.strict)


@commands.add(
    "index",
    args.TRIPS_ARG,
    Argument("target", help="folder to write"),
    Argument(
        "--time-zone",
        help="zone of the meters, to measure elapsed instead of wall-clock minutes",
    ),
    args.REPLACE_ARG,
)
def index(spark: SparkSession, options: Namespace) -> None:
    """Build an index table from typed trips."""
    trips_df = read_table(spark, options.trips, TRIP_VALUES_SCHEMA)
    write_index_table(
        build_index(trips_df, options.time_zone),
        options.target,
        replace=options.replace,
    )


@commands.add("audit", args.RAW_FILES_ARG)
def audit(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report line counts by category for each raw trip file."""
    return audit_trip_files(
        read_trip_lines(spark, options.source, numbered=True)
    ).orderBy("file_name")


@commands.add("quarantine", args.RAW_FILES_ARG, args.TARGET_ARG)
def quarantine(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write rejected trip lines to a quarantine table and count them by reason."""
    lines_df = read_trip_lines(spark, options.source, numbered=True)
    return (
        loads.quarantine_trip_lines(lines_df, options.target).groupBy("reason").count()
    )


@commands.add(
    "sample",
    args.RAW_FILES_ARG,
    args.TARGET_ARG,
    Argument("--one-in", type=int, default=100, help="take one line in this many"),
    Argument("--seed", type=int, default=0),
)
def sample(spark: SparkSession, options: Namespace) -> None:
    """Save a sample of raw trip lines, stratified by weekday and hour."""
    lines_df = read_trip_lines(spark, options.source, numbered=True)
    loads.save_trip_sample(lines_df, options.target, options.one_in, options.seed)


@commands.add(
    "convert",
    args.INDEX,
    args.TARGET_ARG,
    args.make_format_option("pair", "tuple"),
    Argument(
        "--to",
        choices=[*RECORD_FORMATS, "table"],
        default="tuple",
        help="a table keeps each key's first record",
    ),
)
def convert(spark: SparkSession, options: Namespace) -> None:
    """Convert a text index to the other text format, or to a Parquet table for fast lookups."""
    source_format = RECORD_FORMATS[options.form]
    if options.to == "table":
        write_index_table(
            read_saved_index(spark, options.index, source_format),
            options.target,
            replace=True,
        )
    else:
        loads.convert_index(
            spark,
            options.index,
            options.target,
            source_format,
            RECORD_FORMATS[options.to],
        )

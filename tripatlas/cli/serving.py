"""CLI commands for index lookups and named queries."""

import sys
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tripatlas.cli import arguments as args
from tripatlas.cli.arguments import Argument, CommandGroup
from tripatlas.operators.lookup import lookup, lookup_batch
from tripatlas.plans import answers
from tripatlas.queries.catalog import all_queries
from tripatlas.schema import REQUESTS_SCHEMA
from tripatlas.sources.index_text import RECORD_FORMATS, read_index_text
from tripatlas.sources.tables import read_index_table, read_table, write_table

commands = CommandGroup()


@commands.add("lookup", args.INDEX, args.INDEX_FORMAT_ARG, *args.REQUEST_ARGS)
def look_up(spark: SparkSession, options: Namespace) -> DataFrame:
    """Look up a single request in a saved index."""
    if options.form == "table":
        return lookup(read_index_table(spark, options.index), options.request)
    _warn_if_no_records(spark, options)
    return answers.lookup_saved(
        spark, options.index, options.request, RECORD_FORMATS[options.form]
    )


@commands.add(
    "lookup-sql",
    args.INDEX,
    args.make_format_option("tuple", "pair"),
    *args.REQUEST_ARGS,
)
def look_up_in_sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Look up a single request through a SQL view of a text index."""
    _warn_if_no_records(spark, options)
    return answers.lookup_saved_sql(
        spark, options.index, options.request, RECORD_FORMATS[options.form]
    )


@commands.add(
    "matches",
    args.INDEX,
    args.TARGET_ARG,
    args.make_format_option("pair", "tuple"),
    *args.REQUEST_ARGS,
)
def matches(spark: SparkSession, options: Namespace) -> DataFrame:
    """Look up a single request in a text index and save the matches as CSV."""
    _warn_if_no_records(spark, options)
    return answers.lookup_to_matches(
        spark,
        options.index,
        options.target,
        options.request,
        RECORD_FORMATS[options.form],
    )


@commands.add(
    "answer", args.INDEX, args.REQUESTS_ARG, args.TARGET_ARG, args.INDEX_FORMAT_ARG
)
def answer(spark: SparkSession, options: Namespace) -> DataFrame:
    """Look up a table of requests in a saved index and write the results to Parquet."""
    index_df = args.load_index(spark, options.index, options.form)
    matches_df = lookup_batch(
        index_df, read_table(spark, options.requests, REQUESTS_SCHEMA)
    )
    return write_table(matches_df, options.target, replace=True)


@commands.add(
    "query",
    Argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="one of those that 'list' prints",
    ),
    Argument("data_dir", help="folder that holds the input tables"),
    Argument("--output", help="folder in which to save the result as Parquet"),
    args.REPLACE_ARG,
)
def query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a named query on a directory of tables."""
    result_df = all_queries()[options.name].run(spark, options.data_dir)
    return (
        write_table(result_df, options.output, replace=options.replace)
        if options.output
        else result_df
    )


def _warn_if_no_records(spark: SparkSession, options: Namespace) -> None:
    """Warn if no index records parse, since a wrong ``--form`` would otherwise look like a lookup miss."""
    if read_index_text(spark, options.index, RECORD_FORMATS[options.form]).isEmpty():
        print(
            f"warning: {options.index} has no {options.form}-form records; check --form",
            file=sys.stderr,
        )

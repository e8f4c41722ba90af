"""Jobs that build text indexes from raw trip CSV files.

``source`` is a file, directory or glob; see ``read_trip_lines`` for ``header``. A rerun overwrites the
previous output, and a failed run leaves it intact. A build scans the input once. A ``strict`` build must
distinguish headers from malformed lines while parsing, so it detects the headers first unless one is supplied.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripatlas.operators.builders import BUILDERS, build_all
from tripatlas.operators.index import build_index, build_index_in_sql
from tripatlas.operators.lookup import lookup
from tripatlas.operators.requests import EXAMPLE_REQUESTS, Request
from tripatlas.sources.index_text import (
    PAIR,
    TUPLE,
    read_index_text,
    write_index_text,
    write_matches,
)
from tripatlas.sources.trip_csv import (
    EXACT_FIELDS,
    EXTRA_FIELDS,
    OPTIONAL_AMOUNT,
    LineRules,
    filter_field_count,
    project_trips,
    read_trip_lines,
    read_trips,
    aggregate_trip_files,
)


def build_index_from_csv(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    strict: bool = False,
    header: bool | str = True,
) -> None:
    """Write a tuple-format index from lines with at least 17 fields. ``strict`` fails on any malformed line."""
    if strict:
        index = build_index(
            read_trips(spark, source, EXTRA_FIELDS, strict=True, header=header)
        )
    else:
        index = _build_index_from_valid_lines(
            spark, source, header, EXTRA_FIELDS, build_index
        )
    write_index_text(index, target, TUPLE, replace=True)


def build_index_sql(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    strict: bool = False,
    header: bool | str = True,
) -> None:
    """Write a tuple-format index using Spark SQL. Lines with an unparseable amount still contribute a duration.

    The ``trip_fields`` view and the ``trip_*`` functions stay registered for later queries in the session.
    """
    if strict:
        index = build_index_in_sql(
            read_trips(spark, source, OPTIONAL_AMOUNT, strict=True, header=header)
        )
    else:
        index = _build_index_from_valid_lines(
            spark, source, header, OPTIONAL_AMOUNT, build_index_in_sql
        )
    write_index_text(index, target, TUPLE, replace=True)


def build_index_pair(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    strict: bool = False,
    header: bool | str = True,
) -> None:
    """Write a pair-format index from lines with exactly 17 fields.

    Lines with any other field count are always skipped; ``strict`` fails only on unparseable values.
    """
    if strict:
        index = build_index(
            project_trips(
                filter_field_count(read_trip_lines(spark, source, header)), strict=True
            )
        )
    else:
        index = _build_index_from_valid_lines(
            spark, source, header, EXACT_FIELDS, build_index
        )
    write_index_text(index, target, PAIR, replace=True)


def rebuild_and_lookup(
    spark: SparkSession,
    source: str,
    target: str,
    requests: Sequence[Request] = EXAMPLE_REQUESTS,
    *,
    header: bool | str = True,
) -> DataFrame:
    """Write all three indexes, parsing the input once, and return each index's matches for the requests.

    The indexes go to the ``csv``, ``sql`` and ``pair`` subdirectories of ``target``, and the pair-format
    matches to ``matches``.
    """
    combined_indexes = aggregate_trip_files(spark, source, build_all, header)
    results = []
    for builder in BUILDERS:
        index_path = f"{target}/{builder.name}"
        write_index_text(
            builder.index_from(combined_indexes), index_path, builder.form, replace=True
        )
        matches = lookup(read_index_text(spark, index_path, builder.form), *requests)
        if builder.form == PAIR:
            write_matches(matches, f"{target}/matches", replace=True)
        results.append(matches.select(lit(builder.name).alias("builder"), "*"))
    return reduce(DataFrame.union, results)


def _build_index_from_valid_lines(
    spark: SparkSession,
    source: str,
    header: bool | str,
    rules: LineRules,
    build_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    return aggregate_trip_files(
        spark,
        source,
        lambda parsed: build_fn(parsed.filter(rules.fault().isNull())),
        header,
    )

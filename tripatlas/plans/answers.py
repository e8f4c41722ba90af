"""Single-request lookups against an index saved as text."""

from pyspark.sql import DataFrame, SparkSession

from tripatlas.operators.lookup import lookup, lookup_in_sql
from tripatlas.operators.requests import Request
from tripatlas.sources.index_text import (
    PAIR,
    TUPLE,
    RecordFormat,
    read_index_text,
    read_matches,
    write_matches,
)


def lookup_saved(
    spark: SparkSession,
    index_path: str,
    request: Request,
    record_format: RecordFormat = TUPLE,
) -> DataFrame:
    """Return the saved index records that match the request."""
    return lookup(read_index_text(spark, index_path, record_format), request)


def lookup_saved_sql(
    spark: SparkSession,
    index_path: str,
    request: Request,
    record_format: RecordFormat = TUPLE,
) -> DataFrame:
    """Look up the request with Spark SQL, leaving the saved index registered as the ``trip_index`` view."""
    return lookup_in_sql(read_index_text(spark, index_path, record_format), request)


def lookup_to_matches(
    spark: SparkSession,
    index_path: str,
    target: str,
    request: Request,
    record_format: RecordFormat = PAIR,
) -> DataFrame:
    """Write the matching records as match lines, overwriting ``target``, and return those lines."""
    write_matches(
        lookup_saved(spark, index_path, request, record_format), target, replace=True
    )
    return read_matches(spark, target)

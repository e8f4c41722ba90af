"""Helpers for the document schema that all operators expect: ``doc_id``, ``text`` and any extra columns.

Both columns are nullable and ids need not be unique. Null text is treated as empty. Extra columns are never read,
so their names cannot collide with an operator's internal columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    first,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)


def clean_text_column(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the cleaned, non-null ``text``."""
    return docs.select(doc_id(), clean_text_column().alias("text"))


def row_key() -> Column:
    """Build a non-null join key that distinguishes rows with the same id but different text."""
    return concat_ws(
        ":", col("doc_id").cast("bigint"), F.hex(xxhash64(clean_text_column()))
    ).alias("row_key")


def filter_by_row_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``row_key`` in ``keys``."""
    deduplicated = docs.groupBy(row_key()).agg(first(struct("*")).alias("row"))
    return deduplicated.join(keys.select("row_key"), "row_key", "left_semi").select(
        "row.*"
    )

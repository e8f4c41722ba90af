"""Parse strings into typed values. Malformed input returns null, with or without ANSI mode.

Spark's casts alone are too permissive: they accept ``2018-1-1T0:20``, ``1d`` and non-ASCII digits. Each
parser therefore validates the format with a regex before casting.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, split, translate, when

from tripatlas.functions.columns import ColumnOrName, as_column
from tripatlas.schema import AMOUNT_TYPE

_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
_INTEGER_PATTERN = r" *[+-]?\d+ *"
# Limit the exponent length: casting a value such as 1e-999999999 to a decimal throws, even with try_cast.
_NUMBER_PATTERN = r" *[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d{1,4})? *"

# Characters surrounding the values in a serialized index line.
_PUNCTUATION = "()' \t"


def split_fields(line: ColumnOrName) -> Column:
    """Split a line on commas, preserving trailing empty fields. Quotes are treated as ordinary characters."""
    return split(line, ",", -1)


def strip_punctuation(line: ColumnOrName) -> Column:
    """Remove parentheses, single quotes, spaces and tabs from an index line."""
    return translate(line, _PUNCTUATION, "")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a valid timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format."""
    return _cast_if_matches(text, _TIMESTAMP_PATTERN, "timestamp_ntz")


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an integer, allowing surrounding spaces and leading zeros."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "bigint")


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a monetary amount to six decimal places."""
    return _cast_if_matches(text, _NUMBER_PATTERN, AMOUNT_TYPE)


def parse_finite(text: ColumnOrName) -> Column:
    """Parse a finite double; ``nan``, ``inf``, ``None`` and ``1e999`` all return null."""
    return nullif(
        nullif(_cast_if_matches(text, _NUMBER_PATTERN, "double"), lit(math.inf)),
        lit(-math.inf),
    )


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))

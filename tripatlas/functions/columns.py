"""Small general-purpose column helpers."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    expm1,
    inline,
    lit,
    log1p,
    monotonically_increasing_id,
    rint,
    shiftrightunsigned,
    signum,
    struct,
    when,
    xxhash64,
)

from tripatlas.schema import MIN_ZONE_ID, MAX_ZONE_ID, ROUTE_COLUMNS

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(*names: str) -> Column:
    return all_of(col(name).isNotNull() for name in names)


def first_failed_check(checks: dict[str, Column]) -> Column:
    """Return the name of the first check that is false or null, or null if all pass."""
    return coalesce(
        *(when(~condition.eqNullSafe(True), name) for name, condition in checks.items())
    )


def route_in_range() -> Column:
    """Check whether the pickup and dropoff zone IDs are both in the valid range for requests."""
    return all_of(
        col(zone_column).between(MIN_ZONE_ID, MAX_ZONE_ID)
        for zone_column in ROUTE_COLUMNS
    )


def coalesce_zero(name: str) -> Column:
    """Replace null counts (e.g. from an outer join) with zero, preserving the column name."""
    return coalesce(name, lit(0)).alias(name)


def signed_log(value: ColumnOrName) -> Column:
    """Return ``sign(x) * log1p(abs(x))``, a monotonic log transform that supports zero and negative values."""
    number = as_column(value).cast("double")
    return signum(number) * log1p(F.abs(number))


def signed_exp(value: ColumnOrName) -> Column:
    """Apply the inverse of ``signed_log``."""
    return signum(value) * expm1(F.abs(value))


def round_to_multiple(value: Column, step: float) -> Column:
    """Round to the nearest multiple of ``step``."""
    return rint(value / step) * step


def integer_divide(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide integers, truncating toward zero. Exact for every bigint."""
    return call_function("div", as_column(dividend), lit(divisor))


def fill_template(template: str, *values: ColumnOrName) -> Column:
    """Replace each ``{}`` placeholder with the next value, parsing the template once rather than per row."""
    prefix, *literals = template.split("{}")
    parts = [lit(prefix)]
    for value, literal in zip(values, literals, strict=True):
        parts += [as_column(value).cast("string"), lit(literal)]
    return concat(*parts)


def deterministic_uniform(seed: int, *key_columns: str) -> Column:
    """Hash the seed and key columns to a uniform value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *key_columns), 11) / float(1 << 53)


def row_index_in_partition() -> Column:
    """Return the zero-based index of a row within its partition."""
    # The lower 33 bits of the ID hold the row index within the partition.
    return monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream operators reuse their values instead of re-evaluating them.

    Spark inlines a projected expression into every filter or lambda that references it, but does not inline
    the output of a generator.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))

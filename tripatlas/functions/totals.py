"""Trip totals: a count and two exact sums, from which all means are derived.

Unlike means, totals can be added and subtracted. Rollups, monthly merges, retractions and streams all
operate on totals and divide last. Amounts are summed as decimals, so results do not depend on row order.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit, try_divide

from tripatlas.functions.columns import ColumnOrName, as_column
from tripatlas.schema import MEAN_COLUMNS

TOTALS = ("trip_count", "duration_sum", "amount_sum")

# Means within this tolerance are treated as equal.
MEAN_TOLERANCE = 1e-9

_AMOUNT_SUM_TYPE = "decimal(38,6)"
TOTALS_SCHEMA = f"trip_count bigint, duration_sum bigint, amount_sum {_AMOUNT_SUM_TYPE}"


def trip_totals() -> list[Column]:
    """Return aggregate expressions that count trips and sum their ``duration`` and ``amount``."""
    return [
        F.count("*").alias("trip_count"),
        F.sum("duration").alias("duration_sum"),
        F.sum("amount").cast(_AMOUNT_SUM_TYPE).alias("amount_sum"),
    ]


def summed_totals() -> list[Column]:
    """Return aggregate expressions that sum pre-aggregated totals."""
    return [F.sum(name).alias(name) for name in TOTALS]


def mean(total: ColumnOrName, count: ColumnOrName = "trip_count") -> Column:
    """Divide ``total`` by ``count``, returning null when the count is zero."""
    return try_divide(as_column(total).cast("double"), as_column(count))


def mean_columns(names: Sequence[str] = MEAN_COLUMNS) -> list[Column]:
    """Derive mean duration and mean amount from the totals, aliased to ``names``."""
    duration_alias, amount_alias = names
    return [
        mean("duration_sum").alias(duration_alias),
        mean("amount_sum").alias(amount_alias),
    ]


def sum_of_list(values: ColumnOrName) -> Column:
    """Return the exact sum of an array of durations or amounts."""
    # Stay one digit below the maximum decimal precision so that addition never reduces the scale.
    sum_type = "decimal(37,6)"
    return aggregate(
        values, lit(0).cast(sum_type), lambda acc, value: (acc + value).cast(sum_type)
    )

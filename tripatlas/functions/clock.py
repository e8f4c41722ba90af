"""Date and time arithmetic on timezone-naive timestamps.

``timestamp_diff``, ``date_trunc`` and ``date_format`` convert a ``timestamp_ntz`` using the session time
zone, which shifts timestamps that fall in a DST gap. These helpers avoid that conversion, so their results
are independent of the session time zone.
"""

import re
from collections.abc import Iterable
from datetime import date
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_position,
    convert_timezone,
    date_sub,
    element_at,
    get,
    lit,
    lpad,
    make_dt_interval,
    minute,
    substring_index,
    when,
)

from tripatlas.functions.columns import ColumnOrName, any_of, as_column, integer_divide
from tripatlas.schema import WEEKDAYS

MONTH_PATTERN = re.compile(r"\+?\d{4,}-(0[1-9]|1[0-2])")


def cast_to_date(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def weekday_name(time: ColumnOrName) -> Column:
    """Return the full lowercase English weekday name of a timestamp."""
    return get(_weekday_names(), F.weekday(cast_to_date(time)))


def hour_of(time: ColumnOrName) -> Column:
    """Return the hour of day, 0 to 23."""
    return F.hour(_to_timestamp_ntz(time))


def format_hour(hour: ColumnOrName) -> Column:
    """Zero-pad an hour for text output, ``00`` to ``23``."""
    return lpad(as_column(hour).cast("string"), 2, "0")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return wall-clock seconds from ``start`` to ``end``, truncated toward zero."""
    return (_to_timestamp_ntz(end) - _to_timestamp_ntz(start)).cast("bigint")


def exact_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return wall-clock seconds from ``start`` to ``end`` with microsecond precision."""
    return (_to_timestamp_ntz(end) - _to_timestamp_ntz(start)).cast("decimal(20,6)")


def trip_minutes(
    pickup: ColumnOrName, dropoff: ColumnOrName, time_zone: str | None = None
) -> Column:
    """Return whole minutes from pickup to dropoff, truncated toward zero: 119 s is 1 and -90 s is -1.

    DST transitions are ignored unless ``time_zone`` specifies the taximeters' time zone. In that case the result
    is elapsed time, and nonexistent or ambiguous timestamps use the UTC offset from before the transition.
    """
    if time_zone is not None:
        pickup, dropoff = (
            convert_timezone(lit(time_zone), lit("UTC"), _to_timestamp_ntz(time))
            for time in (pickup, dropoff)
        )
    return integer_divide(seconds_between(pickup, dropoff), 60)


def weekday_from_number(number: ColumnOrName) -> Column:
    """Map an ISO weekday number to its name, from ``monday`` (1) to ``sunday`` (7), or null if out of range."""
    number = as_column(number)
    return when(number.between(1, 7), element_at(_weekday_names(), number.cast("int")))


def weekday_number(name: ColumnOrName) -> Column:
    """Map a weekday name to its ISO number, from 1 (``monday``) to 7 (``sunday``)."""
    return array_position(_weekday_names(), as_column(name)).cast("int")


def hour_of_week(
    weekday: ColumnOrName = "weekday", hour: ColumnOrName = "hour"
) -> Column:
    """Return the number of hours since Monday 00:00, 0 to 167."""
    return (weekday_number(weekday) - 1) * 24 + as_column(hour)


def split_hour_of_week(week_hour: ColumnOrName) -> list[Column]:
    """Split an hour of the week into ``weekday`` and ``hour`` columns. Inverse of ``hour_of_week``."""
    week_hour = as_column(week_hour)
    return [
        weekday_from_number(integer_divide(week_hour, 24) + 1).alias("weekday"),
        (week_hour % 24).cast("int").alias("hour"),
    ]


def hour_start(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return cast_to_date(time).cast("timestamp_ntz") + make_dt_interval(
        hours=hour_of(time)
    )


def truncate_to_minute(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the minute."""
    return hour_start(time) + make_dt_interval(mins=minute(_to_timestamp_ntz(time)))


def week_start(time: ColumnOrName) -> Column:
    """Return the date of the Monday that starts the timestamp's week."""
    return date_sub(cast_to_date(time), F.weekday(cast_to_date(time)))


def month_name(time: ColumnOrName) -> Column:
    """Format a timestamp's calendar month as ``yyyy-MM``."""
    return substring_index(cast_to_date(time).cast("string"), "-", 2)


def month_bounds(month: str) -> tuple[Column, Column]:
    """Return the inclusive start and exclusive end of a ``yyyy-MM`` month, for Parquet predicate pushdown."""
    first_day = lit(f"{month}-01").cast("date")
    return _to_timestamp_ntz(first_day), _to_timestamp_ntz(add_months(first_day, 1))


def in_months(time: ColumnOrName, months: Iterable[str]) -> Column:
    """Check whether a timestamp is in ``months``, using one range predicate per run of consecutive months."""
    indexed_months = sorted(
        (int(month[:-3]) * 12 + int(month[-2:]), month) for month in set(months)
    )
    runs = (
        [month for _, (_, month) in run]
        for _, run in groupby(enumerate(indexed_months), lambda x: x[1][0] - x[0])
    )
    time = as_column(time)
    return any_of(
        (time >= month_bounds(run[0])[0]) & (time < month_bounds(run[-1])[1])
        for run in runs
    )


def _to_timestamp_ntz(time: ColumnOrName) -> Column:
    return as_column(time).cast("timestamp_ntz")


def _weekday_names() -> Column:
    return lit(list(WEEKDAYS))

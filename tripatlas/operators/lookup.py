"""Exact answers from an index: one request, a table of requests, or one route's week."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from tripatlas.functions.clock import split_hour_of_week
from tripatlas.functions.columns import all_of, any_of
from tripatlas.operators.requests import (
    Request,
    is_valid,
    add_request_keys,
    require_in_range,
    distinct_valid_requests,
)
from tripatlas.scaling.joins import LookupTable
from tripatlas.schema import (
    HOURS_PER_WEEK,
    KEY_COLUMNS,
    MEAN_COLUMNS,
    MEASURE_COLUMNS,
    TIME_SLOT_COLUMNS,
    WEEKDAYS,
)

INDEX_VIEW = "trip_index"

_ANSWER_ALIASES = dict(zip(MEAN_COLUMNS, MEASURE_COLUMNS, strict=True))
_MATCH_ALIASES = {"pickup_id": "pu_id", "dropoff_id": "do_id", **_ANSWER_ALIASES}

_LOOKUP_SQL = f"""
    SELECT * FROM {INDEX_VIEW}
    WHERE weekday = :weekday AND hour = :hour AND pu_id = :pickup_id AND do_id = :dropoff_id
"""


def filter_route(index: DataFrame, pickup_id: int, dropoff_id: int) -> DataFrame:
    """Keep one directed pair of zones."""
    require_in_range(pickup_id=pickup_id, dropoff_id=dropoff_id)
    return index.filter(
        (col("pickup_id") == pickup_id) & (col("dropoff_id") == dropoff_id)
    )


def filter_weekday(index: DataFrame, weekday_number: int) -> DataFrame:
    """Keep one weekday, 1 being Monday."""
    require_in_range(weekday_number=weekday_number)
    return index.filter(col("weekday") == WEEKDAYS[weekday_number - 1])


def filter_hour(index: DataFrame, hour: int) -> DataFrame:
    """Keep one hour of the day."""
    require_in_range(pickup_hour=hour)
    return index.filter(col("hour") == hour)


def project_matches(index: DataFrame, *leading: str) -> DataFrame:
    """Index rows under the names that answers use: weekday, hour, pu_id, do_id, duration and amount."""
    return index.select(*leading, *KEY_COLUMNS, *MEAN_COLUMNS).withColumnsRenamed(
        _MATCH_ALIASES
    )


def lookup(index: DataFrame, *requests: Request) -> DataFrame:
    """The index rows that match any of a few requests; none for a miss.

    This is a filter, so nothing is shuffled, and an index table is read only where the keys can be.
    """
    return project_matches(index.filter(any_of(map(_request_predicate, requests))))


def lookup_minute(
    minute_index: DataFrame, request: Request, minute: int, step_minutes: int = 15
) -> DataFrame:
    """Answer a request that also names a minute, from a ``build_minute_index`` of the same step.

    ``basis`` is ``step`` if that part of the hour has trips, else ``hour``. A key without any gives no row.
    """
    if not 0 <= minute <= 59:
        raise ValueError(f"minute must be from 0 to 59, not {minute}")
    of_key = minute_index.filter(_request_predicate(request))
    in_step = col("start_minute") == minute - minute % step_minutes
    step_known = bool_or(in_step).over(Window.partitionBy(*KEY_COLUMNS))
    trips = col("trip_count")
    weighted = (
        (F.sum(col(mean) * trips) / F.sum(trips)).alias(name)
        for mean, name in _ANSWER_ALIASES.items()
    )
    return (
        of_key.withColumn("basis", when(step_known, "step").otherwise("hour"))
        .filter(in_step | (col("basis") == "hour"))
        .groupBy(*KEY_COLUMNS, "basis")
        .agg(F.sum(trips).alias("trip_count"), *weighted)
        .withColumnsRenamed(_MATCH_ALIASES)
    )


def register_index_view(index: DataFrame) -> None:
    """Expose an index to SQL as ``trip_index``, with the columns of ``project_matches``."""
    project_matches(index).createOrReplaceTempView(INDEX_VIEW)


def lookup_in_sql(index: DataFrame, request: Request) -> DataFrame:
    """``lookup`` through the ``trip_index`` view. The request is bound as parameters, never pasted in."""
    register_index_view(index)
    return index.sparkSession.sql(_LOOKUP_SQL, args=request.key)


def lookup_batch(index: DataFrame, requests: DataFrame) -> DataFrame:
    """One answer for each valid request whose key the index holds. The index must have each key once."""
    hits = LookupTable.of(index, KEY_COLUMNS).join_to(distinct_valid_requests(requests))
    return project_matches(hits, "request_id")


def build_answer_lookup(index: DataFrame) -> LookupTable:
    """An index made ready for any number of calls to ``answer_requests``."""
    answers = index.select(
        *KEY_COLUMNS, *MEAN_COLUMNS, lit(True).alias("saved")
    ).withColumnsRenamed(_ANSWER_ALIASES)
    return LookupTable.of(answers, KEY_COLUMNS)


def answer_requests(answers: LookupTable, requests: DataFrame) -> DataFrame:
    """Add to every request its ``status`` (invalid, hit or miss) and a hit's ``duration`` and ``amount``."""
    status = when(~is_valid(), "invalid").when(col("saved"), "hit").otherwise("miss")
    joined = answers.join_to(add_request_keys(requests), "left")
    return joined.select(*requests.columns, status.alias("status"), *MEASURE_COLUMNS)


def build_route_timetable(
    index: DataFrame, pickup_id: int, dropoff_id: int
) -> DataFrame:
    """One route's timetable: all 168 hours of the week, whether or not each is ``indexed``."""
    week = index.sparkSession.range(HOURS_PER_WEEK, numPartitions=1).select(
        *split_hour_of_week("id")
    )
    known = filter_route(index, pickup_id, dropoff_id).withColumnsRenamed(
        _ANSWER_ALIASES
    )
    indexed = col("pickup_id").isNotNull().alias("indexed")
    return week.join(known, list(TIME_SLOT_COLUMNS), "left").select(
        *TIME_SLOT_COLUMNS, indexed, *MEASURE_COLUMNS
    )


def _request_predicate(request: Request) -> Column:
    return all_of(col(name) == value for name, value in request.key.items())

"""Trip concurrency, computed with a sweep line over pick-up and drop-off events.

No single task scans the whole timeline. Each interval is summarized by its net change and its peak relative to its
starting concurrency. Timestamps roll up into minutes and then hours, whose running totals are partitioned by year.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    greatest,
    lit,
    stack,
    when,
    year,
)

from tripatlas.functions.clock import (
    cast_to_date,
    exact_seconds_between,
    hour_start,
    truncate_to_minute,
)
from tripatlas.operators.index import filter_complete_trips
from tripatlas.storage.workspace import materialize

_SECONDS_PER_HOUR = 3_600


def trips_under_way(trips: DataFrame) -> DataFrame:
    """Compute the peak and time-weighted mean number of concurrent trips for each calendar hour with ``pickups``.

    A trip is active from pick-up (inclusive) to drop-off (exclusive). Trips without a positive duration are excluded.
    """
    events = stack(
        lit(2), "pickup_datetime", lit(1), "dropoff_datetime", lit(-1)
    ).alias("start", "step")
    deltas = (
        filter_complete_trips(trips)
        .filter(col("dropoff_datetime") > col("pickup_datetime"))
        .select(events)
        .groupBy("start")
        .agg(F.sum("step").alias("change"), count_if(col("step") > 0).alias("pickups"))
    )
    seconds_into_hour = exact_seconds_between(hour_start("start"), "start")
    deltas = deltas.withColumns(
        {
            "peak": col("change"),
            "added_seconds": col("change") * (_SECONDS_PER_HOUR - seconds_into_hour),
            "first_change": seconds_into_hour,
        }
    )
    hourly = materialize(
        _roll_up_intervals(
            _roll_up_intervals(deltas, truncate_to_minute("start")), hour_start("start")
        )
    )

    hourly = hourly.withColumn("year", year(cast_to_date("start")))
    # One row per calendar year, small enough for an unpartitioned window and a broadcast.
    yearly = hourly.groupBy("year").agg(F.sum("change").alias("change"))
    yearly = broadcast(
        yearly.select(
            "year", _sum_preceding_changes(Window.orderBy("year")).alias("at_new_year")
        )
    )
    initial_concurrency = col("at_new_year") + _sum_preceding_changes(
        Window.partitionBy("year").orderBy("start")
    )
    # Carried-over concurrency is a candidate for the peak only if no event falls exactly on the hour.
    relative_peak = greatest("peak", when(col("first_change") > 0, 0))
    return (
        hourly.join(yearly, "year")
        .select(
            col("start").alias("hour_start"),
            "pickups",
            (initial_concurrency + relative_peak).alias("peak_trips"),
            (
                (initial_concurrency * _SECONDS_PER_HOUR + col("added_seconds")).cast(
                    "double"
                )
                / _SECONDS_PER_HOUR
            ).alias("average_trips"),
        )
        .filter(col("pickups") > 0)
    )


def _roll_up_intervals(intervals: DataFrame, parent_start: Column) -> DataFrame:
    intervals = intervals.withColumn("longer_start", parent_start)
    relative_peak = col("peak") + _sum_preceding_changes(
        Window.partitionBy("longer_start").orderBy("start")
    )
    sums = (F.sum(name).alias(name) for name in ("change", "pickups", "added_seconds"))
    return (
        intervals.withColumn("peak", relative_peak)
        .groupBy(col("longer_start").alias("start"))
        .agg(
            *sums,
            F.max("peak").alias("peak"),
            F.min("first_change").alias("first_change"),
        )
    )


def _sum_preceding_changes(window: WindowSpec) -> Column:
    return F.sum("change").over(window) - col("change")

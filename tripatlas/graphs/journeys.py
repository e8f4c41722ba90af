"""Shortest-path queries for multi-leg journeys.

Legs are restricted to zones 1 to 265, which bounds table sizes after the first aggregation regardless of trip count.
"""

from datetime import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    explode,
    least,
    lit,
    sequence,
    when,
)

from tripatlas.functions.clock import hour_of_week
from tripatlas.functions.columns import route_in_range, integer_divide
from tripatlas.functions.totals import mean
from tripatlas.graphs.hourly import apply_per_hour, repartition_for_parallelism
from tripatlas.graphs.matrices import cheapest_chains
from tripatlas.operators.index import aggregate_totals
from tripatlas.operators.requests import requested_keys, require_in_range
from tripatlas.schema import HOURS_PER_WEEK, KEY_COLUMNS, KEY_SCHEMA, ROUTE_COLUMNS
from tripatlas.storage.workspace import materialize, materialize_with_metrics


def cheapest_connections(trips: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the total ``amount`` of the cheapest path for each requested key, within its weekday and hour.

    A leg costs its mean amount, which must be positive, and ``direct_amount`` is the cost without transfers. Each
    hourly graph is solved in one task, from at most 265 x 264 rows.
    """
    legs = (
        _leg_totals(trips)
        .filter(col("amount_sum") > 0)
        .select(*KEY_COLUMNS, mean("amount_sum").alias("direct_amount"))
    )
    requested_routes = _filter_interzone_routes(requested_keys(requests)).withColumn(
        "asked", lit(True)
    )
    routes = legs.join(requested_routes, list(KEY_COLUMNS), "full").fillna(
        {"asked": False}
    )
    return apply_per_hour(
        routes, cheapest_chains, f"{KEY_SCHEMA}, amount double, direct_amount double"
    )


def earliest_arrival(
    trips: DataFrame, weekday_number: int = 1, start: time = time(8)
) -> DataFrame:
    """Return the minimum ``travel_minutes``, including waiting time, from each zone to each reachable zone.

    A leg recurs weekly, can depart at any minute of its weekday and hour, and takes its mean duration (which must
    be positive), rounded up. Each iteration relaxes the outgoing legs of arrivals improved in the previous one.
    """
    require_in_range(weekday_number=weekday_number)
    departure_minute = ((weekday_number - 1) * 24 + start.hour) * 60 + start.minute
    timetable = materialize(_build_timetable(trips))
    # Legs available from each zone in each hour of the week, exploded on read rather than materialized.
    outgoing_legs = timetable.withColumn(
        "at", explode(sequence("week_hour", col("next_hour") - 1))
    ).select(
        col("pickup_id").alias("target_id"),
        (col("at") % HOURS_PER_WEEK).alias("week_hour"),
        "dropoff_id",
        when(col("at") == col("week_hour"), col("ride")).alias("ride_now"),
        (col("later_arrival") - col("at") * 60).alias("ride_later"),
    )
    minute = col("minute")
    arrivals = materialize(
        timetable.select(
            col("pickup_id").alias("origin_id"), col("pickup_id").alias("target_id")
        )
        .distinct()
        .withColumns(
            {"minute": lit(departure_minute).cast("bigint"), "improved": lit(True)}
        )
    )
    while True:
        # Safe to broadcast: at most 265 x 265 rows.
        frontier = broadcast(
            arrivals.filter("improved").withColumn(
                "week_hour", integer_divide(minute, 60) % HOURS_PER_WEEK
            )
        )
        arrival_minute = least(
            minute + col("ride_now"), minute - minute % 60 + col("ride_later")
        )
        candidate_arrivals = outgoing_legs.join(
            frontier, ["target_id", "week_hour"]
        ).select(
            "origin_id",
            col("dropoff_id").alias("target_id"),
            arrival_minute.alias("minute"),
        )
        arrivals, metrics = materialize_with_metrics(
            arrivals.select("origin_id", "target_id", minute, minute.alias("before"))
            .unionByName(candidate_arrivals, allowMissingColumns=True)
            .groupBy("origin_id", "target_id")
            .agg(
                F.min(minute).alias("minute"),
                (~F.min(minute).eqNullSafe(F.min("before"))).alias("improved"),
            ),
            improvements=count_if("improved"),
        )
        if not metrics["improvements"]:
            reachable_pairs = arrivals.filter(col("origin_id") != col("target_id"))
            return reachable_pairs.select(
                "origin_id",
                "target_id",
                (minute - departure_minute).alias("travel_minutes"),
            )


def _build_timetable(trips: DataFrame) -> DataFrame:
    """Return each leg's duration in minutes (``ride``), its route's next departure hour (``next_hour``) and the
    earliest arrival minute of any later leg on the route (``later_arrival``). The last two extend into the next week.
    """
    legs = (
        _leg_totals(trips)
        .filter(col("duration_sum") > 0)
        .select(
            *ROUTE_COLUMNS,
            hour_of_week().alias("week_hour"),
            ceil(mean("duration_sum")).alias("ride"),
        )
    )
    route_window = Window.partitionBy(*ROUTE_COLUMNS)
    later_legs_window = route_window.orderBy(desc("week_hour")).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def min_over_later_legs(value: Column, week_length: int) -> Column:
        return least(
            F.min(value).over(later_legs_window),
            F.min(value).over(route_window) + week_length,
        )

    # Partition by destination so that each iteration's partial aggregation picks the best arrival before the shuffle.
    return repartition_for_parallelism(legs, "dropoff_id").withColumns(
        {
            "next_hour": min_over_later_legs(col("week_hour"), HOURS_PER_WEEK),
            "later_arrival": min_over_later_legs(
                col("week_hour") * 60 + col("ride"), HOURS_PER_WEEK * 60
            ),
        }
    )


def _leg_totals(trips: DataFrame) -> DataFrame:
    return aggregate_totals(_filter_interzone_routes(trips))


def _filter_interzone_routes(df: DataFrame) -> DataFrame:
    return df.filter(route_in_range() & (col("pickup_id") != col("dropoff_id")))

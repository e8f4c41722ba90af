"""Estimates for requests that an exact lookup cannot serve.

Each operator computes one result per distinct lookup key and then joins it back to the requests, so a
hot key costs no more to compute than a rare one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    min_by,
    pmod,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tripatlas.functions.clock import hour_of_week, truncate_to_minute
from tripatlas.functions.columns import coalesce_zero, route_in_range
from tripatlas.functions.totals import (
    MEAN_TOLERANCE,
    TOTALS,
    mean_columns,
    summed_totals,
)
from tripatlas.operators.index import (
    build_index,
    get_indexable_trips,
    aggregate_minute_totals,
    aggregate_totals,
)
from tripatlas.operators.requests import (
    requested_keys,
    distinct_valid_requests,
    filter_valid_requests,
)
from tripatlas.operators.sketches import (
    encode_key,
    flag_keys_in_bitmap,
    build_key_bitmap,
)
from tripatlas.scaling.joins import LookupTable
from tripatlas.scaling.ordered import compute_running_totals
from tripatlas.schema import (
    HOURS_PER_WEEK,
    KEY_COLUMNS,
    MEAN_COLUMNS,
    MEASURE_COLUMNS,
    ROUTE_COLUMNS,
    TIME_SLOT_COLUMNS,
)
from tripatlas.storage.workspace import materialize, materialize_with_metrics

# Grouping columns for each fallback grain, in priority order.
_FALLBACK_GRAINS = {
    "key": KEY_COLUMNS,
    "route_hour": ("hour", *ROUTE_COLUMNS),
    "route": ROUTE_COLUMNS,
}


def lookup_with_fallback(trips: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up each valid request by key, falling back to route and hour, then to route alone.

    ``basis`` is the grain used, or ``none``. A route has at most 168 keys, which bounds the window partitions.
    """
    request_keys = requested_keys(requests).withColumn("asked", lit(True))
    key_totals = (
        aggregate_totals(trips)
        .join(request_keys, list(KEY_COLUMNS), "full")
        .repartition(*ROUTE_COLUMNS)
    )

    def sum_at_grain(grain: str) -> Column:
        totals = {
            name: F.sum(name).over(Window.partitionBy(*_FALLBACK_GRAINS[grain]))
            for name in TOTALS
        }
        answer = struct(
            lit(grain).alias("basis"),
            *(total.alias(name) for name, total in totals.items()),
        )
        return when(totals["trip_count"] > 0, answer)

    answers = (
        key_totals.withColumn("answer", coalesce(*map(sum_at_grain, _FALLBACK_GRAINS)))
        .filter("asked")
        .select(*KEY_COLUMNS, "answer.*")
        .select(
            *KEY_COLUMNS,
            coalesce("basis", lit("none")).alias("basis"),
            coalesce_zero("trip_count"),
            *mean_columns(MEASURE_COLUMNS),
        )
    )
    return _join_answers_to_requests(answers, requests)


def lookup_nearest_hour(index: DataFrame, requests: DataFrame) -> DataFrame:
    """Match each valid request to the nearest indexed hour of the week for its route.

    The week wraps around. ``offset_hours`` is negative for an earlier hour, and ties resolve to the earlier hour.
    """
    hour_entry = struct(hour_of_week().alias("week_hour"), *MEAN_COLUMNS)
    # At most 168 entries per route, since index keys are unique.
    timetables = index.groupBy(*ROUTE_COLUMNS).agg(
        collect_list(hour_entry).alias("timetable")
    )
    half_week = HOURS_PER_WEEK // 2

    def build_candidate(entry: Column) -> Column:
        offset = (
            pmod(entry["week_hour"] - col("asked_hour") + half_week, HOURS_PER_WEEK)
            - half_week
        )
        measures = (
            entry[mean].alias(measure)
            for mean, measure in zip(MEAN_COLUMNS, MEASURE_COLUMNS, strict=True)
        )
        return struct(
            F.abs(offset).alias("distance"), offset.alias("offset_hours"), *measures
        )

    answers = (
        requested_keys(requests)
        .withColumn("asked_hour", hour_of_week())
        .join(timetables, list(ROUTE_COLUMNS))
        .select(
            *KEY_COLUMNS,
            array_min(transform("timetable", build_candidate)).alias("nearest"),
        )
        .select(*KEY_COLUMNS, "nearest.*")
        .drop("distance")
    )
    return _join_answers_to_requests(answers, requests)


def lookup_via_transfer(trips: DataFrame, requests: DataFrame) -> DataFrame:
    """For each requested key with no trips, find the fastest two-leg journey via a third zone in the same hour.

    Legs are limited to zones 1 to 265, so a key has at most 263 candidates regardless of trip volume.
    """
    index = materialize(build_index(trips.filter(route_in_range())))
    legs = index.filter(
        (col("average_duration") > 0) & (col("pickup_id") != col("dropoff_id"))
    )
    first_legs = legs.toDF(
        *TIME_SLOT_COLUMNS, "pickup_id", "via_id", "first_duration", "first_amount"
    )
    second_legs = legs.toDF(
        *TIME_SLOT_COLUMNS, "via_id", "dropoff_id", "second_duration", "second_amount"
    )
    journeys = (
        requested_keys(requests)
        .join(index, list(KEY_COLUMNS), "left_anti")
        .join(first_legs, [*TIME_SLOT_COLUMNS, "pickup_id"])
        .join(second_legs, [*TIME_SLOT_COLUMNS, "via_id", "dropoff_id"])
        .withColumns(
            {
                name: col(f"first_{name}") + col(f"second_{name}")
                for name in MEASURE_COLUMNS
            }
        )
    )
    return (
        journeys.withColumn(
            "fastest", F.min("duration").over(Window.partitionBy(*KEY_COLUMNS))
        )
        .filter(col("duration") <= col("fastest") + MEAN_TOLERANCE)
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.min("via_id").alias("via_id"),
            *(min_by(name, "via_id").alias(name) for name in MEASURE_COLUMNS),
        )
    )


def lookup_quarter_hour_batch(trips: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up each valid request with a ``pickup_minute`` by quarter hour, falling back to the whole hour.

    ``basis`` is ``quarter_hour``, ``hour`` or ``none``. All four results for a key are derived from its own totals, so
    trips are scanned once and requests are joined once.
    """
    quarter_starts = range(0, 60, 15)
    totals = struct(*TOTALS)
    key_totals = (
        aggregate_minute_totals(trips.filter(route_in_range()), quarter_starts.step)
        .groupBy(*KEY_COLUMNS)
        .agg(
            *summed_totals(),
            map_from_entries(collect_list(struct("start_minute", totals))).alias(
                "quarters"
            ),
        )
    )
    quarter_totals = try_element_at("quarters", col("start_minute"))
    answers = key_totals.withColumn(
        "start_minute", explode(lit(list(quarter_starts)))
    ).select(
        *KEY_COLUMNS,
        "start_minute",
        when(quarter_totals.isNull(), "hour").otherwise("quarter_hour").alias("basis"),
        *(coalesce(quarter_totals[name], name).alias(name) for name in TOTALS),
    )
    minute = col("pickup_minute")
    bucketed_requests = requests.filter(minute.between(0, 59)).withColumn(
        "start_minute", minute - minute % quarter_starts.step
    )
    joined = LookupTable.of(answers, [*KEY_COLUMNS, "start_minute"]).join_to(
        distinct_valid_requests(bucketed_requests, "start_minute"), "left"
    )
    return joined.fillna({"basis": "none"}).select(
        "request_id",
        "start_minute",
        "basis",
        coalesce_zero("trip_count"),
        *mean_columns(MEASURE_COLUMNS),
    )


def lookup_as_of(trips: DataFrame, requests: DataFrame) -> DataFrame:
    """Run a point-in-time lookup for each valid request, using its key's trips received by ``requested_at``.

    Trips and requests are shuffled once by encoded key into per-key timelines, and running totals are computed
    in one-minute blocks. Requests are never joined directly to trips, and a bitmap filters out trips with
    unrequested keys before the shuffle.
    """
    requested_bitmap = build_key_bitmap(filter_valid_requests(requests))
    flagged_trips = flag_keys_in_bitmap(
        requested_bitmap, get_indexable_trips(trips).filter(route_in_range()), "asked"
    )
    trip_events = flagged_trips.filter("asked").select(
        encode_key(), "received_at", lit(False), lit(1), *MEASURE_COLUMNS
    )
    request_counts = materialize(
        filter_valid_requests(requests)
        .groupBy(encode_key().alias("key"), "requested_at")
        .count()
    )
    request_events = request_counts.select(
        "key", "requested_at", lit(True), lit(0), lit(0), lit(0)
    )
    timeline, metrics = materialize_with_metrics(
        trip_events.union(request_events).toDF("key", "moment", "asked", *TOTALS),
        events=count("*"),
        moments=approx_count_distinct(xxhash64("key", "moment", "asked"), rsd=0.02),
    )
    # Bulk-loaded trips share timestamps. Pre-aggregating is worth a shuffle if it leaves far fewer rows to sort.
    if metrics["moments"] < 0.75 * metrics["events"]:
        timeline = materialize(_aggregate_timeline(timeline))
    # Trips sort before requests with the same timestamp.
    running_totals = compute_running_totals(
        timeline,
        ["key"],
        ["moment", "asked"],
        truncate_to_minute("moment"),
        TOTALS,
        _aggregate_timeline,
    )
    answers = running_totals.filter("asked").select(
        "key",
        col("moment").alias("requested_at"),
        "trip_count",
        *mean_columns(MEASURE_COLUMNS),
    )
    return _join_answers_to_requests(
        answers, requests, "requested_at", askers=request_counts
    )


def _aggregate_timeline(timeline: DataFrame) -> DataFrame:
    """Sum the ``TOTALS`` columns, grouping by all other columns."""
    return timeline.groupBy(*timeline.drop(*TOTALS).columns).agg(*summed_totals())


def _join_answers_to_requests(
    answers: DataFrame,
    requests: DataFrame,
    *extra_keys: str,
    askers: DataFrame | None = None,
) -> DataFrame:
    """Inner join the distinct valid requests to their answers.

    ``answers`` has either the key columns or the encoded ``key``. With ``extra_keys`` it grows with the requests and
    is never broadcast. ``askers`` optionally supplies the request ``count`` per join key to avoid recomputing it.
    """
    join_keys = [
        name for name in (*KEY_COLUMNS, "key", *extra_keys) if name in answers.columns
    ]
    keyed_requests = (
        distinct_valid_requests(requests, *extra_keys)
        .withColumn("key", encode_key())
        .select("request_id", *join_keys)
    )
    lookup_table = LookupTable.of(answers, join_keys)
    return (
        (lookup_table.unbounded() if extra_keys else lookup_table)
        .join_to(keyed_requests, sizes=askers)
        .drop(*join_keys)
    )

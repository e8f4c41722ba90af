"""Route and zone reports. Window functions run over per-key aggregates, never over individual trips."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    greatest,
    inline,
    least,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from tripatlas.functions.clock import hour_of, weekday_name
from tripatlas.functions.totals import MEAN_TOLERANCE, mean
from tripatlas.operators.index import (
    build_index,
    filter_complete_trips,
    totals_to_means,
    get_indexable_trips,
    aggregate_totals,
)
from tripatlas.operators.zones import attach_zone_attribute, build_zone_lookup
from tripatlas.schema import (
    KEY_COLUMNS,
    MEAN_COLUMNS,
    MEASURE_COLUMNS,
    ROUTE_COLUMNS,
    TIME_SLOT_COLUMNS,
)


def best_departure_hour(trips: DataFrame) -> DataFrame:
    """Return the fastest and cheapest hours per route and weekday, breaking ties by earliest hour."""
    group_keys = ["weekday", *ROUTE_COLUMNS]
    hourly_index = build_index(trips)
    aggregates = [F.count("*").cast("int").alias("hours_known")]
    for label, measure in (("fastest", "duration"), ("cheapest", "amount")):
        value = col(f"average_{measure}")
        is_best = (
            value <= F.min(value).over(Window.partitionBy(*group_keys)) + MEAN_TOLERANCE
        )
        hourly_index = hourly_index.withColumn(label, when(is_best, col("hour")))
        aggregates += [
            F.min(label).alias(f"{label}_hour"),
            min_by(value, label).alias(f"{label}_{measure}"),
        ]
    return hourly_index.groupBy(*group_keys).agg(*aggregates)


def busiest_routes(trips: DataFrame, zones: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` routes by trip count per weekday and hour, with their zone names and means."""
    rank_window = Window.partitionBy(*TIME_SLOT_COLUMNS).orderBy(
        desc("trip_count"), *ROUTE_COLUMNS
    )
    top_routes = (
        totals_to_means(aggregate_totals(trips))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
    )
    with_zone_names = attach_zone_attribute(
        top_routes, build_zone_lookup(zones, col("zone_name")), "name"
    )
    return with_zone_names.select(
        *KEY_COLUMNS,
        "place",
        "pickup_name",
        "dropoff_name",
        "trip_count",
        *MEAN_COLUMNS,
    )


def route_congestion(trips: DataFrame) -> DataFrame:
    """Compute ``slowdown``, the ratio of each key's mean duration to its route's mean over the whole week."""
    route_window = Window.partitionBy(*ROUTE_COLUMNS)
    durations = aggregate_totals(trips).select(
        *KEY_COLUMNS,
        "trip_count",
        mean("duration_sum").alias("average_duration"),
        mean(
            F.sum("duration_sum").over(route_window),
            F.sum("trip_count").over(route_window),
        ).alias("route_duration"),
    )
    baseline = col("route_duration")
    return durations.withColumn(
        "slowdown", when(baseline > 0, col("average_duration") / baseline)
    )


def route_asymmetry(trips: DataFrame) -> DataFrame:
    """Compare both directions of each zone pair: ``up`` starts at the lower zone id and ``down`` is the reverse."""
    is_up = col("pickup_id") < col("dropoff_id")
    aggregates = []
    for direction, condition in (("up", is_up), ("down", ~is_up)):
        count = count_if(condition)
        aggregates.append(count.alias(f"{direction}_count"))
        aggregates += [
            mean(F.sum(when(condition, col(name))), count).alias(f"{direction}_{name}")
            for name in MEASURE_COLUMNS
        ]
    return (
        get_indexable_trips(trips)
        .filter(col("pickup_id") != col("dropoff_id"))
        .groupBy(
            *TIME_SLOT_COLUMNS,
            least(*ROUTE_COLUMNS).alias("low_id"),
            greatest(*ROUTE_COLUMNS).alias("high_id"),
        )
        .agg(*aggregates)
    )


def zone_flow_balance(trips: DataFrame) -> DataFrame:
    """Count departures (by pickup time), arrivals (by drop-off time) and net arrivals per zone, weekday and hour."""

    def build_zone_event(endpoint: str) -> Column:
        timestamp_column = f"{endpoint}_datetime"
        return struct(
            col(f"{endpoint}_id").alias("zone_id"),
            weekday_name(timestamp_column).alias("weekday"),
            hour_of(timestamp_column).alias("hour"),
            lit(endpoint == "dropoff").alias("arrives"),
        )

    return (
        filter_complete_trips(trips)
        .select(inline(array(build_zone_event("pickup"), build_zone_event("dropoff"))))
        .groupBy("zone_id", *TIME_SLOT_COLUMNS)
        .agg(
            count_if(~col("arrives")).alias("departures"),
            count_if("arrives").alias("arrivals"),
        )
        .withColumn("net_arrivals", col("arrivals") - col("departures"))
    )

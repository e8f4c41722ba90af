"""Index builders: mean duration and amount per pick-up weekday, pick-up hour and route.

Every build is a hash aggregation with constant state per key. Partial aggregation runs before the
shuffle, so even a skewed key with a third of all trips shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from tripatlas.functions.clock import hour_of, trip_minutes, weekday_name
from tripatlas.functions.columns import ColumnOrName, all_not_null, route_in_range
from tripatlas.functions.sql import register_sql_functions
from tripatlas.functions.totals import TOTALS, mean_columns, trip_totals
from tripatlas.schema import KEY_COLUMNS, MEAN_COLUMNS, TRIP_VALUE_COLUMNS

TRIP_VIEW = "trip_fields"

_INDEX_SQL = f"""
    SELECT trip_weekday(pickup_datetime) AS weekday,
           trip_hour(pickup_datetime) AS hour,
           pickup_id,
           dropoff_id,
           sum(trip_minutes(pickup_datetime, dropoff_datetime)) / count(*) AS average_duration,
           try_divide(CAST(sum(amount) AS DOUBLE), count(amount)) AS average_amount
    FROM {TRIP_VIEW}
    GROUP BY 1, 2, 3, 4
"""


def filter_complete_trips(trips: DataFrame) -> DataFrame:
    """Keep trips whose timestamps, zone IDs and amount are all non-null."""
    return trips.filter(all_not_null(*TRIP_VALUE_COLUMNS))


def add_trip_keys(trips: DataFrame, time_zone: str | None = None) -> DataFrame:
    """Add the pick-up ``weekday`` and ``hour`` and the ``duration`` in minutes to every trip."""
    return trips.withColumns(
        {
            "weekday": weekday_name("pickup_datetime"),
            "hour": hour_of("pickup_datetime"),
            "duration": trip_minutes("pickup_datetime", "dropoff_datetime", time_zone),
        }
    )


def get_indexable_trips(trips: DataFrame, time_zone: str | None = None) -> DataFrame:
    """Return all complete trips with key columns added. Duplicates and implausible values are kept."""
    return add_trip_keys(filter_complete_trips(trips), time_zone)


def aggregate_totals(
    trips: DataFrame, group_by: Sequence[ColumnOrName] = KEY_COLUMNS
) -> DataFrame:
    """Compute the trip count, duration sum and amount sum for each group of complete trips."""
    return get_indexable_trips(trips).groupBy(*group_by).agg(*trip_totals())


def totals_to_means(totals: DataFrame) -> DataFrame:
    """Replace the sum columns with means, keeping ``trip_count`` and all other columns."""
    return totals.select("*", *mean_columns()).drop("duration_sum", "amount_sum")


def average_by_key(keyed_trips: DataFrame) -> DataFrame:
    """Compute the mean ``duration`` and ``amount`` per key."""
    return (
        keyed_trips.groupBy(*KEY_COLUMNS)
        .agg(*trip_totals())
        .select(*KEY_COLUMNS, *mean_columns())
    )


def build_index(trips: DataFrame, time_zone: str | None = None) -> DataFrame:
    """Build the index from typed trips. With ``time_zone``, durations are elapsed rather than wall-clock minutes."""
    return average_by_key(get_indexable_trips(trips, time_zone))


def register_trip_view(trips: DataFrame) -> None:
    """Register the five trip value columns as the ``trip_fields`` temp view, along with the ``trip_*`` functions."""
    register_sql_functions(trips.sparkSession)
    trips.select(*TRIP_VALUE_COLUMNS).createOrReplaceTempView(TRIP_VIEW)


def build_index_in_sql(trips: DataFrame) -> DataFrame:
    """Build the index with one SQL query. Trips with a null amount still count toward the mean duration."""
    register_trip_view(
        trips.filter(
            all_not_null(*(name for name in TRIP_VALUE_COLUMNS if name != "amount"))
        )
    )
    return trips.sparkSession.sql(_INDEX_SQL)


def build_clean_index(
    trips: DataFrame, min_minutes: int = 1, max_minutes: int = 180
) -> DataFrame:
    """Build the index from deduplicated trips with a plausible duration, a positive amount and valid zones."""
    valid_trips = get_indexable_trips(trips).filter(
        col("duration").between(min_minutes, max_minutes)
        & (col("amount") > 0)
        & route_in_range()
    )
    return totals_to_means(
        aggregate_totals(valid_trips.select(*TRIP_VALUE_COLUMNS).distinct())
    )


def build_net_index(trips: DataFrame) -> DataFrame:
    """Build the index excluding refunds and the charges they cancel, matched on times, zones and absolute amount."""
    net_count = F.sum(when(col("amount") < 0, -1).otherwise(1)).alias("standing")
    fares = (
        filter_complete_trips(trips)
        .groupBy(*TRIP_VALUE_COLUMNS[:-1], F.abs("amount").alias("amount"))
        .agg(net_count)
    )
    totals = (
        add_trip_keys(fares.filter(col("standing") > 0))
        .groupBy(*KEY_COLUMNS)
        .agg(
            *(
                F.sum(col("standing") * value)
                for value in (1, col("duration"), col("amount"))
            )
        )
    )
    return totals_to_means(totals.toDF(*KEY_COLUMNS, *TOTALS))


def build_minute_index(trips: DataFrame, step_minutes: int = 15) -> DataFrame:
    """Build the index with each hour split into ``step_minutes`` buckets, identified by ``start_minute``."""
    return totals_to_means(aggregate_minute_totals(trips, step_minutes))


def aggregate_minute_totals(trips: DataFrame, step_minutes: int = 15) -> DataFrame:
    """Compute the totals per key and minute bucket used by ``build_minute_index``."""
    if not 1 <= step_minutes <= 60:
        raise ValueError(f"step_minutes must be 1 to 60, not {step_minutes}")
    minute = F.minute("pickup_datetime")
    return aggregate_totals(
        trips, [*KEY_COLUMNS, (minute - minute % step_minutes).alias("start_minute")]
    )


def nest_index(index: DataFrame) -> DataFrame:
    """Nest the index into ``key`` and ``value`` structs for key-value consumers."""
    return index.select(
        struct(*KEY_COLUMNS).alias("key"), struct(*MEAN_COLUMNS).alias("value")
    )


def preview_index(index: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the first ``num_rows`` rows in key order, using a per-task top-N rather than a full sort."""
    return index.orderBy(*KEY_COLUMNS).limit(num_rows)


def upsert_means(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the means from ``updates`` into ``existing`` by key. ``outcome`` is inserted, updated or kept."""
    old, new = col("old"), col("new")
    joined = existing.select(*KEY_COLUMNS, struct(*MEAN_COLUMNS).alias("old")).join(
        updates.select(*KEY_COLUMNS, struct(*MEAN_COLUMNS).alias("new")),
        list(KEY_COLUMNS),
        "full",
    )
    outcome = (
        when(new.isNull(), "kept").when(old.isNull(), "inserted").otherwise("updated")
    )
    merged_means = coalesce(new, old)
    return joined.select(
        *KEY_COLUMNS,
        *(merged_means[name].alias(name) for name in MEAN_COLUMNS),
        outcome.alias("outcome"),
    )

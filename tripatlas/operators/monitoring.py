"""Index quality metrics: request coverage and estimation error against actual trips."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from tripatlas.functions.clock import (
    cast_to_date,
    timestamp_ntz_literal,
    weekday_number,
)
from tripatlas.functions.columns import all_not_null
from tripatlas.functions.totals import mean
from tripatlas.operators.index import build_index, get_indexable_trips, aggregate_totals
from tripatlas.operators.lookup import answer_requests, build_answer_lookup
from tripatlas.operators.requests import distinct_valid_requests
from tripatlas.scaling.joins import LookupTable
from tripatlas.schema import KEY_COLUMNS, MEAN_COLUMNS, MEASURE_COLUMNS, ROUTE_COLUMNS


def split_by_pickup(trips: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split trips into those picked up before the cutoff and those picked up on or after it."""
    before_cutoff = col("pickup_datetime") < timestamp_ntz_literal(cutoff)
    return trips.filter(before_cutoff), trips.filter(~before_cutoff)


def request_coverage(index: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute daily counts of invalid requests, hits and misses, and the hit rate among valid requests."""
    status_by_column = {"invalid": "invalid", "hits": "hit", "misses": "miss"}
    return (
        answer_requests(build_answer_lookup(index), requests.distinct())
        .groupBy(cast_to_date("requested_at").alias("request_date"))
        .agg(
            count("*").alias("request_count"),
            *(
                count_if(col("status") == status).alias(name)
                for name, status in status_by_column.items()
            ),
        )
        .withColumn("hit_rate", try_divide("hits", col("hits") + col("misses")))
    )


def top_missed_keys(
    index: DataFrame, requests: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the most requested keys missing from the index, breaking ties by weekday, hour and zone IDs."""
    sort_key = struct(
        -col("request_count"), weekday_number("weekday"), "hour", *ROUTE_COLUMNS
    )
    top_keys = (
        distinct_valid_requests(requests)
        .groupBy(*KEY_COLUMNS)
        .agg(count("*").alias("request_count"))
        .join(index, list(KEY_COLUMNS), "left_anti")
        .select(
            sort_key.alias("rank"),
            struct(*KEY_COLUMNS, "request_count").alias("missed"),
        )
        .orderBy("rank")
        .limit(top_n)
    )
    sorted_keys = top_keys.agg(
        sort_array(collect_list(struct("rank", "missed"))).alias("leaders")
    )
    return sorted_keys.select(posexplode("leaders")).select(
        "col.missed.*", (col("pos") + 1).alias("place")
    )


def index_drift(index: DataFrame, trips: DataFrame) -> DataFrame:
    """Compare each route's actual mean duration and amount with the index's estimates for the same trips."""
    is_quoted = all_not_null(*MEAN_COLUMNS)
    quoted_count = F.sum(when(is_quoted, col("trip_count")).otherwise(0))
    aggregates = [
        F.sum("trip_count").alias("trip_count"),
        quoted_count.alias("quoted_count"),
    ]
    for measure in MEASURE_COLUMNS:
        sums = {
            "actual": col(f"{measure}_sum"),
            "quoted": col(f"average_{measure}") * col("trip_count"),
        }
        aggregates += [
            mean(F.sum(when(is_quoted, total)), quoted_count).alias(
                f"{prefix}_{measure}"
            )
            for prefix, total in sums.items()
        ]
    return (
        aggregate_totals(trips)
        .join(index, list(KEY_COLUMNS), "left")
        .groupBy(*ROUTE_COLUMNS)
        .agg(*aggregates)
    )


def index_backtest(trips: DataFrame, cutoff: date) -> DataFrame:
    """Build an index from trips before the cutoff and compute its daily mean absolute errors on the rest."""
    train_trips, test_trips = split_by_pickup(trips, cutoff)
    errors = (
        avg(F.abs(col(name) - col(f"average_{name}"))).alias(f"{name}_error")
        for name in MEASURE_COLUMNS
    )
    return (
        LookupTable.of(build_index(train_trips), KEY_COLUMNS)
        .join_to(get_indexable_trips(test_trips), "left")
        .groupBy(cast_to_date("pickup_datetime").alias("pickup_date"))
        .agg(
            count("*").alias("test_count"),
            count("average_duration").alias("answered_count"),
            *errors,
        )
    )


def build_duration_lookup(index: DataFrame) -> LookupTable:
    """Build a lookup table of an index's positive mean durations for reuse across ``find_slow_trips`` calls."""
    durations = index.select(
        *KEY_COLUMNS, col("average_duration").alias("expected_duration")
    )
    return LookupTable.of(durations.filter(col("expected_duration") > 0), KEY_COLUMNS)


def find_slow_trips(
    duration_lookup: LookupTable, trips: DataFrame, factor: float = 2.0
) -> DataFrame:
    """Return the trips that took more than ``factor`` times their key's expected duration."""
    return (
        duration_lookup.join_to(get_indexable_trips(trips))
        .filter(col("duration") > col("expected_duration") * factor)
        .select("trip_id", *KEY_COLUMNS, "duration", "expected_duration")
    )

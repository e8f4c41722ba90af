"""Data quality checks on the typed trip table, for issues that would exclude trips from an index or bias it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from tripatlas.functions.clock import cast_to_date, seconds_between
from tripatlas.functions.columns import any_of, all_not_null
from tripatlas.operators.index import filter_complete_trips
from tripatlas.operators.zones import attach_zone_attribute, build_zone_lookup
from tripatlas.scaling.joins import LookupTable
from tripatlas.scaling.ordered import (
    compute_exact_percentiles,
    id_block,
    compute_running_totals,
)
from tripatlas.schema import TRIP_VALUE_COLUMNS
from tripatlas.storage.workspace import materialize


def trip_quality_by_day(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count the trips that fail each quality check per ingestion date. A trip may fail several checks."""
    pickup = col("pickup_datetime")
    dropoff = col("dropoff_datetime")
    unknown_zone_conditions = [
        isnotnull(f"{endpoint}_id") & isnull(f"{endpoint}_listed")
        for endpoint in ("pickup", "dropoff")
    ]
    checks = {
        "incomplete": ~all_not_null(*TRIP_VALUE_COLUMNS),
        "backward": dropoff < pickup,
        "over_a_day": dropoff - pickup > expr("INTERVAL 24 HOURS"),
        "not_charged": col("amount") <= 0,
        "unknown_zone": any_of(unknown_zone_conditions),
        "clock_ahead": pickup > col("received_at"),
    }
    return (
        attach_zone_attribute(trips, build_zone_lookup(zones, lit(True)), "listed")
        .groupBy(cast_to_date("received_at").alias("received_date"))
        .agg(
            count("*").alias("trip_count"),
            *(count_if(failed).alias(name) for name, failed in checks.items()),
        )
    )


def duplicate_trips(trips: DataFrame) -> DataFrame:
    """Return one row per group of duplicate trips, matched on all five value columns."""
    return (
        filter_complete_trips(trips)
        .groupBy(*TRIP_VALUE_COLUMNS)
        .agg(
            F.min("trip_id").alias("first_trip_id"),
            count("*").alias("copies"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter(col("copies") > 1)
        .select("first_trip_id", *TRIP_VALUE_COLUMNS, "copies", "last_received_at")
    )


def refunded_trips(trips: DataFrame) -> DataFrame:
    """Match each refund to a charge with the same times and zones and the opposite amount, or null if there is none.

    Among duplicates, the nth refund by trip id matches the nth charge. The row number is part of the join key,
    which prevents fan-out when a trip was ingested many times. A semi join first drops the trips that have no
    matching refund.
    """
    normalized = filter_complete_trips(trips).withColumns(
        {"is_refund": col("amount") < 0, "amount": F.abs("amount")}
    )
    refund_keys = LookupTable.of(
        normalized.filter("is_refund").select(*TRIP_VALUE_COLUMNS).distinct(),
        TRIP_VALUE_COLUMNS,
    )
    candidates = refund_keys.join_to(normalized, "left_semi").select(
        *TRIP_VALUE_COLUMNS, "is_refund", "trip_id", lit(1).alias("turn")
    )
    block = id_block("trip_id")
    numbered = compute_running_totals(
        materialize(candidates),
        [*TRIP_VALUE_COLUMNS, "is_refund"],
        "trip_id",
        block,
        ["turn"],
    )
    refunds = numbered.filter("is_refund").withColumnRenamed("trip_id", "refund_id")
    charges = numbered.filter(~col("is_refund")).withColumnRenamed(
        "trip_id", "charge_id"
    )
    pairs = refunds.join(charges, [*TRIP_VALUE_COLUMNS, "turn"], "left")
    return pairs.select("refund_id", "charge_id", (-col("amount")).alias("amount"))


def late_arrivals(trips: DataFrame) -> DataFrame:
    """Summarize the lag from drop-off to ingestion, in seconds, per drop-off date."""
    lag_histogram = materialize(
        trips.filter(all_not_null("dropoff_datetime"))
        .groupBy(
            cast_to_date("dropoff_datetime").alias("dropoff_date"),
            seconds_between("dropoff_datetime", "received_at").alias("value"),
        )
        .count()
    )
    thresholds = {"over_an_hour": 3_600, "over_a_day": 86_400}
    late_counts = lag_histogram.groupBy("dropoff_date").agg(
        *(
            F.sum(when(col("value") > seconds, col("count")).otherwise(0)).alias(name)
            for name, seconds in thresholds.items()
        )
    )
    return late_counts.join(
        compute_exact_percentiles(lag_histogram, ["dropoff_date"], [99, 100]),
        "dropoff_date",
    ).select(
        "dropoff_date",
        col("value_count").alias("trip_count"),
        *thresholds,
        col("p99").alias("p99_delay"),
        col("p100").alias("max_delay"),
    )

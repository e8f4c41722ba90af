"""Forecast hourly pickups per zone for an upcoming week."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    lit,
    make_dt_interval,
    pmod,
    sequence,
    try_divide,
    when,
)

from tripatlas.functions.clock import exact_seconds_between, timestamp_ntz_literal
from tripatlas.operators.index import filter_complete_trips
from tripatlas.schema import HOURS_PER_WEEK
from tripatlas.storage.workspace import materialize, materialize_with_metrics


def forecast_zone_pickups(
    trips: DataFrame, zones: DataFrame, week_start: datetime, decay_weeks: float = 10
) -> DataFrame:
    """Return each listed zone's ``forecast_pickups`` and ``actual_pickups`` for the 168 hours from ``week_start``.

    The forecast uses all earlier trips and no other data. A week's weight decays with age, reaching half at
    ``decay_weeks``. The prior distributes the zone's volume according to the citywide hour-of-week profile. A
    gamma-Poisson estimate then shrinks the zone's observed count for each hour toward that prior, with the
    dispersion between zones estimated from the data.
    """
    hours_ahead = floor(
        exact_seconds_between(timestamp_ntz_literal(week_start), "pickup_datetime")
        / 3_600
    ).cast("bigint")
    counts = materialize(
        filter_complete_trips(trips)
        .filter(
            col("pickup_datetime")
            < timestamp_ntz_literal(week_start + timedelta(weeks=1))
        )
        .groupBy(
            col("pickup_id").alias("zone_id"),
            pmod(hours_ahead, lit(HOURS_PER_WEEK)).alias("week_hour"),
            (-floor(hours_ahead / HOURS_PER_WEEK)).alias("age"),
        )
        .count()
    )
    weight, effective_weeks = _compute_history_weights(
        counts.filter(col("age") > 0), decay_weeks
    )
    counts = counts.groupBy("zone_id", "week_hour").agg(
        F.sum(when(col("age") > 0, col("count") * weight)).alias("seen"),
        F.sum(when(col("age") == 0, col("count"))).alias("actual_pickups"),
    )
    hours = explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1))).alias("week_hour")
    zone_hours, city_metrics = materialize_with_metrics(
        zones.select("zone_id", hours)
        .join(counts, ["zone_id", "week_hour"], "left")
        .fillna(0),
        seen=F.sum("seen"),
    )

    # Small enough to broadcast: at most 168 rows.
    city_profile = broadcast(
        zone_hours.groupBy("week_hour").agg(
            (F.sum("seen") / (city_metrics["seen"] or 1)).alias("share")
        )
    )
    observed = col("seen")
    expected = col("expected")
    zone_volume = F.sum(observed).over(Window.partitionBy("zone_id"))
    # A count with mean e has variance e from Poisson noise plus dispersion x e^2 from real differences between zones.
    zone_hours, fit_metrics = materialize_with_metrics(
        zone_hours.join(city_profile, "week_hour").withColumn(
            "expected", zone_volume * col("share")
        ),
        dispersion=try_divide(
            F.sum(try_divide((observed - expected) ** 2, expected) - 1), F.sum(expected)
        ),
    )
    dispersion = max(fit_metrics["dispersion"] or 0.0, 0.0)
    estimate = expected * (1 + observed * dispersion) / (1 + expected * dispersion)
    return zone_hours.select(
        "zone_id",
        (
            timestamp_ntz_literal(week_start) + make_dt_interval(hours=col("week_hour"))
        ).alias("hour_start"),
        "actual_pickups",
        (estimate / effective_weeks).alias("forecast_pickups"),
    )


def _compute_history_weights(
    history: DataFrame, decay_weeks: float
) -> tuple[Column, float]:
    """Return a trip's time-decay weight by ``age`` in weeks, and the effective number of weeks of history."""
    decay = 1 / (1 + (col("age") / decay_weeks) ** 2)
    trip_count = col("trips")
    weekly_counts = history.groupBy("age").agg(F.sum("count").alias("trips"))
    total, variance, sum_of_squares = weekly_counts.agg(
        F.sum(decay * trip_count),
        F.sum(decay**2 * trip_count),
        F.sum(decay * trip_count**2),
    ).first()
    if not total:
        return decay, 1.0
    # Weight the mean weekly volume by trip count, so weeks with only a few misdated trips have negligible effect.
    mean_weekly_trips = sum_of_squares / total
    # Rescale so a weighted count has the same sampling variance as an unweighted count of the same size.
    scale = total / variance
    return decay * scale, total * scale / mean_weekly_trips

"""Unsupervised anomaly scoring to prioritize trips for fare audits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    ceil,
    coalesce,
    col,
    greatest,
    lit,
    log,
    log1p,
    percentile,
    sinh,
    tanh,
    try_divide,
    when,
)

from tripatlas.functions.columns import signed_log, round_to_multiple
from tripatlas.models.effects import EffectsModel, build_log_histogram
from tripatlas.operators.index import get_indexable_trips
from tripatlas.scaling.joins import LookupTable
from tripatlas.schema import (
    KEY_COLUMNS,
    MEASURE_COLUMNS,
    ROUTE_COLUMNS,
    TIME_SLOT_COLUMNS,
)
from tripatlas.storage.workspace import materialize

# A heavy-tailed Student's t distribution keeps a single outlier from dominating the score.
_DEGREES_OF_FREEDOM = 4
# Median absolute deviation (MAD) of that distribution at unit scale.
_MAD_PER_UNIT_SCALE = 0.741
# Lower bound on the scale, so deviations of a few percent are not anomalous even in low-variance data.
_MIN_SCALE = 0.05


def score_unusual_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each complete trip with its anomaly ``score``, the five components it sums, and the largest one's name.

    Each component is a surprisal in nats, relative to a typical trip: ``duration`` and ``amount`` given the
    trip's key; ``fare``, the amount given the duration; and the rarity of the trip's ``route`` and ``time``
    of week.
    """
    keyed_trips = get_indexable_trips(trips)
    histogram = build_log_histogram(keyed_trips)
    key_counts = (
        histogram.filter(col("measure") == "duration")
        .groupBy(*KEY_COLUMNS)
        .agg(F.sum("examples").alias("count"))
    )
    key_counts = materialize(key_counts)
    predictions = EffectsModel.fit_summary(histogram, zones).predict(
        _rarity_by_key(key_counts), zones
    )
    deviations = {
        f"{name}_deviation": signed_log(name) - signed_log(f"typical_{name}")
        for name in MEASURE_COLUMNS
    }
    trip_deviations = (
        LookupTable.of(predictions, KEY_COLUMNS)
        .join_to(keyed_trips, sizes=key_counts)
        .withColumns(deviations)
    )
    scored = trip_deviations.withColumns(_deviation_surprisals(trip_deviations))

    surprisals = {
        name: col(f"{name}_surprise")
        for name in (*MEASURE_COLUMNS, "fare", "route", "time")
    }
    max_surprisal = greatest(*surprisals.values())
    return scored.select(
        "trip_id",
        *KEY_COLUMNS,
        *MEASURE_COLUMNS,
        *(f"typical_{name}" for name in MEASURE_COLUMNS),
        *surprisals.values(),
        sum(surprisals.values()).alias("score"),
        coalesce(
            *(when(value == max_surprisal, name) for name, value in surprisals.items())
        ).alias("reason"),
    )


def _rarity_by_key(key_counts: DataFrame) -> DataFrame:
    """Compute each key's route and hour-of-week surprisal, relative to the average trip."""
    keys = key_counts.select(*KEY_COLUMNS)
    for name, group_cols in (("route", ROUTE_COLUMNS), ("time", TIME_SLOT_COLUMNS)):
        group_counts = LookupTable.of(
            key_counts.groupBy(*group_cols).agg(F.sum("count").alias("trips")),
            group_cols,
        )
        (mean_log_count,) = group_counts.rows.agg(
            F.sum(col("trips") * log("trips")) / F.sum("trips")
        ).first()
        surprisal = greatest(lit(mean_log_count) - log("trips"), lit(0.0))
        keys = (
            group_counts.join_to(keys)
            .withColumn(f"{name}_surprise", surprisal)
            .drop("trips")
        )
    return keys


def _deviation_surprisals(trip_deviations: DataFrame) -> dict[str, Column]:
    """Build surprisal columns by estimating each deviation's scale and the slope of amount on duration deviation.

    The trips are scanned once into a 2D histogram with under 400 bins per axis, which widen away from zero.
    """
    deviation_cols = [f"{name}_deviation" for name in MEASURE_COLUMNS]
    bins = (
        (sinh(round_to_multiple(asinh(col(name) * 4), 0.04)) / 4).alias(name)
        for name in deviation_cols
    )
    histogram = materialize(trip_deviations.groupBy(*bins).count())
    duration, amount, trip_count = map(col, histogram.columns)
    # Use a weighted median of per-trip slopes, capping each trip's weight to limit the leverage of outliers.
    weight = ceil(trip_count * tanh(F.abs(duration)) * 100)
    (slope,) = histogram.agg(
        percentile(try_divide(amount, duration), 0.5, weight)
    ).first()
    deviations = {
        "duration": duration,
        "amount": amount,
        "fare": amount - duration * (slope or 0.0),
    }
    medians = histogram.agg(
        *(
            percentile(F.abs(deviation), 0.5, trip_count)
            for deviation in deviations.values()
        )
    ).first()
    return {
        f"{name}_surprise": _surprisal(deviation, median or 0.0)
        for (name, deviation), median in zip(deviations.items(), medians, strict=True)
    }


def _surprisal(deviation: Column, median_deviation: float) -> Column:
    scale = max(median_deviation / _MAD_PER_UNIT_SCALE, _MIN_SCALE)
    return (
        (_DEGREES_OF_FREEDOM + 1)
        / 2
        * log1p((deviation / scale) ** 2 / _DEGREES_OF_FREEDOM)
    )

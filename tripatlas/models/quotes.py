"""Duration and price estimates for keys with little or no data in the index."""

import json

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, greatest, lit, percentile

from tripatlas.functions.columns import (
    deterministic_uniform,
    signed_exp,
    signed_log,
    round_to_multiple,
)
from tripatlas.models.effects import EffectsModel
from tripatlas.operators.index import build_index, get_indexable_trips
from tripatlas.scaling.joins import LookupTable
from tripatlas.schema import KEY_COLUMNS, MEAN_COLUMNS, MEASURE_COLUMNS, ROUTE_COLUMNS
from tripatlas.storage import files
from tripatlas.storage.workspace import materialize

# Fraction of training trips held out of the fit to calibrate the prediction intervals.
_CALIBRATION_SHARE = 0.25
# The global residuals act as a prior worth this many calibration trips per route, with several quantiles per trip.
_PRIOR_TRIPS = 20
_POINTS_PER_TRIP = 5
_RESIDUAL_STEP = 0.002

_BOUND_SIGNS = {"low": -1, "high": 1}
_ROUTE_OFFSETS_DIR = "part=route_offsets"
_ROUTE_OFFSETS_SCHEMA = (
    "pickup_id bigint, dropoff_id bigint, low_offset double, high_offset double"
)
_SHARED_OFFSETS_FILE = "_shared_offsets.json"


def train_duration_model(trips: DataFrame, zones: DataFrame, path: str) -> None:
    """Fit a model of each key's typical duration and save it to ``path``, overwriting any existing model."""
    model = EffectsModel.fit(get_indexable_trips(trips), zones, ["duration"])
    with files.publishing(trips.sparkSession, path, replace=True) as model_dir:
        model.save(model_dir)


def predict_duration(trips: DataFrame, zones: DataFrame, path: str) -> DataFrame:
    """Return each complete trip's actual ``duration`` and the saved model's ``predicted_duration``."""
    model = EffectsModel.load(trips.sparkSession, path, ["duration"])
    predictions = model.predict_trips(get_indexable_trips(trips), zones)
    minutes = greatest("typical_duration", lit(0.0))
    return predictions.select(
        "trip_id", "duration", minutes.alias("predicted_duration")
    )


def train_amount_model(
    trips: DataFrame, zones: DataFrame, path: str, coverage: float = 0.8
) -> None:
    """Fit and save a price interval per key with the target ``coverage``, overwriting any existing model.

    Uses split conformal prediction. The bounds are the key's typical amount, offset on a log scale by two
    percentiles of the held-out residuals. Each route's residuals are pooled with the global residuals and gain
    weight with its trip count, so a high-volume flat-fare route gets a narrow interval.
    """
    if not 0 < coverage < 1:
        raise ValueError(f"coverage must be above 0 and below 1, not {coverage}")
    keyed_trips = get_indexable_trips(trips)
    is_held_out = deterministic_uniform(0, "trip_id") < _CALIBRATION_SHARE
    model = EffectsModel.fit(keyed_trips.filter(~is_held_out), zones, ["amount"])
    route_offsets, shared_offsets = _calibrate(
        model.predict_trips(keyed_trips.filter(is_held_out), zones), coverage
    )
    with files.publishing(trips.sparkSession, path, replace=True) as model_dir:
        model.save(model_dir)
        route_offsets.write.parquet(f"{model_dir}/{_ROUTE_OFFSETS_DIR}")
        files.write_note(
            trips.sparkSession,
            f"{model_dir}/{_SHARED_OFFSETS_FILE}",
            json.dumps(shared_offsets),
        )


def predict_amount_range(trips: DataFrame, zones: DataFrame, path: str) -> DataFrame:
    """Return each complete trip's actual ``amount`` and the saved model's ``low_amount`` and ``high_amount``."""
    spark = trips.sparkSession
    predictions = EffectsModel.load(spark, path, ["amount"]).predict_trips(
        get_indexable_trips(trips), zones
    )
    route_offsets = spark.read.schema(_ROUTE_OFFSETS_SCHEMA).parquet(
        f"{path}/{_ROUTE_OFFSETS_DIR}"
    )
    shared_offsets = json.loads(
        files.read_text_file(spark, f"{path}/{_SHARED_OFFSETS_FILE}")
    )
    log_prediction = signed_log("typical_amount")
    bounds = (
        signed_exp(log_prediction + col(f"{bound}_offset")).alias(f"{bound}_amount")
        for bound in _BOUND_SIGNS
    )
    return (
        LookupTable.of(route_offsets, ROUTE_COLUMNS)
        .join_to(predictions, "left")
        .fillna(shared_offsets)
        .select("trip_id", "amount", *bounds)
    )


def impute_missing_keys(
    index: DataFrame, zones: DataFrame, trips: DataFrame
) -> DataFrame:
    """Return actual and estimated means for each key that has trips but is missing from the index.

    The model is fitted on the index and zone list alone; the trips are used only for evaluation.
    """
    model = EffectsModel.fit(
        index.select(*KEY_COLUMNS, *MEAN_COLUMNS).toDF(*KEY_COLUMNS, *MEASURE_COLUMNS),
        zones,
    )
    missing_keys = build_index(trips).join(index, list(KEY_COLUMNS), "left_anti")
    column_renames = {
        f"typical_{name}": f"estimated_{name}" for name in MEASURE_COLUMNS
    }
    return model.predict(missing_keys, zones).withColumnsRenamed(column_renames)


def _calibrate(
    predictions: DataFrame, coverage: float
) -> tuple[DataFrame, dict[str, float]]:
    """Compute ``low_offset`` and ``high_offset`` for each observed route, plus fallback offsets for unseen routes."""
    # On a log scale, all representable amounts fit in 60,000 bins, which bounds the memory for exact percentiles.
    residual = round_to_multiple(
        signed_log("amount") - signed_log("typical_amount"), _RESIDUAL_STEP
    )
    counts = materialize(
        predictions.groupBy(*ROUTE_COLUMNS, residual.alias("residual")).count()
    )

    # A route's weight in the global residual distribution saturates as its trip count grows.
    weight = col("count") / (
        F.sum("count").over(Window.partitionBy(*ROUTE_COLUMNS)) + _PRIOR_TRIPS
    )
    n_quantiles = _PRIOR_TRIPS * _POINTS_PER_TRIP
    probabilities = [(i + 0.5) / n_quantiles for i in range(n_quantiles)]
    weighted_counts = counts.withColumn("say", ceil(weight * 1_000_000))
    prior_quantiles = weighted_counts.agg(
        percentile("residual", probabilities, col("say"))
    ).first()[0] or [0.0]

    pooled_counts = counts.withColumn("count", col("count") * _POINTS_PER_TRIP).union(
        counts.select(*ROUTE_COLUMNS)
        .distinct()
        .select(*ROUTE_COLUMNS, explode(lit(prior_quantiles)), lit(1))
    )
    route_offset_cols, shared_offsets = [], {}
    for bound, sign in _BOUND_SIGNS.items():
        # Extend each bound to the outer edge of its bin.
        probability = (1 + sign * coverage) / 2
        edge_offset = sign * _RESIDUAL_STEP / 2
        route_offset_cols.append(
            (percentile("residual", probability, col("count")) + edge_offset).alias(
                f"{bound}_offset"
            )
        )
        shared_offsets[f"{bound}_offset"] = (
            float(np.quantile(prior_quantiles, probability)) + edge_offset
        )
    return pooled_counts.groupBy(*ROUTE_COLUMNS).agg(*route_offset_cols), shared_offsets

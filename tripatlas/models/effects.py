"""A multiplicative effects model that predicts the typical duration or amount of any key, including unseen keys.

The log of a measure is a sum of effects, from coarse to fine: city, district pair, hour, each zone crossed
with the district at the trip's other end, and zone pair. Each effect is the mean residual of the coarser
levels, shrunk toward zero when it is based on few trips. Unseen keys fall back to the coarser effects.

All values are used for training, regardless of unit. Outliers such as refunds and meters left running are
downweighted rather than dropped: a value's weight decreases with its residual, scaled by the data's spread.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    percentile,
    try_divide,
    when,
    xxhash64,
)

from tripatlas.functions.columns import signed_exp, signed_log, round_to_multiple
from tripatlas.operators.zones import DISTRICT_COLUMNS, attach_districts
from tripatlas.scaling.joins import LookupTable
from tripatlas.schema import KEY_COLUMNS, MEASURE_COLUMNS, ROUTE_COLUMNS, WEEKDAYS
from tripatlas.storage.workspace import materialize

# Log-scale bin width. A key's values in the same bin share one weight, but their sum stays exact.
_LOG_STEP = 0.05
# A value gets half weight at this many median absolute deviations, giving 95% efficiency on normal data.
_CAUCHY_SCALE = 3.5

_EFFECTS_DIR = "part=effects"


@dataclass(frozen=True)
class _Level:
    """A grouping of keys into cells by ``features``. A cell with ``prior_trips`` trips has its effect shrunk by half."""

    name: str
    features: tuple[str, ...]
    prior_trips: float

    def cell(self) -> Column:
        return xxhash64(lit(self.name), *self.features)


_LEVELS = (
    _Level("city", (), 0),
    _Level("districts", (*DISTRICT_COLUMNS, "within_zone"), 2),
    _Level("hour", ("weekend", "hour"), 20),
    _Level("pickup", ("pickup_id", "dropoff_district"), 4),
    _Level("dropoff", ("pickup_district", "dropoff_id"), 4),
    _Level("zones", ("low_id", "high_id"), 1.5),
)


def build_log_histogram(
    examples: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Compute the number of ``examples`` and their mean ``log`` per key, ``measure`` and log-scale bin."""
    log_values = examples.select(
        *KEY_COLUMNS, *(signed_log(name).alias(name) for name in measures)
    )
    return materialize(
        log_values.unpivot(list(KEY_COLUMNS), list(measures), "measure", "log")
        .filter(isnotnull("log"))
        .groupBy(
            *KEY_COLUMNS,
            "measure",
            round_to_multiple(col("log"), _LOG_STEP).alias("step"),
        )
        .agg(count("*").alias("examples"), avg("log").alias("log"))
        .drop("step")
    )


@dataclass(frozen=True)
class EffectsModel:
    """Fitted effects, stored as one row per ``level`` and ``cell`` with a ``<measure>_effect`` column per measure."""

    effects: DataFrame
    measures: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        zones: DataFrame,
        measures: Sequence[str] = MEASURE_COLUMNS,
    ) -> Self:
        """Fit the model on rows with key and measure columns, scanning them once."""
        return cls.fit_summary(build_log_histogram(examples, measures), zones, measures)

    @classmethod
    def fit_summary(
        cls,
        histogram: DataFrame,
        zones: DataFrame,
        measures: Sequence[str] = MEASURE_COLUMNS,
    ) -> Self:
        """Fit on ``build_log_histogram`` output, weighted around the citywide median, then reweight and refit."""
        samples = materialize(
            _add_features(histogram, zones).withColumn("residual", col("log"))
        )
        _, residuals = _fit_levels(_add_cauchy_weights(samples), measures)
        effects, _ = _fit_levels(_add_cauchy_weights(materialize(residuals)), measures)
        return cls(effects, tuple(measures))

    def predict(self, keys: DataFrame, zones: DataFrame) -> DataFrame:
        """Add a finite ``typical_<measure>`` prediction for each measure. Expects one row per key."""
        effects = LookupTable.of(self.effects.drop("level"), ["cell"])
        predictions = _add_features(keys, zones).withColumns(
            {f"{name}_log": lit(0.0) for name in self.measures}
        )
        log_updates = {
            f"{name}_log": col(f"{name}_log") + coalesce(f"{name}_effect", lit(0.0))
            for name in self.measures
        }
        for level in _LEVELS:
            with_cell = predictions.withColumn("cell", level.cell())
            predictions = (
                effects.join_to(with_cell, "left")
                .withColumns(log_updates)
                .select(predictions.columns)
            )
        typical_cols = (
            signed_exp(f"{name}_log").alias(f"typical_{name}") for name in self.measures
        )
        return predictions.select(*keys.columns, *typical_cols)

    def predict_trips(self, keyed_trips: DataFrame, zones: DataFrame) -> DataFrame:
        """Predict once per distinct key and join the predictions back to the trips."""
        key_counts = materialize(keyed_trips.groupBy(*KEY_COLUMNS).count())
        return LookupTable.of(
            self.predict(key_counts.select(*KEY_COLUMNS), zones), KEY_COLUMNS
        ).join_to(keyed_trips, sizes=key_counts)

    def save(self, model_dir: str) -> None:
        self.effects.write.parquet(f"{model_dir}/{_EFFECTS_DIR}")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str, measures: Sequence[str]) -> Self:
        schema = ", ".join(
            [
                "level string",
                "cell bigint",
                *(f"{name}_effect double" for name in measures),
            ]
        )
        return cls(
            spark.read.schema(schema).parquet(f"{model_dir}/{_EFFECTS_DIR}"),
            tuple(measures),
        )


def _add_cauchy_weights(samples: DataFrame) -> DataFrame:
    """Add a Cauchy ``weight`` based on the distance of each ``residual`` from its measure's median."""
    # Binning the log residuals keeps cardinality low, which bounds the memory needed for exact quartiles.
    quartiles = percentile(
        round_to_multiple(col("residual"), _LOG_STEP / 10),
        [0.25, 0.5, 0.75],
        col("examples"),
    )
    distance = lit(0.0)
    for measure, (q1, median, q3) in (
        samples.groupBy("measure").agg(quartiles).collect()
    ):
        scale = _CAUCHY_SCALE * max((q3 - q1) / 2, _LOG_STEP / 2)
        distance = when(
            col("measure") == measure, (col("residual") - median) / scale
        ).otherwise(distance)
    return samples.withColumn("weight", col("examples") / (1 + distance**2))


def _fit_levels(
    samples: DataFrame, measures: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Fit each level in turn and return all effects and the weighted samples with their final ``residual``."""

    def shrunken_mean(name: str, prior_trips: float) -> Column:
        weight = when(col("measure") == name, col("weight"))
        return try_divide(
            F.sum(weight * col("residual")), F.sum(weight) + prior_trips
        ).alias(f"{name}_effect")

    measure_effect = coalesce(
        *(when(col("measure") == name, col(f"{name}_effect")) for name in measures)
    )
    samples = samples.withColumn("residual", col("log"))
    effect_tables = []
    for level in _LEVELS:
        samples = samples.withColumn("cell", level.cell())
        means = (shrunken_mean(name, level.prior_trips) for name in measures)
        effects = LookupTable.of(
            samples.groupBy("cell").agg(*means, count("*").alias("count")), ["cell"]
        )
        effect_tables.append(
            effects.rows.select(lit(level.name).alias("level"), "*").drop("count")
        )
        with_effects = effects.join_to(samples, sizes=effects.rows)
        samples = with_effects.withColumn(
            "residual", col("residual") - measure_effect
        ).select(samples.columns)
    return reduce(DataFrame.union, effect_tables), samples


def _add_features(keys: DataFrame, zones: DataFrame) -> DataFrame:
    return attach_districts(keys, zones).withColumns(
        {
            "weekend": col("weekday").isin(*WEEKDAYS[5:]),
            "within_zone": col("pickup_id") == col("dropoff_id"),
            "low_id": least(*ROUTE_COLUMNS),
            "high_id": greatest(*ROUTE_COLUMNS),
        }
    )

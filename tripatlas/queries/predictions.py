"""Queries that train models and evaluate them on held-out data."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tripatlas.models import anomalies, clusters, forecast, quotes
from tripatlas.operators.monitoring import split_by_pickup
from tripatlas.sources.data_folder import DataFolder
from tripatlas.storage.workspace import generate_output_path

_FIRST_TEST_DAY = date(2018, 3, 1)


def predict_duration(
    spark: SparkSession, data_dir: str, cutoff: date = _FIRST_TEST_DAY
) -> DataFrame:
    """Train on trips before ``cutoff`` and return each test trip's actual and predicted duration."""
    data = DataFolder(spark, data_dir)
    model_path = generate_output_path(spark, "duration-model")
    train_trips, test_trips = split_by_pickup(data.trips(), cutoff)
    quotes.train_duration_model(train_trips, data.zones(), model_path)
    return quotes.predict_duration(test_trips, data.zones(), model_path)


def predict_amount_range(
    spark: SparkSession, data_dir: str, cutoff: date = _FIRST_TEST_DAY
) -> DataFrame:
    """Train on trips before ``cutoff`` and return each test trip's amount with an 80% prediction interval."""
    data = DataFolder(spark, data_dir)
    model_path = generate_output_path(spark, "amount-model")
    train_trips, test_trips = split_by_pickup(data.trips(), cutoff)
    quotes.train_amount_model(train_trips, data.zones(), model_path)
    return quotes.predict_amount_range(test_trips, data.zones(), model_path)


def complete_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imputed means for keys missing from the saved index, with actual means from newer trips."""
    data = DataFolder(spark, data_dir)
    return quotes.impute_missing_keys(data.saved_index(), data.zones(), data.trips())


def cluster_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by their weekly pickup profile."""
    return clusters.cluster_zones(DataFolder(spark, data_dir).trips())


def forecast_zone_pickups(
    spark: SparkSession, data_dir: str, week_start: datetime = datetime(2018, 3, 25)
) -> DataFrame:
    """Return forecast and actual hourly pickups per zone for the week beginning at ``week_start``."""
    data = DataFolder(spark, data_dir)
    return forecast.forecast_zone_pickups(data.trips(), data.zones(), week_start)


def score_unusual_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each trip from its time, route, duration and amount."""
    data = DataFolder(spark, data_dir)
    return anomalies.score_unusual_trips(data.trips(), data.zones())

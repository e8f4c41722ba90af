"""Tests for model accuracy on held-out data and for train/test leakage."""

import math
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.brute_force import group_values, key_of, minutes_of
from tests.comparison import assert_rows
from tests.samples import (
    MONDAY,
    generate_edge_case_tables,
    make_trip,
    make_trips_df,
    write_data_folder,
    make_zones_df,
)
from tripatlas.models import quotes
from tripatlas.models.anomalies import score_unusual_trips
from tripatlas.models.clusters import cluster_zones
from tripatlas.models.forecast import forecast_zone_pickups
from tripatlas.operators.index import build_index
from tripatlas.operators.monitoring import split_by_pickup
from tripatlas.queries import predictions
from tripatlas.schema import AMOUNT_TYPE, LINE_ID_COLUMNS
from tripatlas.sources.data_folder import DataFolder
from tripatlas.sources.index_text import TUPLE, format_record

CUTOFF = date(2018, 3, 1)


def write_rescaled_data(spark, source_dir, target_dir, duration_scale, amount_scale):
    """Write a copy of the dataset with durations and amounts multiplied by the given factors."""
    data = DataFolder(spark, source_dir)
    pickup = col("pickup_datetime")
    scaled_columns = {
        "dropoff_datetime": pickup
        + (col("dropoff_datetime") - pickup) * duration_scale,
        "amount": (col("amount") * amount_scale).cast(AMOUNT_TYPE),
    }
    records = data.index_records().withColumns(
        {
            "average_duration": col("average_duration") * duration_scale,
            "average_amount": col("average_amount") * amount_scale,
        }
    )
    tables = {
        "trips": data.trips().withColumns(scaled_columns),
        "zones": data.zones(),
        "index_tuple_lines": records.select(
            *LINE_ID_COLUMNS, format_record(TUPLE).alias("line_text")
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{target_dir}/{name}.parquet")
    return DataFolder(spark, str(target_dir))


@pytest.fixture(params=[(1, 1), (30, 100), (1, 1_000)], ids=str)
def any_units(request, spark, small_dir, tmp_path):
    return write_rescaled_data(spark, small_dir, tmp_path, *request.param)


@pytest.fixture(
    params=[
        ("tiny_dir", 1, 1),
        ("small_dir", 1, 1),
        ("small_dir", 30, 100),
        ("tiny_dir", 30, 1_000),
    ],
    ids=str,
)
def any_city(request, spark, tmp_path):
    fixture_name, *scale_factors = request.param
    return write_rescaled_data(
        spark, request.getfixturevalue(fixture_name), tmp_path, *scale_factors
    )


def collect_train_test_rows(data):
    return (
        split_df.dropna().collect()
        for split_df in split_by_pickup(data.trips(), CUTOFF)
    )


def assert_one_finite_prediction_per_key(rows, test_trips):
    keys = {trip.trip_id: key_of(trip) for trip in test_trips}
    assert sorted(row.trip_id for row in rows) == sorted(keys)
    assert all(math.isfinite(value) for row in rows for value in row[2:])
    assert len({(keys[row.trip_id], row[2:]) for row in rows}) == len(
        set(keys.values())
    )


def test_duration_predictions_outperform_median_baseline(spark, any_city):
    train_trips, test_trips = collect_train_test_rows(any_city)
    rows = predictions.predict_duration(spark, any_city.path).collect()
    assert_one_finite_prediction_per_key(rows, test_trips)
    actual, predicted = np.array(
        [row[1:] for row in rows if 1 <= row.duration <= 180]
    ).T
    median = np.median([minutes_of(trip) for trip in train_trips])
    assert np.abs(actual - predicted).mean() <= 0.7 * np.abs(actual - median).mean()


def test_amount_intervals_have_80_percent_coverage_and_are_narrow(spark, any_city):
    train_trips, test_trips = collect_train_test_rows(any_city)
    rows = predictions.predict_amount_range(spark, any_city.path).collect()
    assert_one_finite_prediction_per_key(rows, test_trips)
    amount, low, high = np.array([row[1:] for row in rows], dtype=float).T
    assert 0.74 <= ((low <= amount) & (amount <= high)).mean() <= 0.86
    p10, p90 = np.percentile([float(trip.amount) for trip in train_trips], [10, 90])
    assert (high - low).mean() <= 0.6 * (p90 - p10)


def test_flat_fare_has_narrower_interval_than_metered_fare(spark, tmp_path):
    trip_rows = [make_trip(1, 2, amount=52)] * 800 + [
        make_trip(3, 4, amount=30 + i % 40) for i in range(800)
    ]
    zones = make_zones_df(spark, {1: "North"})
    model_path = str(tmp_path / "model")
    for coverage in (0.5, 0.8):
        quotes.train_amount_model(
            make_trips_df(spark, trip_rows), zones, model_path, coverage
        )
    test_trips = make_trips_df(
        spark, [make_trip(1, 2), make_trip(3, 4), make_trip(900, 901)]
    )
    flat, metered, unseen = (
        row[2:]
        for row in sorted(
            quotes.predict_amount_range(test_trips, zones, model_path).collect()
        )
    )
    assert flat[0] <= 52 <= flat[1] < flat[0] + 0.5
    assert metered == pytest.approx((34, 66), abs=2.5)
    assert 0 < unseen[0] < unseen[1]


def test_missing_key_imputation_outperforms_median_baseline(spark, any_units):
    data = any_units
    imputed_df = predictions.complete_index(spark, data.path)
    saved_rows = data.saved_index().collect()
    saved_keys = {row[:4] for row in saved_rows}
    missing_rows = [
        row for row in build_index(data.trips()).collect() if row[:4] not in saved_keys
    ]
    assert_rows(imputed_df.drop("estimated_duration", "estimated_amount"), missing_rows)
    imputed_pdf = imputed_df.toPandas()
    for measure in ("duration", "amount"):
        actual = imputed_pdf[f"average_{measure}"]
        median = np.nanmedian(
            np.array([row[f"average_{measure}"] for row in saved_rows], dtype=float)
        )
        assert np.median(
            np.abs(actual - imputed_pdf[f"estimated_{measure}"])
        ) <= 0.7 * np.median(np.abs(actual - median))


def test_forecast_outperforms_eight_week_mean(spark, city):
    hourly_counts = Counter(
        (trip.pickup_id, trip.pickup_datetime.replace(minute=0, second=0))
        for trip in city.trips().dropna().collect()
    )
    rows = predictions.forecast_zone_pickups(spark, city.path).collect()
    forecast_hours = [
        datetime(2018, 3, 25) + timedelta(hours=hour) for hour in range(168)
    ]
    expected_counts = [
        (zone, hour, hourly_counts[zone, hour])
        for zone in range(1, 266)
        for hour in forecast_hours
    ]
    assert sorted(row[:3] for row in rows) == expected_counts
    actual, forecast = np.array([row[2:] for row in rows]).T
    lags = [timedelta(weeks=weeks_ago) for weeks_ago in range(1, 9)]
    baseline = [
        sum(hourly_counts[row.zone_id, row.hour_start - lag] for lag in lags) / 8
        for row in rows
    ]
    assert forecast.min() >= 0
    assert np.linalg.norm(actual - forecast) < np.linalg.norm(actual - baseline)


def test_forecast_uses_old_weeks_and_ignores_empty_weeks(spark):
    trip_rows = [
        make_trip(1, start=MONDAY - timedelta(weeks=weeks_ago))
        for weeks_ago in range(20, 30)
    ] * 40
    trip_rows += [make_trip(1, start=MONDAY - timedelta(weeks=900))]
    forecast = forecast_zone_pickups(
        make_trips_df(spark, trip_rows), make_zones_df(spark, {1: "North"}), MONDAY
    )
    (nonzero_row,) = forecast.where("forecast_pickups > 0").collect()
    assert (nonzero_row.hour_start, nonzero_row.forecast_pickups) == (
        MONDAY,
        pytest.approx(40, rel=1e-3),
    )


@pytest.mark.parametrize(
    ("query", "observed"),
    [
        (predictions.predict_duration, "duration"),
        (predictions.predict_amount_range, "amount"),
        (
            lambda spark, path: predictions.forecast_zone_pickups(
                spark, path, datetime(2018, 3, 1)
            ),
            "actual_pickups",
        ),
    ],
)
def test_predictions_do_not_depend_on_trips_after_cutoff(
    spark, odd_dir, tmp_path, query, observed
):
    tables = generate_edge_case_tables()
    future_trips = [
        make_trip(246, 239, datetime(2018, 3, 5, hour), 170, 900) for hour in (0, 2)
    ] * 200
    tables["trips"] += [(10**12 + i, *row) for i, row in enumerate(future_trips)]
    before = query(spark, odd_dir).drop(observed).collect()
    after = query(spark, write_data_folder(tmp_path, **tables)).drop(observed)
    assert all(math.isfinite(row[-1]) and row[-1] >= 0 for row in before)
    assert_rows(after.where(after[0] < 10**12), before)


def test_every_zone_is_assigned_to_nearest_centroid(spark, data):
    zone_counts = {
        zone: np.bincount(
            [pickup.weekday() * 24 + pickup.hour for pickup in pickup_times],
            minlength=168,
        )
        for zone, pickup_times in group_values(
            data.trips().dropna().collect(),
            lambda trip: trip.pickup_id,
            lambda trip: trip.pickup_datetime,
        ).items()
    }
    rows = predictions.cluster_zones(spark, data.path).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (zone, counts.sum()) for zone, counts in zone_counts.items()
    )
    members = group_values(rows, lambda row: row.cluster_id, lambda row: row.zone_id)
    assert len(members) == 4
    assert all(cluster_id == min(zones) for cluster_id, zones in members.items())
    cluster_counts = {
        cluster_id: sum(zone_counts[zone] for zone in zones)
        for cluster_id, zones in members.items()
    }
    for row in rows:
        profile = zone_counts[row.zone_id] / row.trip_count
        distances = {
            cluster_id: np.linalg.norm(profile - counts / counts.sum())
            for cluster_id, counts in cluster_counts.items()
        }
        assert row.distance == pytest.approx(distances[row.cluster_id], abs=1e-12)
        assert row.distance <= min(distances.values()) + 1e-12


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    noon = MONDAY + timedelta(hours=12)
    trip_rows = [
        make_trip(1),
        make_trip(1, start=noon),
        make_trip(1, start=noon),
        make_trip(3),
    ]
    trip_rows += [make_trip(2), make_trip(2, start=noon), make_trip(2, start=noon)] * 7
    assert_rows(
        cluster_zones(make_trips_df(spark, trip_rows)),
        [(1, 3, 1, 0.0), (2, 21, 1, 0.0), (3, 1, 3, 0.0)],
    )


def test_injected_anomalies_score_above_98th_percentile(spark, small_dir):
    evening = MONDAY + timedelta(days=8, hours=19)
    injected = {
        "ordinary": make_trip(246, 239, evening, 11, 14),
        "overcharged": make_trip(246, 239, evening, 11, 70),
        "meter left running": make_trip(246, 239, evening, 400, 14),
        "free ride": make_trip(246, 239, evening, 11, 0),
    }
    data = DataFolder(spark, small_dir)
    trips = data.trips().union(
        make_trips_df(spark, injected.values()).withColumn("trip_id", -col("trip_id"))
    )
    scores = score_unusual_trips(trips, data.zones()).toPandas().set_index("trip_id")
    assert len(scores) == trips.dropna().count()
    assert np.isfinite(scores["score"]).all()
    normal_rank, *anomaly_ranks = scores["score"].rank(pct=True)[[-1, -2, -3, -4]]
    assert normal_rank < 0.3
    assert min(anomaly_ranks) > 0.98
    assert scores["reason"][-2] in ("amount", "fare")
    assert scores["duration_surprise"][-3] > 10 * scores["amount_surprise"][-3]

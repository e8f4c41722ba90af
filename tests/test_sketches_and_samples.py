import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter

from pyspark.sql.functions import exp, rand

from tests.brute_force import group_values, key_of, minutes_of, slot_of
from tests.comparison import assert_rows
from tests.samples import (
    MONDAY,
    NONCANONICAL_LINES,
    make_csv_line,
    make_lines_df,
    make_trip,
    make_trips_df,
)
from tripatlas.operators import sketches
from tripatlas.operators.requests import filter_valid_requests
from tripatlas.operators.sampling import sample_trip_lines
from tripatlas.plans.loads import save_trip_sample
from tripatlas.queries import raw_files, summaries
from tripatlas.schema import KEY_COLUMNS
from tripatlas.sources.text_lines import read_lines
from tripatlas.sources.trip_csv import HEADER, project_trips, read_trips


def assert_percentiles_are_close(estimates_df, trips_df):
    durations = group_values(
        trips_df.dropna().collect(),
        lambda trip: (trip.pickup_id, trip.dropoff_id),
        minutes_of,
    )
    rows = estimates_df.collect()
    assert len(rows) == len(durations)
    for row in rows:
        values = sorted(durations[row[:2]])
        assert row.trip_count == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = len(values) / 100 + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )


def assert_hot_keys_are_found(estimates_df, requests_df):
    counts = {
        row[:4]: row[4]
        for row in filter_valid_requests(requests_df)
        .groupBy(*KEY_COLUMNS)
        .count()
        .collect()
    }
    total = sum(counts.values())
    estimated_counts = {row[:4]: row.estimated_count for row in estimates_df.collect()}
    assert {key for key, count in counts.items() if count >= total / 2000} <= set(
        estimated_counts
    )
    for key, estimate in estimated_counts.items():
        assert counts[key] >= total / 4000
        assert abs(estimate - counts[key]) <= total / 8000


def test_approx_route_percentiles(spark, data):
    assert_percentiles_are_close(
        summaries.approx_route_percentiles(spark, data.path), data.trips()
    )


def test_approx_route_percentiles_merge_across_partitions(spark):
    rng = random.Random(3)
    trips_df = make_trips_df(
        spark, [make_trip(minutes=rng.randrange(50_000)) for _ in range(30_000)]
    ).repartition(40)
    assert_percentiles_are_close(sketches.approx_route_percentiles(trips_df), trips_df)


def test_approx_index_size(spark, city):
    keys_by_month = group_values(
        city.trips().dropna().collect(),
        lambda trip: f"{trip.pickup_datetime:%Y-%m}",
        key_of,
    )
    rows = sorted(summaries.approx_index_size(spark, city.path).collect())
    assert [row[:2] for row in rows] == sorted(
        (month, len(keys)) for month, keys in keys_by_month.items()
    )
    seen = set()
    for row in rows:
        keys = set(keys_by_month[row.pickup_month])
        seen |= keys
        for estimate, exact in zip(
            row[2:], (keys, {key[2:] for key in keys}, seen), strict=True
        ):
            assert abs(estimate - len(exact)) <= max(2, 0.05 * len(exact))


def test_approx_hot_requests(spark, data):
    assert_hot_keys_are_found(
        summaries.approx_hot_requests(spark, data.path), data.requests()
    )


def test_approx_hot_requests_when_cardinality_exceeds_sketch_capacity(spark):
    # Log-uniform key IDs give a few very hot keys, many near the threshold and a long tail.
    key_id = exp(rand(5) * math.log(168 * 265 * 265)).cast("bigint")
    requests_df = (
        spark.range(600_000, numPartitions=3)
        .withColumn("n", key_id)
        .selectExpr(
            "id AS request_id",
            "int(n % 7 + 1) AS weekday_number",
            "int(n DIV 7 % 24) AS pickup_hour",
            "n DIV 168 % 265 + 1 AS pickup_id",
            "n DIV (168 * 265) + 1 AS dropoff_id",
        )
    )
    assert_hot_keys_are_found(sketches.approx_hot_requests(requests_df), requests_df)


def test_sample_is_stratified_by_weekday_and_hour(spark, data):
    line_slots = {
        (trip.file_name, trip.line_no): slot_of(trip)
        for trip in project_trips(data.trip_lines()).collect()
    }
    line_texts = {row[:2]: row.line_text for row in data.trip_lines().collect()}
    rows = raw_files.sample_trip_lines(spark, data.path).collect()
    quotas = {
        slot: math.ceil(count / 100)
        for slot, count in Counter(line_slots.values()).items()
    }
    assert sorted(row[:3] for row in rows) == sorted(
        (*slot, n + 1) for slot in quotas for n in range(quotas[slot])
    )
    assert all(
        line_slots[row[3:5]] == row[:2] and line_texts[row[3:5]] == row.line_text
        for row in rows
    )


def test_sample_is_unbiased_and_deterministic_per_seed(spark):
    sizes = {"small": 2_000, "large": 18_001}
    lines_df = make_lines_df(
        spark,
        {name: [HEADER] + [make_csv_line()] * size for name, size in sizes.items()},
    )
    sample = sample_trip_lines(lines_df, one_in=10, seed=1).collect()
    assert sorted(row.draw_no for row in sample) == list(range(1, 2002))
    assert len({row[3:5] for row in sample}) == 2001
    assert abs(sum(row.file_name == "small" for row in sample) - 200) < 4 * math.sqrt(
        200
    )
    assert_rows(sample_trip_lines(lines_df.repartition(5), one_in=10, seed=1), sample)
    assert set(sample_trip_lines(lines_df, one_in=10, seed=2).collect()) != set(sample)


def test_saved_sample_is_readable_as_trip_csv(spark, configure, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines = [
        *NONCANONICAL_LINES,
        *(make_csv_line(f"{MONDAY:%F} {hour:02d}:00:00") for hour in range(24)),
    ]
    output_path = str(tmp_path / "sample")
    save_trip_sample(
        make_lines_df(spark, {"trips.csv": [HEADER, *lines]}), output_path, one_in=1
    )
    saved_df = read_lines(spark, output_path)
    assert saved_df.select("file_name").distinct().count() > 1
    assert_rows(
        saved_df.filter("line_no = 1").select("line_text").distinct(), [(HEADER,)]
    )
    assert_rows(
        saved_df.filter("line_no > 1").select("line_text"), [(line,) for line in lines]
    )
    assert read_trips(spark, output_path, strict=True).count() == len(lines)

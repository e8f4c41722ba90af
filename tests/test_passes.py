"""Tests for input scan counts of expensive jobs, using Spark's record metrics, and Parquet predicate pushdown."""

import re
from datetime import datetime

import pytest
from pyspark.sql.functions import col, least, lit, make_dt_interval

from tests.comparison import assert_rows
from tests.counters import collect_stage_metrics
from tests.samples import (
    make_csv_line,
    make_requests_df,
    make_trip,
    make_trips_df,
    write_files,
)
from tripatlas.functions.clock import in_months
from tripatlas.operators.estimates import lookup_as_of
from tripatlas.plans import builds, loads
from tripatlas.plans.maintenance import IncrementalIndex
from tripatlas.queries.catalog import all_queries
from tripatlas.session import BROADCAST_BYTES, HOT_KEY_ROWS
from tripatlas.sources.data_folder import DataFolder
from tripatlas.sources.trip_csv import HEADER

TRIP_COUNT = 200_000


def count_io_records(spark, job):
    """Run a job and return its input record count and shuffle write record count."""
    stages = collect_stage_metrics(spark, job)
    return sum(stage.inputRecords() for stage in stages), sum(
        stage.shuffleWriteRecords() for stage in stages
    )


@pytest.fixture(scope="module")
def crowded_dir(spark, tiny_dir, tmp_path_factory):
    """Write a skewed dataset with enough trips on one unrequested key to make other record counts negligible."""
    output_dir = tmp_path_factory.mktemp("crowded")
    tiny_data = DataFolder(spark, tiny_dir)
    trips = (
        make_trips_df(spark, [make_trip(264, 263)])
        .drop("trip_id")
        .join(spark.range(TRIP_COUNT).toDF("trip_id"))
    )
    for name, df in {
        "trips": trips,
        "zones": tiny_data.zones(),
        "requests": tiny_data.requests(),
    }.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    ("job", "passes"),
    [
        (builds.build_index_from_csv, 1),
        (builds.build_index_sql, 1),
        (builds.build_index_pair, 1),
        (builds.rebuild_and_lookup, 1),
        (loads.ingest_trips, 2),
    ],
)
def test_raw_text_scan_count(spark, tmp_path, job, passes):
    source = write_files(
        tmp_path / "in",
        {name: [HEADER, *[make_csv_line()] * 999] for name in ("a.csv", "b.csv")},
    )
    input_records, _ = count_io_records(
        spark, lambda: job(spark, source, str(tmp_path / "out"))
    )
    assert input_records / 2_000 == pytest.approx(passes, abs=0.05)


@pytest.mark.parametrize(
    ("name", "passes"),
    [
        ("build_index_net", 1),
        ("lookup_as_of", 1),
        ("trip_outliers", 2),
        ("score_unusual_trips", 3),
    ],
)
def test_trip_scan_count_with_large_data_plans(
    spark, crowded_dir, configure, name, passes
):
    configure(BROADCAST_BYTES.name, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(HOT_KEY_ROWS.name, 20_000)
    run_query = all_queries()[name].run
    input_records, shuffle_records = count_io_records(
        spark,
        lambda: run_query(spark, crowded_dir)
        .write.format("noop")
        .mode("overwrite")
        .save(),
    )
    assert input_records / TRIP_COUNT == pytest.approx(passes, abs=0.2)
    if name == "lookup_as_of":
        assert shuffle_records < TRIP_COUNT / 10


@pytest.mark.parametrize(
    ("hot_key_rows", "moments"),
    [
        (2 * TRIP_COUNT, TRIP_COUNT),
        (20_000, TRIP_COUNT),
        (20_000, TRIP_COUNT * 4 // 5),
        (2 * TRIP_COUNT, 1_000),
    ],
    ids=["ordinary key", "hot key", "one crowded moment", "bulk load"],
)
def test_as_of_lookup_shuffles_trips_once_or_preaggregates(
    spark, crowded_dir, configure, hot_key_rows, moments
):
    configure(HOT_KEY_ROWS.name, hot_key_rows)
    delay = make_dt_interval(secs=least("trip_id", lit(moments)))
    trips = (
        DataFolder(spark, crowded_dir)
        .trips()
        .withColumn("received_at", col("received_at") + delay)
    )
    requests = make_requests_df(spark, [(1, 1, 0, 264, 263, datetime(2019, 1, 1))])
    _, shuffle_records = count_io_records(
        spark,
        lambda: assert_rows(
            lookup_as_of(trips, requests), [(1, TRIP_COUNT, 10.0, 10.0)]
        ),
    )
    assert shuffle_records < moments + TRIP_COUNT / 10


def test_month_filters_push_down_to_parquet_as_timestamp_ranges(
    spark, tiny_dir, tmp_path, configure
):
    configure("spark.sql.maxMetadataStringLength", 2000)

    def get_pushed_filters(df):
        return re.search(
            r"PushedFilters: \[(.*?)\]",
            df._jdf.queryExecution().executedPlan().toString(),
        )[1]

    trips = DataFolder(spark, tiny_dir).trips()
    index = IncrementalIndex(spark, str(tmp_path))
    index.merge_by_month(
        make_trips_df(spark, [make_trip(received=datetime(2018, 1, 20))])
    )
    assert "LessThan(received_at,2018-01-01T00:00)" in get_pushed_filters(
        index.unmerged(trips)
    )
    assert "GreaterThan(received_at,2018-01-20T00:00)" in get_pushed_filters(
        index.unmerged(trips)
    )
    assert get_pushed_filters(
        trips.filter(in_months("pickup_datetime", ["2018-01", "2017-12"]))
    ).endswith(
        "GreaterThanOrEqual(pickup_datetime,2017-12-01T00:00), LessThan(pickup_datetime,2018-02-01T00:00)"
    )

"""Tests for the physical plan properties that the core jobs rely on to scale."""

import re

import pytest

import tripatlas
from tests.samples import CLEAN_INDEX, CLEAN_LINES, make_index_df, write_files
from tripatlas.operators.index import build_index_in_sql
from tripatlas.queries.catalog import all_queries
from tripatlas.sources.data_folder import DataFolder
from tripatlas.sources.trip_csv import HEADER


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize("build", [tripatlas.build_index, build_index_in_sql])
def test_index_build_partially_aggregates_before_single_shuffle(
    spark, tiny_dir, plan_of, build
):
    plan = plan_of(build(DataFolder(spark, tiny_dir).trips()))
    assert count_shuffles(plan) == 1
    assert "partial_sum" in plan
    assert not re.search("Python|Sort|trip_id|received_at", plan)


@pytest.mark.parametrize("header", [True, HEADER])
def test_raw_lines_are_split_once_and_never_shuffled(spark, tmp_path, plan_of, header):
    plan = plan_of(
        tripatlas.read_trips(
            spark, write_files(tmp_path, {"trips.csv": CLEAN_LINES}), header=header
        )
    )
    assert count_shuffles(plan) == 0
    assert plan.count("split(") == 1


def test_lookup_prunes_weekday_partitions_and_pushes_down_filters(
    spark, tmp_path, plan_of
):
    path = str(tmp_path / "index")
    tripatlas.write_index_table(make_index_df(spark, CLEAN_INDEX), path)
    plan = plan_of(
        tripatlas.lookup(
            tripatlas.read_index_table(spark, path), tripatlas.Request(1, 0, 41, 24)
        )
    )
    assert count_shuffles(plan) == 0
    assert re.search(r"PartitionFilters: \[[^\]]*= monday", plan)
    assert all(
        predicate in plan
        for predicate in (
            "EqualTo(hour,0)",
            "EqualTo(pickup_id,41)",
            "EqualTo(dropoff_id,24)",
        )
    )


@pytest.mark.parametrize(
    ("name", "most"),
    [
        ("preview_index", 1),
        ("index_spread", 1),
        ("district_index", 1),
        ("route_asymmetry", 1),
        ("zone_flow_balance", 1),
        ("compare_builders", 1),
        ("lookup_batch", 1),
        ("index_rollup", 2),
        ("rolling_index", 2),
        ("best_departure_hour", 2),
        ("busiest_routes", 2),
    ],
)
def test_reports_stay_within_shuffle_limit(spark, tiny_dir, plan_of, name, most):
    plan = plan_of(all_queries()[name].run(spark, tiny_dir))
    assert count_shuffles(plan) <= most
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)


def test_as_of_lookup_does_not_broadcast_results_that_scale_with_requests(
    spark, tiny_dir, plan_of, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "Broadcast" not in plan_of(
        all_queries()["lookup_as_of"].run(spark, tiny_dir)
    )

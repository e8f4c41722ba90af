"""Tests that index maintenance loses no data with partial months, duplicate file names or interrupted swaps."""

from datetime import datetime

import pytest

import tripatlas
from tests.comparison import assert_rows
from tests.samples import (
    CLEAN_INDEX,
    make_index_df,
    make_csv_line,
    make_trip,
    make_trips_df,
    write_files,
)
from tripatlas.operators.file_audits import audit_trip_files
from tripatlas.plans import loads
from tripatlas.plans.maintenance import IncrementalIndex, RetractableIndex
from tripatlas.sources.trip_csv import HEADER, read_trip_lines
from tripatlas.storage import files


def test_mid_month_merges_match_full_build(spark, tmp_path):
    days = [(1, 5), (1, 5), (1, 20), (2, 1), (1, 31), (2, 9)]
    trip_rows = [
        make_trip(amount=2**n, received=datetime(2018, *day, 0, 0, 0, 7))
        for n, day in enumerate(days)
    ]
    index = IncrementalIndex(spark, str(tmp_path))
    merged_months = [
        index.merge_by_month(make_trips_df(spark, trip_rows[:row_count]))
        for row_count in (1, 4, 6, 6)
    ]
    assert merged_months == [
        ["2018-01"],
        ["2018-01", "2018-02"],
        ["2018-01", "2018-02"],
        [],
    ]
    assert index.merged_batches() == ["2018-01", "2018-02"]
    assert_rows(index.read(), [("monday", 0, 41, 24, 6, 10.0, 63 / 6, "2018-02")])


@pytest.fixture
def deliveries(tmp_path):
    write_files(
        tmp_path / "raw é+" / "jan", {"trips.csv": [HEADER, make_csv_line(amount=1)]}
    )
    write_files(
        tmp_path / "raw é+" / "feb",
        {"trips.csv": [HEADER.upper(), make_csv_line(amount=2), HEADER]},
    )
    return str(tmp_path / "raw é+")


@pytest.mark.parametrize("pattern", ["", "/*/trips.csv"])
def test_same_named_files_stay_distinct_and_session_config_is_unchanged(
    spark, deliveries, tmp_path, pattern
):
    original_conf = spark.conf.getAll
    trips = loads.ingest_trips(spark, deliveries + pattern, str(tmp_path / "trips"))
    assert_rows(
        trips.select("file_name", "line_no", "amount"),
        [("jan/trips.csv", 2, 1), ("feb/trips.csv", 2, 2)],
    )
    audit = audit_trip_files(
        read_trip_lines(spark, deliveries + pattern, numbered=True)
    )
    line_counts = audit.select("file_name", "header_lines", "bad_lines")
    assert_rows(line_counts, [("jan/trips.csv", 1, 0), ("feb/trips.csv", 1, 1)])
    assert audit.sparkSession is spark
    assert spark.conf.getAll == original_conf


def test_retracts_only_one_of_two_same_named_files(spark, deliveries, tmp_path):
    index = RetractableIndex(spark, str(tmp_path / "store"))
    index.build(read_trip_lines(spark, deliveries, numbered=True))
    index.retract(
        read_trip_lines(
            spark, f"{deliveries}/feb/trips.csv", numbered=True, root=deliveries
        )
    )
    assert_rows(index.read(), [("monday", 0, 41, 24, 1, 3.0, 1.0)])
    with pytest.raises(ValueError, match="does not lie under"):
        read_trip_lines(
            spark, f"{deliveries}/feb", numbered=True, root=f"{deliveries}/jan"
        )


@pytest.mark.parametrize(
    ("write", "read"),
    [
        (tripatlas.write_index_table, tripatlas.read_index_table),
        (tripatlas.write_index_text, tripatlas.read_saved_index),
    ],
)
@pytest.mark.parametrize("renames", [1, 2])
def test_index_can_be_read_and_replaced_after_interrupted_swap(
    spark, tmp_path, monkeypatch, write, read, renames
):
    path = str(tmp_path / "index")
    versions = [CLEAN_INDEX[:1], CLEAN_INDEX[1:2], CLEAN_INDEX]
    write(make_index_df(spark, versions[0]), path)
    allowed_renames = iter([files._rename] * renames)

    def fail_rename(*_):
        raise InterruptedError

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(
            files, "_rename", lambda *args: next(allowed_renames, fail_rename)(*args)
        )
        write(make_index_df(spark, versions[1]), path, replace=True)
    assert_rows(read(spark, path), versions[renames - 1])
    with pytest.raises(FileExistsError):
        write(make_index_df(spark, versions[2]), path)
    write(make_index_df(spark, versions[2]), path, replace=True)
    assert_rows(read(spark, path), versions[2])

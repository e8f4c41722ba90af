"""Tests for stored index maintenance: idempotent reruns, crash recovery and overwrites."""

from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from tests.comparison import assert_rows
from tests.samples import (
    CLEAN_INDEX,
    make_index_df,
    make_csv_line,
    make_lines_df,
    make_trip,
    make_trips_df,
)
from tripatlas.plans.backfill import MonthlyIndex
from tripatlas.plans.maintenance import (
    IncrementalIndex,
    RefreshableIndex,
    RetractableIndex,
)
from tripatlas.sources.tables import read_index_table, write_index_table
from tripatlas.sources.trip_csv import HEADER
from tripatlas.storage import files

MONDAYS = [datetime(2018, 1, 1), datetime(2018, 2, 5), datetime(2018, 3, 5)]
KEY = ("monday", 0, 41, 24)


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def three_months(spark):
    return make_trips_df(
        spark,
        [
            make_trip(start=day, minutes=10 * day.month, amount=day.month)
            for day in MONDAYS
        ],
    )


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a function that makes the nth subsequent commit fail once, after its data has been written."""
    original_write_note = files.write_note

    def inject_failure(commit_number):
        call_counter = iter(range(1, 1000))

        def failing_write_note(*args):
            if next(call_counter) == commit_number:
                raise SimulatedCrash
            original_write_note(*args)

        monkeypatch.setattr(files, "write_note", failing_write_note)

    return inject_failure


def test_index_table_overwrite_is_opt_in_and_replaces_all_partitions(
    spark, configure, tmp_path
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    path = str(tmp_path / "index")
    write_index_table(make_index_df(spark, CLEAN_INDEX), path)
    new_rows = [("friday", 1, 2, 3, 4.0, 5.0)]
    with pytest.raises(FileExistsError):
        write_index_table(make_index_df(spark, new_rows), path)
    assert_rows(read_index_table(spark, path), CLEAN_INDEX)
    for _ in range(2):
        write_index_table(make_index_df(spark, new_rows), path, replace=True)
        assert_rows(read_index_table(spark, path), new_rows)


def test_interrupted_merge_resumes_without_loss_or_duplicates(
    spark, tmp_path, three_months, stop_at_commit
):
    stop_at_commit(2)
    with pytest.raises(SimulatedCrash):
        IncrementalIndex(spark, str(tmp_path)).merge_by_month(three_months)
    index = IncrementalIndex(spark, str(tmp_path))
    assert_rows(index.read(), [(*KEY, 1, 10.0, 1.0, "2018-01")])

    assert index.merge_by_month(three_months) == ["2018-02", "2018-03"]
    assert index.merge_by_month(three_months) == []
    assert not index.merge("2018-03", three_months)
    assert_rows(index.read(), [(*KEY, 3, 20.0, 2.0, "2018-03")])


def test_incremental_merge_requires_only_new_batch(spark, tmp_path):
    index = IncrementalIndex(spark, str(tmp_path))
    assert index.merge("a", make_trips_df(spark, [make_trip(minutes=10)] * 3))
    assert index.merge(
        "b", make_trips_df(spark, [make_trip(minutes=30), make_trip(1, 2)])
    )
    assert_rows(
        index.read(),
        [(*KEY, 4, 15.0, 10.0, "b"), ("monday", 0, 1, 2, 1, 10.0, 10.0, "b")],
    )


def test_retraction_is_idempotent_and_applies_only_to_indexed_files(
    spark, tmp_path, stop_at_commit
):
    retained_lines = make_lines_df(spark, {"kept": [HEADER, make_csv_line(amount=1)]})
    retracted_lines = make_lines_df(
        spark,
        {"withdrawn": [HEADER, make_csv_line(amount=5), make_csv_line(pickup_id=9)]},
    )
    index = RetractableIndex(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        index.retract(retracted_lines)
    index.build(retained_lines.union(retracted_lines))
    with pytest.raises(ValueError, match="withdrawn is not the file that was indexed"):
        index.retract(retracted_lines.filter("line_no < 3"))

    stop_at_commit(1)
    with pytest.raises(SimulatedCrash):
        index.retract(retracted_lines)
    assert_rows(
        index.retract(retracted_lines),
        [(*KEY, 1, 1, 3.0, 1.0), ("monday", 0, 9, 24, 1, 0, None, None)],
    )
    unindexed_lines = retracted_lines.withColumn("file_name", lit("other"))
    assert_rows(
        index.retract(retracted_lines.union(unindexed_lines)), [(*KEY, 0, 1, 3.0, 1.0)]
    )
    assert_rows(index.read(), [(*KEY, 1, 3.0, 1.0)])


def test_repeated_refresh_leaves_means_unchanged(spark, tmp_path):
    index = RefreshableIndex(spark, str(tmp_path))
    index.store(make_index_df(spark, CLEAN_INDEX[:2]))
    trips = make_trips_df(spark, [make_trip(), make_trip(1, 2)])
    index.refresh(trips)
    expected = [
        (*KEY, 10.0, 10.0, "updated"),
        (*CLEAN_INDEX[1], "kept"),
        ("monday", 0, 1, 2, 10.0, 10.0, "inserted"),
    ]
    assert_rows(index.read(), expected)
    index.refresh(trips)
    assert_rows(index.read().drop("outcome"), [row[:-1] for row in expected])


def test_interrupted_backfill_reprocesses_only_uncommitted_months(
    spark, tmp_path, three_months, stop_at_commit
):
    index = MonthlyIndex(spark, str(tmp_path))
    stop_at_commit(2)
    with pytest.raises(SimulatedCrash):
        index.backfill(three_months, months_per_step=2)
    assert_rows(index.read(), [("2018-01", *KEY, 1, 10.0, 1.0)])
    january_files = sorted((tmp_path / "pickup_month=2018-01").iterdir())

    assert index.backfill(three_months, months_per_step=1) == ["2018-02", "2018-03"]
    assert index.backfill(three_months) == []
    assert sorted((tmp_path / "pickup_month=2018-01").iterdir()) == january_files
    assert_rows(
        index.read(),
        [(f"2018-0{month}", *KEY, 1, 10.0 * month, month) for month in (1, 2, 3)],
    )
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_rebuild_overwrites_only_selected_months(spark, tmp_path, three_months):
    index = MonthlyIndex(spark, str(tmp_path))
    index.backfill(three_months)
    with pytest.raises(ValueError, match="yyyy-MM"):
        index.rebuild(three_months, ["2018-2"])
    index.rebuild(
        make_trips_df(spark, [make_trip(start=day, minutes=7) for day in MONDAYS[:2]]),
        ["2018-02", "2018-03"],
    )
    assert_rows(
        index.read().select("pickup_month", "average_duration"),
        [("2018-01", 10.0), ("2018-02", 7.0)],
    )

"""Test each streaming job with out-of-order input, restarts between micro-batches and one replayed batch."""

import random

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_matches_sql, assert_rows
from tests.samples import (
    MALFORMED_LINES,
    make_arrow_table,
    make_csv_line,
    make_line_rows,
    add_row_ids,
    generate_edge_case_tables,
    make_trip,
)
from tripatlas.queries import streams
from tripatlas.sources.data_folder import DataFolder
from tripatlas.streaming.aggregates import (
    HourlyDemandJob,
    StreamingIndexJob,
    RouteWindowJob,
)
from tripatlas.streaming.intake import TripDeduplicationJob, TripIngestJob
from tripatlas.streaming.serving import RequestLookupJob, SlowTripAlertJob

BATCH_COUNT = 3


def write_input_batch(input_dir, table, batch_id, rows):
    table_dir = input_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(table_dir / f"{batch_id}.parquet")


def remove_last_commit(job_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = job_dir / "_checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


@pytest.mark.parametrize(
    ("job", "tables", "statement"),
    [
        pytest.param(
            TripIngestJob, ["trip_lines"], streams.STREAM_INGEST_TRIPS_SQL, id="ingest"
        ),
        pytest.param(
            TripDeduplicationJob,
            ["trips"],
            streams.STREAM_DISTINCT_TRIPS_SQL,
            id="distinct",
        ),
        pytest.param(
            StreamingIndexJob, ["trips"], streams.STREAM_INDEX_SQL, id="index"
        ),
        pytest.param(
            RouteWindowJob, ["trips"], streams.STREAM_ROUTE_WINDOWS_SQL, id="windows"
        ),
        pytest.param(
            RequestLookupJob, ["requests"], streams.STREAM_LOOKUP_SQL, id="answers"
        ),
        pytest.param(
            SlowTripAlertJob,
            ["trips"],
            streams.STREAM_SLOW_TRIP_ALERTS_SQL,
            id="alerts",
        ),
        pytest.param(
            HourlyDemandJob,
            ["requests", "trips"],
            streams.STREAM_REQUESTS_AND_TRIPS_SQL,
            id="demand",
        ),
    ],
)
def test_exactly_once_output_across_restarts(
    spark, odd_dir, tmp_path, job, tables, statement
):
    rows_by_table = generate_edge_case_tables()
    for table in tables:
        random.Random(1).shuffle(rows_by_table[table])
    source = DataFolder(spark, str(tmp_path / "inbox"))
    index_args = (
        [DataFolder(spark, odd_dir).saved_index()]
        if job in (RequestLookupJob, SlowTripAlertJob)
        else []
    )
    for batch_id in range(BATCH_COUNT):
        for table in tables:
            write_input_batch(
                tmp_path / "inbox",
                table,
                batch_id,
                rows_by_table[table][batch_id::BATCH_COUNT],
            )
        result_df = job(spark, str(tmp_path / "job"), *index_args).catch_up(
            *map(source.stream, tables)
        )
        if batch_id == 1:
            remove_last_commit(tmp_path / "job")
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, statement, odd_dir)


def test_running_job_updates_table_incrementally(spark, tmp_path):
    write_input_batch(
        tmp_path, "trips", 0, add_row_ids([make_trip(minutes=10), make_trip(1, 2)])
    )
    job = StreamingIndexJob(spark, str(tmp_path / "job"))
    query = job.start(
        DataFolder(spark, str(tmp_path)).stream("trips"), interval="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_input_batch(
            tmp_path, "trips", 1, add_row_ids([make_trip(minutes=20)], first=3)
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        job.read().select("pickup_id", "trip_count", "average_duration"),
        [(41, 2, 15.0), (1, 1, 10.0)],
    )
    assert_rows(job.table.read().select("pickup_id", "batch_id"), [(41, 1), (1, 0)])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_quarantine_stores_raw_line_and_rejection_reason(spark, tmp_path):
    write_input_batch(
        tmp_path,
        "trip_lines",
        0,
        make_line_rows({"trips.csv": [make_csv_line(), *MALFORMED_LINES]}),
    )
    job = TripIngestJob(spark, str(tmp_path / "job"))
    job.catch_up(DataFolder(spark, str(tmp_path)).stream("trip_lines"))
    assert_rows(
        job.quarantine.read().select("line_text", "reason"), MALFORMED_LINES.items()
    )
    assert_rows(job.trips.read().select("line_no"), [(1,)])

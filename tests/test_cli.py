from datetime import timedelta

import pytest

from tests.samples import (
    CLEAN_LINES,
    MONDAY,
    make_csv_line,
    make_lines_df,
    make_requests_df,
    make_trip,
    make_trips_df,
    write_files,
)
from tripatlas.cli import main

REQUEST_ARGS = ["--weekday", "1", "--hour", "2", "--pickup", "246", "--dropoff", "239"]


@pytest.fixture
def run(spark, capsys):
    """Provide a helper that runs a CLI command and returns the data rows of the table it prints."""

    def run_command(*args):
        main([str(arg) for arg in args])
        table_lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [" ".join(line.replace("|", " ").split()) for line in table_lines[1:]]

    return run_command


@pytest.fixture
def source(tmp_path):
    return write_files(tmp_path / "raw", {"trips.csv": [*CLEAN_LINES, "cut,short"]})


@pytest.fixture
def tables(spark, tmp_path):
    """Write small Parquet tables and a text index for testing the REQUEST_ARGS key, and return their directory."""
    dataframes = {
        "trips": make_trips_df(
            spark,
            [make_trip(246, 239, MONDAY + timedelta(hours=2), minutes=30, amount=20)],
        ),
        "requests": make_requests_df(spark, [(7, 1, 2, 246, 239, MONDAY)]),
        "lines": make_lines_df(spark, {"trips.csv": [make_csv_line()]}),
    }
    for table_name, df in dataframes.items():
        df.write.parquet(str(tmp_path / table_name))
    write_files(
        tmp_path / "index",
        {"part-0": ["(('monday', '02', '246', '239'), (11.0, 15.0))"]},
    )
    return tmp_path


def test_build_convert_and_lookup(run, source, tmp_path):
    expected = ["monday 2 246 239 11.0 15.0"]
    run("build", source, tmp_path / "pair", "--builder", "pair")
    assert run("matches", tmp_path / "pair", tmp_path / "hits", *REQUEST_ARGS) == [
        "monday 02 246 239 11.0 15.0 1"
    ]
    run("convert", tmp_path / "pair", tmp_path / "tuple")
    assert run("lookup", tmp_path / "tuple", *REQUEST_ARGS) == expected
    assert run("lookup-sql", tmp_path / "tuple", *REQUEST_ARGS) == expected
    run("convert", tmp_path / "pair", tmp_path / "table", "--to", "table")
    assert (
        run("lookup", tmp_path / "table", "--form", "table", *REQUEST_ARGS) == expected
    )


def test_rebuild(run, source, tmp_path):
    assert "sql monday 0 41 24 3.5 7.0" in run(
        "rebuild", source, tmp_path / "all", "--no-header"
    )


def test_ingest_quarantine_and_sample(spark, run, source, tmp_path):
    assert run("audit", source)[0].startswith("trips.csv 13 1 2 9 1 ")
    assert run("quarantine", source, tmp_path / "bad") == ["field_count 1"]
    run("sample", source, tmp_path / "sample")
    run("ingest", tmp_path / "sample", tmp_path / "trips", "--strict")
    assert spark.read.parquet(str(tmp_path / "trips")).count() == 5


def test_index_typed_trips_and_answer_batch_requests(run, tables):
    run("index", tables / "trips", tables / "table")
    with pytest.raises(SystemExit, match="already exists"):
        run("index", tables / "trips", tables / "table")
    results = run(
        "answer",
        tables / "table",
        tables / "requests",
        tables / "answers",
        "--form",
        "table",
    )
    assert results == ["7 monday 2 246 239 30.0 20.0"]


@pytest.mark.parametrize("kind", ["merge", "refresh", "stream-index"])
def test_stored_index_can_be_published(run, tables, kind):
    run(
        kind,
        tables / "trips",
        tables / "store",
        *(["--start-from", tables / "index"] if kind == "refresh" else []),
    )
    run("publish", kind, tables / "store", tables / "table")
    assert run("lookup", tables / "table", "--form", "table", *REQUEST_ARGS) == [
        "monday 2 246 239 30.0 20.0"
    ]


def test_track_and_retract(run, source, tmp_path):
    write_files(tmp_path / "raw", {"wrong.csv": CLEAN_LINES[:4]})
    run("track", source, tmp_path / "store")
    assert run("retract", f"{source}/wrong.csv", tmp_path / "store") == ["2 9"]


@pytest.mark.parametrize(
    "command",
    [
        "backfill trips",
        "stream-ingest lines",
        "stream-distinct trips",
        "stream-windows trips",
        "stream-demand requests trips",
        "stream-answers index requests",
        "stream-alerts index trips",
    ],
)
def test_job_writes_rows_to_store(spark, run, tables, command):
    subcommand, *inputs = command.split()
    run(subcommand, *(tables / table_name for table_name in inputs), tables / "store")
    assert (
        spark.read.parquet(
            *map(str, (tables / "store").rglob("part-*.parquet"))
        ).count()
        > 0
    )


def test_named_queries(run, capsys, tiny_dir, tmp_path):
    main(["list"])
    assert "preview_index" in capsys.readouterr().out
    assert (
        len(run("query", "preview_index", tiny_dir, "--output", tmp_path / "preview"))
        == 10
    )
    with pytest.raises(SystemExit, match="already exists"):
        run("query", "preview_index", tiny_dir, "--output", tmp_path / "preview")


def test_errors_are_reported_on_one_line(run, source, tmp_path):
    with pytest.raises(
        SystemExit,
        match=r"^tripatlas: error: .*bad trip line: field_count: .*cut,short.*$",
    ):
        run("build", source, tmp_path / "index", "--strict")
    with pytest.raises(SystemExit, match=r"^tripatlas: error: .*does not exist.*$"):
        run("build", tmp_path / "nothing", tmp_path / "index")


def test_reading_index_in_wrong_format_warns(tables, capsys):
    main(["lookup", str(tables / "index"), "--form", "pair", *REQUEST_ARGS])
    assert "no pair-form records" in capsys.readouterr().err


def test_out_of_range_request_raises_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["lookup", "nowhere", *REQUEST_ARGS, "--hour", "24"])
    assert "pickup_hour must be an integer from 0 to 23" in capsys.readouterr().err

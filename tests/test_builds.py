"""Tests for building indexes and typed tables from raw trip files, checked against hand-computed results."""

import ast

import pytest

import tripatlas
from tests.comparison import assert_rows
from tests.samples import (
    CLEAN_INDEX,
    CLEAN_LINES,
    MALFORMED_LINES,
    NONCANONICAL_LINES,
    make_index_df,
    make_csv_line,
    make_lines_df,
    write_files,
)
from tripatlas.operators.distributions import collect_values, mean_of_lists
from tripatlas.plans import builds, loads
from tripatlas.queries.builds import build_index
from tripatlas.queries.conversions import format_records, nest_index
from tripatlas.schema import KEY_COLUMNS, MEAN_COLUMNS
from tripatlas.sources.data_folder import DataFolder
from tripatlas.sources.index_text import PAIR, TUPLE, read_index_text, write_index_text
from tripatlas.sources.trip_csv import HEADER, bad_lines, project_trips


def read_output_lines(output_dir):
    return sorted(
        line
        for part_file in output_dir.glob("part-*")
        for line in part_file.read_text().splitlines()
    )


@pytest.fixture
def clean_source(tmp_path):
    return write_files(tmp_path / "clean", {"trips.csv": CLEAN_LINES})


@pytest.mark.parametrize(
    ("build", "form", "example"),
    [
        (
            builds.build_index_from_csv,
            TUPLE,
            "(('monday', '02', '246', '239'), (11.0, 15.0))",
        ),
        (
            builds.build_index_sql,
            TUPLE,
            "(('monday', '02', '246', '239'), (11.0, 15.0))",
        ),
        (builds.build_index_pair, PAIR, "('monday', '02', '246', '239') (11.0, 15.0)"),
    ],
)
def test_builders_agree_on_clean_files(
    spark, clean_source, tmp_path, build, form, example
):
    build(spark, clean_source, str(tmp_path / "index"), strict=True)
    assert_rows(read_index_text(spark, str(tmp_path / "index"), form), CLEAN_INDEX)
    assert example in read_output_lines(tmp_path / "index")


@pytest.mark.parametrize(
    ("build", "expected"),
    [
        (builds.build_index_pair, ["('monday', '00', '1', '24') (3.0, 5.75)"]),
        (
            builds.build_index_from_csv,
            [
                "(('monday', '00', '1', '24'), (3.0, 5.75))",
                "(('monday', '00', '2', '24'), (3.0, 5.75))",
            ],
        ),
        (
            builds.build_index_sql,
            [
                "(('monday', '00', '1', '24'), (3.0, 5.75))",
                "(('monday', '00', '2', '24'), (3.0, 5.75))",
                "(('monday', '00', '3', '24'), (3.0, None))",
            ],
        ),
    ],
)
def test_builders_tolerate_different_malformed_lines(spark, tmp_path, build, expected):
    lines = [
        HEADER,
        make_csv_line(pickup_id=1),
        make_csv_line(pickup_id=2) + ",extra",
        make_csv_line(pickup_id=3, amount="nan"),
        "cut,short",
    ]
    build(
        spark,
        write_files(tmp_path / "in", {"trips.csv": lines}),
        str(tmp_path / "index"),
    )
    assert read_output_lines(tmp_path / "index") == expected


def test_first_line_is_treated_as_header_even_if_valid_trip(spark, tmp_path):
    files = {
        "a.csv": [
            make_csv_line(amount=100),
            make_csv_line(amount=1),
            make_csv_line(amount=100),
        ],
        "b.csv": [HEADER, make_csv_line(amount=100)],
    }
    source = write_files(tmp_path / "in", files)
    builds.build_index_from_csv(spark, source, str(tmp_path / "index"))
    assert read_output_lines(tmp_path / "index") == [
        "(('monday', '00', '41', '24'), (3.0, 50.5))"
    ]
    assert tripatlas.read_trips(spark, source, header=False).count() == 4
    assert tripatlas.read_trips(spark, source, header=HEADER, strict=True).count() == 4


def test_strict_build_reports_malformed_line_and_preserves_existing_index(
    spark, clean_source, tmp_path
):
    target = str(tmp_path / "index")
    builds.build_index_from_csv(spark, clean_source, target)
    malformed_source = write_files(
        tmp_path / "damaged",
        {"bad.csv": [HEADER, make_csv_line(), make_csv_line(amount="void")]},
    )
    with pytest.raises(Exception, match="bad trip line: amount: .*/bad.csv: 1,.*,void"):
        builds.build_index_from_csv(spark, malformed_source, target, strict=True)
    assert_rows(read_index_text(spark, target), CLEAN_INDEX)

    builds.build_index_from_csv(spark, malformed_source, target)
    assert_rows(read_index_text(spark, target), [("monday", 0, 41, 24, 3.0, 5.75)])


def test_strict_pair_build_fails_only_on_unparseable_values(spark, tmp_path):
    target = str(tmp_path / "index")
    bad_field_count_source = write_files(
        tmp_path / "a",
        {"trips.csv": [HEADER, make_csv_line(), "cut,short", make_csv_line() + ",x"]},
    )
    builds.build_index_pair(spark, bad_field_count_source, target, strict=True)
    unparseable_source = write_files(
        tmp_path / "b", {"trips.csv": [HEADER, make_csv_line(pickup_id="n/a")]}
    )
    with pytest.raises(Exception, match="bad trip line: pickup_id"):
        builds.build_index_pair(spark, unparseable_source, target, strict=True)
    with pytest.raises(
        Exception, match="bad trip line: field_count: trips.csv: 3: cut,short"
    ):
        loads.ingest_trips(
            spark, bad_field_count_source, str(tmp_path / "trips"), strict=True
        )


def test_every_line_is_skipped_loaded_or_quarantined(spark):
    lines_df = make_lines_df(
        spark,
        {"trips.csv": [HEADER, *MALFORMED_LINES, "", *NONCANONICAL_LINES, HEADER]},
    )
    assert_rows(
        bad_lines(lines_df).select("line_text", "reason"), MALFORMED_LINES.items()
    )
    assert project_trips(lines_df).count() == len(NONCANONICAL_LINES)


def test_rebuild_overwrites_partial_output_and_is_idempotent(
    spark, clean_source, tmp_path
):
    target = tmp_path / "indexes"
    write_files(
        target / "csv", {"part-00000": ["(('monday', '00', '41', '24'), (99.0, 99.0))"]}
    )
    write_files(
        target / "sql" / "_temporary", {"part-00000": ["(('monday', '00', '41'"]}
    )
    expected = [
        (builder, *row) for builder in ("csv", "sql", "pair") for row in CLEAN_INDEX[:2]
    ]
    for _ in range(2):
        assert_rows(
            builds.rebuild_and_lookup(spark, clean_source, str(target)), expected
        )
        assert [
            len(read_output_lines(target / builder))
            for builder in ("csv", "sql", "pair")
        ] == [6, 6, 6]
        assert read_output_lines(target / "matches") == [
            "monday,00,41,24,3.5,7.0,1",
            "monday,02,246,239,11.0,15.0,1",
        ]


@pytest.mark.parametrize(("form", "other"), [(TUPLE, PAIR), (PAIR, TUPLE)])
def test_text_round_trip_preserves_means_exactly(spark, tmp_path, form, other):
    means = [1 / 3, 1e7, 5e-4, -0.1, 0.0, 1.7976931348623157e308, 5e-324, None]
    rows = [
        ("friday", 7, -1, zone_id, mean, mean) for zone_id, mean in enumerate(means)
    ]
    write_index_text(make_index_df(spark, rows), str(tmp_path / "a"), form)
    assert read_index_text(spark, str(tmp_path / "a"), other).isEmpty()
    converted_df = loads.convert_index(
        spark, str(tmp_path / "a"), str(tmp_path / "b"), form, other
    )
    assert sorted(converted_df.collect()) == rows


def test_formatted_records_parse_as_python_literals_matching_index(spark, odd_dir):
    index = {row[:4]: row[4:] for row in build_index(spark, odd_dir).collect()}
    formatted_rows = format_records(spark, odd_dir).collect()
    assert len(formatted_rows) == len(index)
    for row in formatted_rows:
        key = (row.weekday, f"{row.hour:02d}", str(row.pickup_id), str(row.dropoff_id))
        assert ast.literal_eval(row.tuple_line) == (key, index[row[:4]])
        assert ast.literal_eval(row.pair_line.replace(") (", "), (")) == (
            key,
            index[row[:4]],
        )


def test_nested_key_value_structs_match_index(spark, odd_dir):
    pairs = [
        (row.key.asDict(), row.value.asDict())
        for row in nest_index(spark, odd_dir).collect()
    ]
    assert {(tuple(key), tuple(value)) for key, value in pairs} == {
        (KEY_COLUMNS, MEAN_COLUMNS)
    }
    assert_rows(build_index(spark, odd_dir), [key | value for key, value in pairs])


def test_means_of_collected_lists_match_index(spark, odd_dir):
    value_lists_df = collect_values(DataFolder(spark, odd_dir).trips())
    assert_rows(mean_of_lists(value_lists_df), build_index(spark, odd_dir).collect())


def test_means_are_independent_of_partitioning(spark, tiny_dir):
    trips_df = DataFolder(spark, tiny_dir).trips()
    baseline_rows, repartitioned_rows = (
        sorted(tripatlas.build_index(df).collect())
        for df in (trips_df, trips_df.repartition(7))
    )
    assert baseline_rows == repartitioned_rows

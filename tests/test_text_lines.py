import gzip

import pytest

from tests.comparison import assert_rows
from tests.samples import make_line_rows, make_lines_df, write_files
from tripatlas.schema import LINES_SCHEMA
from tripatlas.session import LINES_PER_CHUNK, get_or_create_session
from tripatlas.sources.text_lines import (
    flag_file_headers,
    flag_headers,
    read_lines,
    write_lines,
)

FILES = {
    "a b+c%41.csv": [
        "head",
        *(f"line {number} " + "é" * (number % 40) for number in range(400)),
        "head",
        "",
    ],
    "other.csv": ["HEAD", "head", "x" * 3000, "HEAD"],
}


def read_with_header_flags(spark, path):
    return flag_file_headers(read_lines(spark, path), path).drop("file_path")


def expected_header_rows(files):
    return [
        (name, line_no, text, text == files[name][0])
        for name, line_no, text in make_line_rows(files)
    ]


@pytest.mark.parametrize("split_bytes", [500, 4001, 1 << 20])
def test_line_numbers_are_independent_of_split_size(
    spark, configure, tmp_path, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    configure("spark.sql.files.openCostInBytes", 1)
    assert_rows(
        read_with_header_flags(spark, write_files(tmp_path, FILES)),
        expected_header_rows(FILES),
    )


def test_reads_single_file_and_glob_paths(spark, tmp_path):
    input_dir = write_files(tmp_path, FILES)
    expected = expected_header_rows({"other.csv": FILES["other.csv"]})
    assert_rows(read_with_header_flags(spark, f"{input_dir}/other.csv"), expected)
    assert_rows(read_with_header_flags(spark, f"{input_dir}/o*.csv"), expected)


def test_detects_headers_per_path_when_file_names_collide(spark, tmp_path):
    write_files(tmp_path / "january", {"trips.csv": ["one", "two"]})
    write_files(tmp_path / "february", {"trips.csv": ["two", "one"]})
    headers_df = (
        read_with_header_flags(spark, str(tmp_path))
        .filter("is_header")
        .select("line_no", "line_text")
    )
    assert_rows(headers_df, [(1, "one"), (1, "two")])


def test_all_splits_of_a_file_use_the_same_header(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"long.csv": ["head", *["x" * 9_999] * 7_000, "head"]}
    )
    assert_rows(
        read_with_header_flags(spark, input_dir).groupBy("is_header").count(),
        [(True, 2), (False, 7_000)],
    )


def test_detects_headers_per_file_when_files_share_a_partition(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionNum", 2)
    files = {
        f"{number}.csv": [f"head {number}", f"head {number + 1}"]
        for number in range(20)
    }
    assert_rows(
        read_with_header_flags(
            spark, write_files(tmp_path, {**files, "empty.csv": []})
        ),
        expected_header_rows(files),
    )


def test_detects_headers_when_session_is_reused_with_different_core_config(
    spark, tmp_path
):
    reused_session = get_or_create_session(settings={"spark.executor.memory": "3g"})
    assert_rows(
        read_with_header_flags(reused_session, write_files(tmp_path, FILES)),
        expected_header_rows(FILES),
    )


def test_reads_gzip_files_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "trips.gz").write_bytes(
        gzip.compress(b"head\r\nwith\rreturn\r\n\r\nhead")
    )
    expected = expected_header_rows({"trips.gz": ["head", "with\rreturn", "", "head"]})
    assert_rows(read_with_header_flags(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("piece_length", [70, 1000])
def test_write_lines_round_trip(spark, configure, tmp_path, piece_length):
    configure(LINES_PER_CHUNK.name, piece_length)
    files = {**FILES, "_dir/ü*:=.csv": ["x", "y"]}
    write_lines(make_lines_df(spark, files).repartition(5), str(tmp_path / "out"))
    assert_rows(
        read_with_header_flags(spark, str(tmp_path / "out")),
        expected_header_rows(files),
    )
    max_line_count = max(
        len(part_file.read_bytes().splitlines())
        for part_file in tmp_path.rglob("part-*")
    )
    assert max_line_count <= piece_length


def test_write_lines_preserves_non_contiguous_line_numbers(spark, configure, tmp_path):
    configure(LINES_PER_CHUNK.name, 10)
    rows = [("a", 13, "x"), ("a", 17, "x"), ("a", 5_000_000_001, "y")]
    lines_df = spark.createDataFrame(rows, LINES_SCHEMA)
    write_lines(lines_df, str(tmp_path / "out"))
    expected = [(*row, False) for row in rows]
    assert_rows(
        read_with_header_flags(spark, str(tmp_path / "out")).filter("line_text != ''"),
        expected,
    )
    assert_rows(flag_headers(lines_df), expected)

"""Queries that read, write and convert saved indexes."""

from pyspark.sql import DataFrame, SparkSession

from tripatlas.functions import parsing
from tripatlas.operators import index, lookup
from tripatlas.plans import loads
from tripatlas.queries import shared_sql as sql
from tripatlas.schema import KEY_COLUMNS, LINE_ID_COLUMNS
from tripatlas.sources import index_text
from tripatlas.sources.data_folder import DataFolder, unpacked
from tripatlas.sources.index_text import RECORD_FORMATS, PAIR, TUPLE, RecordFormat
from tripatlas.storage.workspace import generate_output_path


def read_index_tuple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a directory of tuple-format text files into a typed table."""
    return _load_text_index(spark, data_dir, TUPLE)


READ_INDEX_TUPLE_SQL = f"WITH {sql.TUPLE_INDEX_CTE} SELECT file_name, line_no, {sql.INDEX_COLUMNS} FROM tuple_all_records"


def read_index_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a directory of pair-format text files into a typed table."""
    return _load_text_index(spark, data_dir, PAIR)


READ_INDEX_PAIR_SQL = f"WITH {sql.PAIR_INDEX_CTE} SELECT file_name, line_no, {sql.INDEX_COLUMNS} FROM pair_all_records"


def write_index_tuple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index from typed trips and save it in tuple format."""
    return _save_text_index(spark, data_dir, TUPLE)


WRITE_INDEX_TUPLE_SQL = (
    f"WITH {sql.BUILT_INDEX_CTE} SELECT {sql.INDEX_COLUMNS} FROM built"
)


def write_index_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index from typed trips and save it in pair format."""
    return _save_text_index(spark, data_dir, PAIR)


WRITE_INDEX_PAIR_SQL = WRITE_INDEX_TUPLE_SQL


def convert_index_pair_to_tuple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the pair-format index to tuple format, for readers that only support tuples."""
    with unpacked(DataFolder(spark, data_dir).index_lines(PAIR)) as input_path:
        return loads.convert_index(
            spark, input_path, generate_output_path(spark, "tuple-index"), PAIR, TUPLE
        )


CONVERT_INDEX_PAIR_TO_TUPLE_SQL = (
    f"WITH {sql.PAIR_INDEX_CTE} SELECT {sql.INDEX_COLUMNS} FROM pair_records"
)


def write_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every logged request in the pair-format index and save the matches as text."""
    data = DataFolder(spark, data_dir)
    output_path = generate_output_path(spark, "matches")
    index_text.write_matches(
        lookup.lookup_batch(data.saved_index(PAIR), data.requests()), output_path
    )
    return index_text.read_matches(spark, output_path)


WRITE_MATCHES_SQL = f"""
    WITH {sql.PAIR_INDEX_CTE}, {sql.REQUESTS_CTE}
    SELECT * REPLACE (printf('%02d', hour) AS hour), 1 AS marker
    FROM (SELECT {sql.MATCH_COLUMNS} FROM asked JOIN pair_index USING ({sql.KEY}))"""


def filter_index_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pair-format index lines that parse as records."""
    return index_text.filter_index_lines(
        DataFolder(spark, data_dir).index_lines(PAIR), PAIR
    )


FILTER_INDEX_LINES_SQL = f"WITH {sql.PAIR_INDEX_CTE} SELECT file_name, line_no, line_text FROM pair_all_records"


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip parentheses, quotes, spaces and tabs from the tuple-format index lines."""
    lines = DataFolder(spark, data_dir).index_lines()
    return lines.select(
        *LINE_ID_COLUMNS, parsing.strip_punctuation("line_text").alias("bare_text")
    )


STRIP_PUNCTUATION_SQL = r"""
    SELECT file_name, line_no, regexp_replace(line_text, '[()'' \t]', '', 'g') AS bare_text
    FROM index_tuple_lines"""


def format_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index from typed trips and serialize each row in both text formats."""
    line_cols = (
        index_text.format_record(form).alias(f"{name}_line")
        for name, form in RECORD_FORMATS.items()
    )
    return index.build_index(DataFolder(spark, data_dir).trips()).select(
        *KEY_COLUMNS, *line_cols
    )


def nest_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index from typed trips as key and value structs, for key-value consumers."""
    return index.nest_index(index.build_index(DataFolder(spark, data_dir).trips()))


def _load_text_index(
    spark: SparkSession, data_dir: str, form: RecordFormat
) -> DataFrame:
    with unpacked(DataFolder(spark, data_dir).index_lines(form)) as input_path:
        return loads.load_index(
            spark, input_path, generate_output_path(spark, "index-records"), form
        )


def _save_text_index(
    spark: SparkSession, data_dir: str, form: RecordFormat
) -> DataFrame:
    output_path = generate_output_path(spark, f"{form.name}-index")
    index_text.write_index_text(
        index.build_index(DataFolder(spark, data_dir).trips()), output_path, form
    )
    return index_text.read_index_text(spark, output_path, form)

"""Jobs that load text files into typed tables or convert them to other text files.

Each job overwrites its previous output and returns the data it wrote.
"""

from pyspark.sql import DataFrame, SparkSession

from tripatlas.operators.sampling import sample_trip_lines
from tripatlas.sources.index_text import (
    TUPLE,
    RecordFormat,
    parse_all_records,
    read_index_text,
    write_index_text,
)
from tripatlas.sources.tables import write_table
from tripatlas.sources.text_lines import read_lines
from tripatlas.sources.trip_csv import (
    bad_lines,
    project_trips,
    read_trip_lines,
    write_trip_files,
)
from tripatlas.storage.workspace import materialize


def ingest_trips(
    spark: SparkSession, source: str, target: str, *, strict: bool = False
) -> DataFrame:
    """Load raw trip files into a typed table, keeping each trip's source file and line number."""
    lines = read_trip_lines(spark, source, numbered=True)
    return write_table(project_trips(lines, strict=strict), target, replace=True)


def quarantine_trip_lines(lines: DataFrame, target: str) -> DataFrame:
    """Write the lines that ``ingest_trips`` rejects to a quarantine table, with their rejection reasons."""
    return write_table(bad_lines(lines), target, replace=True)


def save_trip_sample(
    lines: DataFrame, target: str, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Write a sample covering every weekday and hour as trip files that the index build jobs can read."""
    sample = materialize(sample_trip_lines(lines, one_in, seed))
    write_trip_files(sample, target, replace=True)
    return sample


def load_index(
    spark: SparkSession, source: str, target: str, record_format: RecordFormat = TUPLE
) -> DataFrame:
    """Load a text index into a typed table, keeping each record's source file and line number."""
    return write_table(
        parse_all_records(read_lines(spark, source), record_format),
        target,
        replace=True,
    )


def convert_index(
    spark: SparkSession,
    source: str,
    target: str,
    source_format: RecordFormat,
    target_format: RecordFormat,
) -> DataFrame:
    """Convert every record of a text index to another format, without a shuffle."""
    write_index_text(
        read_index_text(spark, source, source_format),
        target,
        target_format,
        replace=True,
    )
    return read_index_text(spark, target, target_format)

"""Access to a directory that holds the library's input tables under their standard names."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripatlas.schema import (
    LINES_SCHEMA,
    MINUTE_REQUESTS_SCHEMA,
    REQUESTS_SCHEMA,
    TRIPS_SCHEMA,
    ZONES_SCHEMA,
)
from tripatlas.sources.index_text import (
    TUPLE,
    RecordFormat,
    deduplicate_by_key,
    parse_records,
)
from tripatlas.sources.tables import read_stream, read_table
from tripatlas.sources.text_lines import write_lines
from tripatlas.storage.workspace import generate_output_path, scratch_directory

# Each table is a Parquet file or directory named <name>.parquet. The *_lines tables hold archived text files.
TABLE_SCHEMAS = {
    "trips": TRIPS_SCHEMA,
    "requests": REQUESTS_SCHEMA,
    "minute_requests": MINUTE_REQUESTS_SCHEMA,
    "zones": ZONES_SCHEMA,
    "trip_lines": LINES_SCHEMA,
    "index_tuple_lines": LINES_SCHEMA,
    "index_pair_lines": LINES_SCHEMA,
}


@dataclass(frozen=True)
class DataFolder:
    spark: SparkSession
    path: str

    def trips(self) -> DataFrame:
        return self._table("trips")

    def requests(self) -> DataFrame:
        return self._table("requests")

    def minute_requests(self) -> DataFrame:
        return self._table("minute_requests")

    def zones(self) -> DataFrame:
        return self._table("zones")

    def trip_lines(self) -> DataFrame:
        return self._table("trip_lines")

    def index_lines(self, form: RecordFormat = TUPLE) -> DataFrame:
        return self._table(f"index_{form.name}_lines")

    def index_records(self, form: RecordFormat = TUPLE) -> DataFrame:
        """Return every record of a saved index, with its file name and line number."""
        return parse_records(self.index_lines(form), form)

    def saved_index(self, form: RecordFormat = TUPLE) -> DataFrame:
        """Return a saved index, deduplicated by key."""
        return deduplicate_by_key(self.index_records(form))

    def stream(self, table_name: str) -> DataFrame:
        # A file stream source rejects a single file path, but accepts a glob that matches a file or a directory.
        return read_stream(
            self.spark,
            f"{self.path}/{{{table_name}.parquet}}",
            TABLE_SCHEMAS[table_name],
        )

    def _table(self, table_name: str) -> DataFrame:
        return read_table(
            self.spark, f"{self.path}/{table_name}.parquet", TABLE_SCHEMAS[table_name]
        )


@contextmanager
def unpacked(lines: DataFrame) -> Iterator[str]:
    """Restore archived lines as text files and yield their temporary directory, which is deleted on exit."""
    with scratch_directory(lines.sparkSession, "unpacked") as scratch_dir:
        write_lines(lines, f"{scratch_dir}/files")
        yield f"{scratch_dir}/files"


def unpack(lines: DataFrame) -> str:
    """Restore archived lines like ``unpacked``, but keep the directory for results that read from it later."""
    path = generate_output_path(lines.sparkSession, "unpacked")
    write_lines(lines, path)
    return path

"""Streaming ingestion and deduplication of trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from tripatlas.operators.index import filter_complete_trips
from tripatlas.schema import (
    LINE_ID_COLUMNS,
    LINE_ID_SCHEMA,
    LINES_SCHEMA,
    TRIP_VALUE_COLUMNS,
    TRIP_VALUES_SCHEMA,
)
from tripatlas.sources.trip_csv import EXACT_FIELDS, parse_lines
from tripatlas.storage.batches import BatchTable
from tripatlas.streaming.dedup import deduplicate_stream
from tripatlas.streaming.job import StreamJob, cached


class TripIngestJob(StreamJob):
    """Writes valid trip lines to the ``trips`` table and invalid lines, with their raw text, to ``quarantine``.

    The job is stateless and validates each line independently, so headers and blank lines are quarantined too.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.trips = BatchTable(
            spark, f"{self.path}/trips", f"{LINE_ID_SCHEMA}, {TRIP_VALUES_SCHEMA}"
        )
        self.quarantine = BatchTable(
            spark, f"{self.path}/quarantine", f"{LINES_SCHEMA}, reason string"
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        checked_df = parse_lines(lines).withColumn("reason", EXACT_FIELDS.fault())
        return checked_df.withColumn(
            "line_text", when(isnotnull("reason"), col("line_text"))
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        is_valid = isnull("reason")
        with cached(batch):
            self.trips.write(
                batch.filter(is_valid).select(*LINE_ID_COLUMNS, *TRIP_VALUE_COLUMNS),
                batch_id,
            )
            self.quarantine.write(
                batch.filter(~is_valid).select(*LINE_ID_COLUMNS, "line_text", "reason"),
                batch_id,
            )

    def read(self) -> DataFrame:
        """Return every processed line with an ``accepted`` flag and, for accepted lines, the parsed values."""
        accepted_df = self.trips.read().select(
            *LINE_ID_COLUMNS, lit(True).alias("accepted"), *TRIP_VALUE_COLUMNS
        )
        rejected_df = self.quarantine.read().select(
            *LINE_ID_COLUMNS, lit(False).alias("accepted")
        )
        return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


class TripDeduplicationJob(StreamJob):
    """Appends each complete trip once, no matter how late its duplicates arrive.

    This requires one state entry per distinct trip, hash-partitioned evenly across tasks by the trip's values.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = BatchTable(spark, f"{self.path}/trips", TRIP_VALUES_SCHEMA)

    def transform(self, trips: DataFrame) -> DataFrame:
        return deduplicate_stream(
            filter_complete_trips(trips).select(*TRIP_VALUE_COLUMNS)
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(batch, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

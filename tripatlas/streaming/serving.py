"""Look up streaming requests and trips in a saved index. The index is read once, when the job is created."""

from pyspark.sql import DataFrame, SparkSession

from tripatlas.operators.lookup import answer_requests, build_answer_lookup
from tripatlas.operators.monitoring import build_duration_lookup, find_slow_trips
from tripatlas.schema import KEY_SCHEMA, MEASURE_COLUMNS
from tripatlas.storage.batches import BatchTable
from tripatlas.streaming.dedup import deduplicate_stream
from tripatlas.streaming.job import StreamJob, cached


class RequestLookupJob(StreamJob):
    """Appends one lookup result per request ID: invalid, a miss, or a hit with the mean duration and amount."""

    _SCHEMA = "request_id bigint, status string, duration double, amount double"

    def __init__(self, spark: SparkSession, path: str, index: DataFrame):
        super().__init__(spark, path)
        self.table = BatchTable(spark, f"{self.path}/answers", self._SCHEMA)
        self._answers = build_answer_lookup(index)

    def transform(self, requests: DataFrame) -> DataFrame:
        return deduplicate_stream(requests)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            results_df = answer_requests(self._answers, batch)
            self.table.write(
                results_df.select("request_id", "status", *MEASURE_COLUMNS), batch_id
            )

    def read(self) -> DataFrame:
        return self.table.read()


class SlowTripAlertJob(StreamJob):
    """Appends an alert for each trip whose duration exceeds ``factor`` times the expected duration in the index."""

    _SCHEMA = f"trip_id bigint, {KEY_SCHEMA}, duration bigint, expected_duration double"

    def __init__(
        self, spark: SparkSession, path: str, index: DataFrame, factor: float = 2.0
    ):
        super().__init__(spark, path)
        self.table = BatchTable(spark, f"{self.path}/alerts", self._SCHEMA)
        self._expected = build_duration_lookup(index)
        self._factor = factor

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(find_slow_trips(self._expected, batch, self._factor), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

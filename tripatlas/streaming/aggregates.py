"""Streaming aggregations that maintain tables of counts and means.

The index has a bounded key space, so its totals are kept in Spark's state store. Tables keyed by time have an
unbounded key space, and without a watermark their state would never be evicted. Those aggregations are stateless:
each batch writes partial totals, and late rows are added to the totals of their window.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, window

from tripatlas.functions.clock import hour_start
from tripatlas.functions.totals import TOTALS, TOTALS_SCHEMA, summed_totals, trip_totals
from tripatlas.operators.index import (
    filter_complete_trips,
    totals_to_means,
    get_indexable_trips,
    aggregate_totals,
)
from tripatlas.operators.requests import filter_valid_requests
from tripatlas.schema import KEY_COLUMNS, KEY_SCHEMA, ROUTE_COLUMNS
from tripatlas.storage.batches import BatchTable
from tripatlas.streaming.dedup import deduplicate_stream
from tripatlas.streaming.job import StreamJob


class StreamingIndexJob(StreamJob):
    """Maintains the index of all trips received so far. Each batch upserts only the keys that it changed."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = f"{KEY_SCHEMA}, {TOTALS_SCHEMA}, batch_id bigint"
        self.table = BatchTable(
            spark, f"{self.path}/index", schema, self._latest_per_key
        )

    def transform(self, trips: DataFrame) -> DataFrame:
        return aggregate_totals(trips)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(
            batch.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id
        )

    def read(self) -> DataFrame:
        return totals_to_means(self.table.read().drop("batch_id"))

    @staticmethod
    def _latest_per_key(changes: DataFrame) -> DataFrame:
        return changes.groupBy(*KEY_COLUMNS).agg(
            *(max_by(name, "batch_id").alias(name) for name in (*TOTALS, "batch_id"))
        )


class RouteWindowJob(StreamJob):
    """Maintains per-route counts and means over sliding wall-clock windows of drop-off time."""

    _KEY = ("window_start", *ROUTE_COLUMNS)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: str = "60 minutes",
        slide: str = "30 minutes",
    ):
        super().__init__(spark, path)
        schema = f"window_start timestamp_ntz, pickup_id bigint, dropoff_id bigint, {TOTALS_SCHEMA}"
        self.table = BatchTable(spark, f"{self.path}/windows", schema, self._add_up)
        self._window = window("dropoff_datetime", length, slide)

    def transform(self, trips: DataFrame) -> DataFrame:
        return get_indexable_trips(trips).withColumn(
            "window_start", self._window["start"]
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(batch.groupBy(*self._KEY).agg(*trip_totals()), batch_id)

    def read(self) -> DataFrame:
        return totals_to_means(self.table.read())

    def _add_up(self, partial_totals: DataFrame) -> DataFrame:
        return partial_totals.groupBy(*self._KEY).agg(*summed_totals())


class HourlyDemandJob(StreamJob):
    """Maintains request and trip counts per pickup zone and clock hour from a request stream and a trip stream."""

    _KEY = ("hour_start", "pickup_id")
    _COUNTS = ("request_count", "trip_count")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "hour_start timestamp_ntz, pickup_id bigint, request_count bigint, trip_count bigint"
        self.table = BatchTable(spark, f"{self.path}/hours", schema, self._add_up)

    def transform(self, requests: DataFrame, trips: DataFrame) -> DataFrame:
        new_requests = deduplicate_stream(
            filter_valid_requests(requests).select(
                "request_id", "requested_at", "pickup_id"
            )
        )
        request_counts = new_requests.select(
            hour_start("requested_at"), "pickup_id", lit(1), lit(0)
        )
        trip_counts = filter_complete_trips(trips).select(
            hour_start("pickup_datetime"), "pickup_id", lit(0), lit(1)
        )
        return request_counts.union(trip_counts).toDF(*self._KEY, *self._COUNTS)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(self._add_up(batch), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

    def _add_up(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(*self._KEY).agg(
            *(F.sum(name).alias(name) for name in self._COUNTS)
        )

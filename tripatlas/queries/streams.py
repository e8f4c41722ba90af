"""Queries that run each streaming job until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from tripatlas.queries import shared_sql as sql
from tripatlas.sources.data_folder import DataFolder
from tripatlas.storage.workspace import generate_output_path
from tripatlas.streaming.aggregates import (
    HourlyDemandJob,
    StreamingIndexJob,
    RouteWindowJob,
)
from tripatlas.streaming.intake import TripDeduplicationJob, TripIngestJob
from tripatlas.streaming.serving import RequestLookupJob, SlowTripAlertJob


def stream_ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming trip lines into a typed table and quarantine the invalid ones."""
    job = TripIngestJob(spark, generate_output_path(spark, "trip-ingest"))
    return job.catch_up(DataFolder(spark, data_dir).stream("trip_lines"))


STREAM_INGEST_TRIPS_SQL = f"""
    WITH {sql.PARSED_LINES_CTE}
    SELECT file_name, line_no, true AS accepted, {sql.TRIP_VALUES} FROM parsed WHERE {sql.EXACT_FIELDS}
    UNION ALL BY NAME SELECT file_name, line_no, false AS accepted FROM parsed WHERE NOT {sql.EXACT_FIELDS}"""


def stream_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming trips."""
    job = TripDeduplicationJob(spark, generate_output_path(spark, "distinct-trips"))
    return job.catch_up(DataFolder(spark, data_dir).stream("trips"))


STREAM_DISTINCT_TRIPS_SQL = (
    f"WITH {sql.KEYED_TRIPS_CTE} SELECT DISTINCT {sql.TRIP_VALUES} FROM keyed"
)


def stream_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a stored index as trips arrive."""
    job = StreamingIndexJob(spark, generate_output_path(spark, "live-index"))
    return job.catch_up(DataFolder(spark, data_dir).stream("trips"))


STREAM_INDEX_SQL = f"WITH {sql.BUILT_INDEX_CTE} SELECT * FROM built"


def stream_route_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's mean duration and amount over a one-hour sliding window on dropoff time."""
    job = RouteWindowJob(spark, generate_output_path(spark, "route-windows"))
    return job.catch_up(DataFolder(spark, data_dir).stream("trips"))


STREAM_ROUTE_WINDOWS_SQL = f"""
    WITH {sql.KEYED_TRIPS_CTE}, windowed AS (
        SELECT *, time_bucket(INTERVAL 30 MINUTE, dropoff_datetime) - to_minutes(unnest([0, 30])) AS window_start
        FROM keyed)
    SELECT window_start, pickup_id, dropoff_id, {sql.COUNTED_MEANS} FROM windowed GROUP BY ALL"""


def stream_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and validate incoming requests and look them up in the saved index."""
    data = DataFolder(spark, data_dir)
    return RequestLookupJob(
        spark, generate_output_path(spark, "answers"), data.saved_index()
    ).catch_up(data.stream("requests"))


STREAM_LOOKUP_SQL = f"""
    WITH {sql.TUPLE_INDEX_CTE}, {sql.REQUESTS_CTE}
    SELECT request_id, if(saved, 'hit', 'miss') AS status, average_duration AS duration, average_amount AS amount
    FROM asked LEFT JOIN tuple_index USING ({sql.KEY})
    UNION ALL SELECT request_id, 'invalid', NULL, NULL FROM checked WHERE NOT valid"""


def stream_slow_trip_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming trip that took more than twice the mean duration in the saved index."""
    data = DataFolder(spark, data_dir)
    return SlowTripAlertJob(
        spark, generate_output_path(spark, "alerts"), data.saved_index()
    ).catch_up(data.stream("trips"))


STREAM_SLOW_TRIP_ALERTS_SQL = f"""
    WITH {sql.KEYED_TRIPS_CTE}, {sql.TUPLE_INDEX_CTE}
    SELECT trip_id, {sql.KEY}, duration, average_duration AS expected_duration
    FROM keyed JOIN tuple_index USING ({sql.KEY})
    WHERE average_duration > 0 AND duration > 2 * average_duration"""


def stream_requests_and_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and actual pickups per zone and hourly window, from the request and trip streams."""
    data = DataFolder(spark, data_dir)
    job = HourlyDemandJob(spark, generate_output_path(spark, "demand"))
    return job.catch_up(data.stream("requests"), data.stream("trips"))


STREAM_REQUESTS_AND_TRIPS_SQL = f"""
    WITH {sql.KEYED_TRIPS_CTE}, {sql.REQUESTS_CTE}, moments AS (
        SELECT requested_at AS moment, pickup_id, request_id FROM asked
        UNION ALL BY NAME SELECT pickup_datetime AS moment, pickup_id, trip_id FROM keyed)
    SELECT date_trunc('hour', moment) AS hour_start, pickup_id, count(request_id) AS request_count,
           count(trip_id) AS trip_count
    FROM moments GROUP BY ALL"""

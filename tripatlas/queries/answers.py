"""Queries that validate requests and look them up in the trip index."""

from pyspark.sql import DataFrame, SparkSession

from tripatlas.functions import clock
from tripatlas.operators import estimates, index, requests
from tripatlas.operators import lookup as lookups
from tripatlas.operators.requests import (
    MIDNIGHT_REQUEST,
    EARLY_MORNING_REQUEST,
    Request,
)
from tripatlas.plans import answers
from tripatlas.queries import shared_sql as sql
from tripatlas.sources.data_folder import DataFolder, unpack, unpacked
from tripatlas.sources.index_text import PAIR
from tripatlas.sources.tables import read_index_table, write_index_table
from tripatlas.storage.workspace import generate_output_path


def lookup(
    spark: SparkSession, data_dir: str, request: Request = MIDNIGHT_REQUEST
) -> DataFrame:
    """Look up one request in a directory of tuple-format text files."""
    return answers.lookup_saved(
        spark, unpack(DataFolder(spark, data_dir).index_lines()), request
    )


LOOKUP_SQL = f"WITH {sql.TUPLE_INDEX_CTE} SELECT {sql.MATCH_COLUMNS} FROM tuple_records WHERE {sql.MIDNIGHT_RIDE}"


def lookup_sql(
    spark: SparkSession, data_dir: str, request: Request = MIDNIGHT_REQUEST
) -> DataFrame:
    """Look up one request through a SQL view over the tuple-format text files."""
    return answers.lookup_saved_sql(
        spark, unpack(DataFolder(spark, data_dir).index_lines()), request
    )


LOOKUP_SQL_SQL = LOOKUP_SQL


def lookup_pair_to_matches(
    spark: SparkSession, data_dir: str, request: Request = EARLY_MORNING_REQUEST
) -> DataFrame:
    """Look up one request in a directory of pair-format text files and write the results as match lines."""
    with unpacked(DataFolder(spark, data_dir).index_lines(PAIR)) as source:
        return answers.lookup_to_matches(
            spark, source, generate_output_path(spark, "matches"), request
        )


LOOKUP_PAIR_TO_MATCHES_SQL = f"""
    WITH {sql.PAIR_INDEX_CTE}
    SELECT * REPLACE (printf('%02d', hour) AS hour), 1 AS marker
    FROM (SELECT {sql.MATCH_COLUMNS} FROM pair_records WHERE {sql.SMALL_HOURS_RIDE})"""


def lookup_index_table(
    spark: SparkSession, data_dir: str, request: Request = EARLY_MORNING_REQUEST
) -> DataFrame:
    """Look up one request in the Parquet index, reading only the requested weekday's partition."""
    path = generate_output_path(spark, "index-table")
    write_index_table(index.build_index(DataFolder(spark, data_dir).trips()), path)
    return lookups.lookup(read_index_table(spark, path), request)


LOOKUP_INDEX_TABLE_SQL = f"WITH {sql.BUILT_INDEX_CTE} SELECT {sql.MATCH_COLUMNS} FROM built WHERE {sql.SMALL_HOURS_RIDE}"


def lookup_quarter_hour(
    spark: SparkSession,
    data_dir: str,
    request: Request = MIDNIGHT_REQUEST,
    minute: int = 21,
) -> DataFrame:
    """Look up one minute-level request in its quarter-hour bucket, falling back to the full hour."""
    return lookups.lookup_minute(
        index.build_minute_index(DataFolder(spark, data_dir).trips()), request, minute
    )


LOOKUP_QUARTER_HOUR_SQL = f"""
    WITH {sql.KEYED_TRIPS_CTE}, options AS (
        SELECT 'step' AS basis, * FROM keyed WHERE minute(pickup_datetime) BETWEEN 15 AND 29
        UNION ALL SELECT 'hour', * FROM keyed)
    SELECT weekday, hour, pickup_id AS pu_id, dropoff_id AS do_id, basis, count(*) AS trip_count,
           {sql.MEAN_DURATION} AS duration, {sql.MEAN_AMOUNT} AS amount
    FROM options WHERE {sql.MIDNIGHT_RIDE} GROUP BY ALL ORDER BY basis DESC LIMIT 1"""


def lookup_quarter_hour_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each valid minute-level request in its quarter-hour bucket, falling back to the full hour."""
    data = DataFolder(spark, data_dir)
    return estimates.lookup_quarter_hour_batch(data.trips(), data.minute_requests())


LOOKUP_QUARTER_HOUR_BATCH_SQL = f"""
    WITH {sql.BUILT_INDEX_CTE}, asked AS (
        SELECT DISTINCT request_id, {sql.WEEKDAYS}[weekday_number] AS weekday, pickup_hour AS hour,
               pickup_id, dropoff_id, pickup_minute // 15 * 15 AS start_minute
        FROM minute_requests WHERE {sql.IS_VALID_REQUEST} AND pickup_minute BETWEEN 0 AND 59),
    quarters AS (
        SELECT {sql.KEY}, minute(pickup_datetime) // 15 * 15 AS start_minute, {sql.COUNTED_MEANS}
        FROM keyed GROUP BY ALL)
    SELECT request_id, asked.start_minute,
           CASE WHEN quarters.trip_count > 0 THEN 'quarter_hour' WHEN built.trip_count > 0 THEN 'hour'
                ELSE 'none' END AS basis,
           coalesce(quarters.trip_count, built.trip_count, 0) AS trip_count,
           coalesce(quarters.average_duration, built.average_duration) AS duration,
           coalesce(quarters.average_amount, built.average_amount) AS amount
    FROM asked LEFT JOIN quarters USING ({sql.KEY}, start_minute) LEFT JOIN built USING ({sql.KEY})"""


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each logged request, reporting its first missing or out-of-range field."""
    return requests.validate_requests(DataFolder(spark, data_dir).requests())


VALIDATE_REQUESTS_SQL = """
    SELECT DISTINCT request_id, weekday_number, pickup_hour, pickup_id, dropoff_id,
           CASE WHEN (weekday_number BETWEEN 1 AND 7) IS NOT TRUE THEN 'weekday_number'
                WHEN (pickup_hour BETWEEN 0 AND 23) IS NOT TRUE THEN 'pickup_hour'
                WHEN (pickup_id BETWEEN 1 AND 265) IS NOT TRUE THEN 'pickup_id'
                WHEN (dropoff_id BETWEEN 1 AND 265) IS NOT TRUE THEN 'dropoff_id' END AS error
    FROM requests"""


def lookup_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join valid logged requests to the saved index, dropping unmatched requests."""
    data = DataFolder(spark, data_dir)
    return lookups.lookup_batch(data.saved_index(), data.requests())


LOOKUP_BATCH_SQL = f"""
    WITH {sql.TUPLE_INDEX_CTE}, {sql.REQUESTS_CTE}
    SELECT request_id, {sql.MATCH_COLUMNS} FROM asked JOIN tuple_index USING ({sql.KEY})"""


def lookup_route_week(
    spark: SparkSession, data_dir: str, route: tuple[int, int] = (246, 239)
) -> DataFrame:
    """Return one route's weekly timetable from the saved index, including hours with no data."""
    return lookups.build_route_timetable(
        DataFolder(spark, data_dir).saved_index(), *route
    )


LOOKUP_ROUTE_WEEK_SQL = f"""
    WITH {sql.TUPLE_INDEX_CTE}, week AS (
        SELECT {sql.WEEKDAYS}[h // 24 + 1] AS weekday, CAST(h % 24 AS INTEGER) AS hour,
               246 AS pickup_id, 239 AS dropoff_id
        FROM range(168) AS hours(h))
    SELECT weekday, hour, saved NOTNULL AS indexed, average_duration AS duration, average_amount AS amount
    FROM week LEFT JOIN tuple_index USING ({sql.KEY})"""


def lookup_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each valid request, falling back to coarser averages when its key has no trips."""
    data = DataFolder(spark, data_dir)
    return estimates.lookup_with_fallback(data.trips(), data.requests())


LOOKUP_WITH_FALLBACK_SQL = f"""
    WITH {sql.KEYED_TRIPS_CTE}, {sql.REQUESTS_CTE}, pools AS (
        SELECT grouping(weekday) + grouping(hour) AS coarseness, {sql.KEY}, {sql.COUNTED_MEANS}
        FROM keyed GROUP BY pickup_id, dropoff_id, ROLLUP (hour, weekday)),
    options AS (
        SELECT request_id, pools.* FROM asked JOIN pools USING (pickup_id, dropoff_id)
        WHERE coalesce(pools.hour = asked.hour, true) AND coalesce(pools.weekday = asked.weekday, true))
    SELECT request_id, coalesce(['key', 'route_hour', 'route'][coarseness + 1], 'none') AS basis,
           coalesce(trip_count, 0) AS trip_count, average_duration AS duration, average_amount AS amount
    FROM asked LEFT JOIN options USING (request_id)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY coarseness) = 1"""


def lookup_nearest_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each valid request to the nearest hour available for its route in the saved index."""
    data = DataFolder(spark, data_dir)
    return estimates.lookup_nearest_hour(data.saved_index(), data.requests())


LOOKUP_NEAREST_HOUR_SQL = f"""
    WITH {sql.TUPLE_INDEX_CTE}, {sql.REQUESTS_CTE}, options AS (
        SELECT request_id, average_duration AS duration, average_amount AS amount,
               ((list_position({sql.WEEKDAYS}, s.weekday) - weekday_number) * 24 + s.hour - pickup_hour + 168)
               % 168 AS ahead
        FROM asked JOIN tuple_index s USING (pickup_id, dropoff_id))
    SELECT request_id, CAST(if(ahead < 84, ahead, ahead - 168) AS INTEGER) AS offset_hours, duration, amount
    FROM options
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY abs(offset_hours), offset_hours) = 1"""


def lookup_via_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate requested keys that have no direct trips from the fastest two-leg route through a third zone."""
    data = DataFolder(spark, data_dir)
    return estimates.lookup_via_transfer(data.trips(), data.requests())


LOOKUP_VIA_TRANSFER_SQL = f"""
    WITH {sql.BUILT_INDEX_CTE}, {sql.REQUESTS_CTE}, lacking AS (SELECT {sql.KEY} FROM asked EXCEPT SELECT {sql.KEY} FROM built),
    journeys AS (
        SELECT k.*, a.dropoff_id AS via_id, a.average_duration + b.average_duration AS duration,
               a.average_amount + b.average_amount AS amount
        FROM lacking k
        JOIN built a ON a.weekday = k.weekday AND a.hour = k.hour AND a.pickup_id = k.pickup_id
        JOIN built b ON b.weekday = k.weekday AND b.hour = k.hour AND b.dropoff_id = k.dropoff_id
                    AND b.pickup_id = a.dropoff_id
        WHERE a.average_duration > 0 AND b.average_duration > 0 AND a.dropoff_id BETWEEN 1 AND 265),
    fastest AS (SELECT * FROM journeys QUALIFY duration <= min(duration) OVER (PARTITION BY {sql.KEY}) + 1e-9)
    SELECT * FROM fastest QUALIFY via_id = min(via_id) OVER (PARTITION BY {sql.KEY})"""


def lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a point-in-time lookup for each past request, using only the trips received by its request time."""
    data = DataFolder(spark, data_dir)
    return estimates.lookup_as_of(data.trips(), data.requests())


LOOKUP_AS_OF_SQL = f"""
    WITH {sql.KEYED_TRIPS_CTE}, {sql.REQUESTS_CTE}, known AS (
        SELECT request_id, duration, amount FROM asked JOIN keyed USING ({sql.KEY})
        WHERE received_at <= requested_at)
    SELECT request_id, count(duration) AS trip_count, {sql.MEAN_DURATION} AS duration, {sql.MEAN_AMOUNT} AS amount
    FROM asked LEFT JOIN known USING (request_id) GROUP BY request_id"""


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the trips and the saved index as SQL views, then join them to count trips per index key."""
    data = DataFolder(spark, data_dir)
    index.register_trip_view(data.trips())
    lookups.register_index_view(data.saved_index())
    return spark.sql(f"""
        WITH ridden AS (
            SELECT trip_weekday(pickup_datetime) AS weekday, trip_hour(pickup_datetime) AS hour,
                   pickup_id AS pu_id, dropoff_id AS do_id, count(*) AS trips
            FROM {index.TRIP_VIEW} GROUP BY 1, 2, 3, 4)
        SELECT weekday, hour, pu_id, do_id, duration, amount, coalesce(trips, 0) AS trip_count
        FROM {lookups.INDEX_VIEW} LEFT JOIN ridden USING (weekday, hour, pu_id, do_id)
        """)


REGISTER_VIEWS_SQL = f"""
    WITH {sql.TUPLE_INDEX_CTE}, ridden AS (SELECT *, {sql.WEEKDAY} AS weekday, {sql.HOUR} AS hour FROM trips)
    SELECT {sql.MATCH_COLUMNS}, count(trip_id) AS trip_count
    FROM tuple_index LEFT JOIN ridden USING ({sql.KEY}) GROUP BY ALL"""


def project_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every saved index record to the lookup result schema."""
    return lookups.project_matches(DataFolder(spark, data_dir).index_records())


PROJECT_MATCHES_SQL = (
    f"WITH {sql.TUPLE_INDEX_CTE} SELECT {sql.MATCH_COLUMNS} FROM tuple_records"
)

_RECORDS = f"WITH {sql.TUPLE_INDEX_CTE} SELECT file_name, line_no, {sql.INDEX_COLUMNS} FROM tuple_records"


def filter_route(
    spark: SparkSession, data_dir: str, route: tuple[int, int] = (246, 239)
) -> DataFrame:
    """Return the saved index records for one route."""
    return lookups.filter_route(DataFolder(spark, data_dir).index_records(), *route)


FILTER_ROUTE_SQL = f"{_RECORDS} WHERE pickup_id = 246 AND dropoff_id = 239"


def filter_weekday(
    spark: SparkSession, data_dir: str, weekday_number: int = 1
) -> DataFrame:
    """Return the saved index records for one weekday."""
    return lookups.filter_weekday(
        DataFolder(spark, data_dir).index_records(), weekday_number
    )


FILTER_WEEKDAY_SQL = f"{_RECORDS} WHERE weekday = 'monday'"


def filter_hour(spark: SparkSession, data_dir: str, hour: int = 0) -> DataFrame:
    """Return the saved index records for one hour of the day."""
    return lookups.filter_hour(DataFolder(spark, data_dir).index_records(), hour)


FILTER_HOUR_SQL = f"{_RECORDS} WHERE hour = 0"


def weekday_from_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the weekday number in each row of the request log to its name."""
    weekday = clock.weekday_from_number("weekday_number").alias("weekday")
    return (
        DataFolder(spark, data_dir)
        .requests()
        .select("request_id", "weekday_number", weekday)
    )


WEEKDAY_FROM_NUMBER_SQL = f"""
    SELECT request_id, weekday_number, if(weekday_number > 0, {sql.WEEKDAYS}[weekday_number], NULL) AS weekday
    FROM requests"""

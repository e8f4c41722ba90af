"""Queries that build the index from typed trips or raw files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripatlas.functions import clock
from tripatlas.functions.sql import register_sql_functions
from tripatlas.operators import distributions, index
from tripatlas.plans import builds
from tripatlas.queries import shared_sql as sql
from tripatlas.schema import KEY_COLUMNS, MEASURE_COLUMNS
from tripatlas.sources.data_folder import DataFolder, unpacked
from tripatlas.sources.index_text import PAIR, TUPLE, RecordFormat, read_index_text
from tripatlas.sources.trip_csv import project_trips
from tripatlas.storage.workspace import generate_output_path


def build_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean trip duration and amount for each weekday, hour and route."""
    return index.build_index(DataFolder(spark, data_dir).trips())


BUILD_INDEX_SQL = f"WITH {sql.BUILT_INDEX_CTE} SELECT {sql.INDEX_COLUMNS} FROM built"


def preview_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten index rows in key order, for inspection before saving."""
    return index.preview_index(build_index(spark, data_dir))


PREVIEW_INDEX_SQL = f"{BUILD_INDEX_SQL} ORDER BY {sql.KEY} LIMIT 10"


def build_index_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a tuple-format index from raw trip files, allowing extra fields."""
    return _build_from_files(spark, data_dir, builds.build_index_from_csv, TUPLE)


BUILD_INDEX_FROM_CSV_SQL = f"""
    WITH {sql.PARSED_LINES_CTE} SELECT {sql.KEY}, {sql.MEANS} FROM body WHERE {sql.EXTRA_FIELDS} GROUP BY ALL"""


def build_index_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a tuple-format index from raw trip files with Spark SQL, allowing unparseable amounts."""
    return _build_from_files(spark, data_dir, builds.build_index_sql, TUPLE)


BUILD_INDEX_SQL_SQL = f"""
    WITH {sql.PARSED_LINES_CTE} SELECT {sql.KEY}, {sql.MEANS} FROM body WHERE {sql.OPTIONAL_AMOUNT} GROUP BY ALL"""


def build_index_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a pair-format index from raw trip files, requiring exactly 17 fields per line."""
    return _build_from_files(spark, data_dir, builds.build_index_pair, PAIR)


BUILD_INDEX_PAIR_SQL = f"""
    WITH {sql.PARSED_LINES_CTE} SELECT {sql.KEY}, {sql.MEANS} FROM body WHERE {sql.EXACT_FIELDS} GROUP BY ALL"""


def rebuild_and_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all three saved indexes from raw files and look up the example requests in each."""
    with unpacked(DataFolder(spark, data_dir).trip_lines()) as input_path:
        return builds.rebuild_and_lookup(
            spark, input_path, generate_output_path(spark, "indexes")
        )


REBUILD_AND_LOOKUP_SQL = f"""
    WITH {sql.PARSED_LINES_CTE}, accepted AS (
        SELECT 'csv' AS builder, * FROM body WHERE {sql.EXTRA_FIELDS}
        UNION ALL SELECT 'sql', * FROM body WHERE {sql.OPTIONAL_AMOUNT}
        UNION ALL SELECT 'pair', * FROM body WHERE {sql.EXACT_FIELDS})
    SELECT builder, {sql.MATCH_COLUMNS} FROM (SELECT builder, {sql.KEY}, {sql.MEANS} FROM accepted GROUP BY ALL)
    WHERE {sql.MIDNIGHT_RIDE} OR {sql.SMALL_HOURS_RIDE}"""


def build_index_elapsed(
    spark: SparkSession, data_dir: str, time_zone: str = "America/New_York"
) -> DataFrame:
    """Build the index using elapsed minutes, so trips that span a DST transition are not off by an hour."""
    return index.build_index(DataFolder(spark, data_dir).trips(), time_zone)


# Uses New York's DST rule in effect since 2007: second Sunday of March to first Sunday of November.
BUILD_INDEX_ELAPSED_SQL = f"""
    WITH {sql.KEYED_TRIPS_CTE}, summers AS (
        SELECT make_timestamp(y, 3, 14 - dayofweek(make_date(y, 3, 14)), 3, 0, 0) AS begins,
               make_timestamp(y, 11, 7 - dayofweek(make_date(y, 11, 7)), 2, 0, 0) AS ends
        FROM range(2007, 2100) AS years(y)),
    standard AS (
        SELECT {sql.KEY}, amount,
               pickup_datetime - to_hours(if(p.begins ISNULL, 0, 1)) AS pickup_datetime,
               dropoff_datetime - to_hours(if(d.begins ISNULL, 0, 1)) AS dropoff_datetime
        FROM keyed
        LEFT JOIN summers p ON keyed.pickup_datetime >= p.begins AND keyed.pickup_datetime < p.ends
        LEFT JOIN summers d ON keyed.dropoff_datetime >= d.begins AND keyed.dropoff_datetime < d.ends)
    SELECT {sql.KEY}, {sql.MEANS} FROM (SELECT *, {sql.DURATION} AS duration FROM standard) GROUP BY ALL"""


def build_index_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index excluding duplicates, non-positive amounts, duration outliers and unknown zones."""
    return index.build_clean_index(DataFolder(spark, data_dir).trips())


BUILD_INDEX_CLEAN_SQL = f"""
    WITH {sql.KEYED_TRIPS_CTE}, kept AS (
        SELECT DISTINCT {sql.TRIP_VALUES}, weekday, hour, duration FROM keyed
        WHERE duration BETWEEN 1 AND 180 AND amount > 0
          AND pickup_id BETWEEN 1 AND 265 AND dropoff_id BETWEEN 1 AND 265)
    SELECT {sql.KEY}, {sql.COUNTED_MEANS} FROM kept GROUP BY ALL"""


def build_index_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index excluding refunds and the charges they cancel."""
    return index.build_net_index(DataFolder(spark, data_dir).trips())


BUILD_INDEX_NET_SQL = f"""
    WITH {sql.KEYED_TRIPS_CTE}, fares AS (
        SELECT {sql.KEY}, pickup_datetime, dropoff_datetime, duration, abs(amount) AS fare,
               sum(if(amount < 0, -1, 1)) AS standing
        FROM keyed GROUP BY ALL HAVING standing > 0)
    SELECT {sql.KEY}, CAST(sum(standing) AS BIGINT) AS trip_count,
           CAST(sum(duration * standing) AS DOUBLE) / trip_count AS average_duration,
           CAST(sum(fare * standing) AS DOUBLE) / trip_count AS average_amount
    FROM fares GROUP BY {sql.KEY}"""


def build_index_quarter_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index in 15-minute buckets, for lookups with an exact departure time."""
    return index.build_minute_index(DataFolder(spark, data_dir).trips())


BUILD_INDEX_QUARTER_HOUR_SQL = f"""
    WITH {sql.KEYED_TRIPS_CTE}
    SELECT {sql.KEY}, CAST(minute(pickup_datetime) // 15 * 15 AS INTEGER) AS start_minute, {sql.COUNTED_MEANS}
    FROM keyed GROUP BY ALL"""


def key_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's index key, duration and amount for downstream analysis."""
    return index.add_trip_keys(DataFolder(spark, data_dir).trips()).select(
        "trip_id", *KEY_COLUMNS, *MEASURE_COLUMNS
    )


KEY_TRIPS_SQL = f"""
    SELECT trip_id, {sql.WEEKDAY} AS weekday, {sql.HOUR} AS hour, pickup_id, dropoff_id,
           {sql.DURATION} AS duration, amount
    FROM trips"""


def average_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-key means directly from the archived trip lines, without intermediate files."""
    return index.average_by_key(
        index.add_trip_keys(project_trips(DataFolder(spark, data_dir).trip_lines()))
    )


AVERAGE_BY_KEY_SQL = BUILD_INDEX_PAIR_SQL


def collect_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each key's durations and amounts into sorted arrays and compute their means."""
    return distributions.collect_values(DataFolder(spark, data_dir).trips())


COLLECT_VALUES_SQL = f"""
    WITH {sql.KEYED_TRIPS_CTE}
    SELECT {sql.KEY}, list_sort(list(duration)) AS durations, list_sort(list(amount)) AS amounts, {sql.MEANS}
    FROM keyed GROUP BY ALL"""


def mean_of_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the index by averaging each key's collected value arrays."""
    return distributions.mean_of_lists(
        distributions.collect_value_pages(DataFolder(spark, data_dir).trips())
    )


MEAN_OF_LISTS_SQL = BUILD_INDEX_SQL


def pickup_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup weekday."""
    trips = DataFolder(spark, data_dir).trips()
    return trips.select(
        "trip_id", clock.weekday_name("pickup_datetime").alias("weekday")
    )


PICKUP_WEEKDAY_SQL = f"SELECT trip_id, {sql.WEEKDAY} AS weekday FROM trips"


def pickup_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup hour as an integer and as the zero-padded string used in saved indexes."""
    hour = clock.hour_of("pickup_datetime")
    trips = DataFolder(spark, data_dir).trips()
    return trips.select(
        "trip_id", hour.alias("hour"), clock.format_hour(hour).alias("hour_text")
    )


PICKUP_HOUR_SQL = f"""
    SELECT trip_id, {sql.HOUR} AS hour, strftime(pickup_datetime, '%H') AS hour_text FROM trips"""


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's duration in whole minutes."""
    minutes = clock.trip_minutes("pickup_datetime", "dropoff_datetime")
    return (
        DataFolder(spark, data_dir).trips().select("trip_id", minutes.alias("duration"))
    )


TRIP_DURATION_SQL = f"SELECT trip_id, {sql.DURATION} AS duration FROM trips"


def column_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the clock functions to ``received_at`` to get each trip's ingestion weekday, hour and lag."""
    trips = DataFolder(spark, data_dir).trips()
    return trips.select(
        "trip_id",
        clock.weekday_name("received_at").alias("received_weekday"),
        clock.hour_of("received_at").alias("received_hour"),
        clock.trip_minutes("dropoff_datetime", "received_at").alias("minutes_to_load"),
    )


COLUMN_FUNCTIONS_SQL = """
    SELECT trip_id, lower(dayname(received_at)) AS received_weekday,
           CAST(hour(received_at) AS INTEGER) AS received_hour,
           CAST(trunc((epoch_us(received_at) - epoch_us(dropoff_datetime)) / 60e6) AS BIGINT) AS minutes_to_load
    FROM trips"""


def sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's weekday, hour and duration using the library's registered SQL functions."""
    register_sql_functions(spark)
    trips = DataFolder(spark, data_dir).trips()
    return trips.selectExpr(
        "trip_id",
        "trip_weekday(pickup_datetime) AS weekday",
        "trip_hour(pickup_datetime) AS hour",
        "trip_minutes(pickup_datetime, dropoff_datetime) AS duration",
    )


SQL_FUNCTIONS_SQL = f"SELECT trip_id, weekday, hour, duration FROM ({KEY_TRIPS_SQL})"


def _build_from_files(
    spark: SparkSession,
    data_dir: str,
    build: Callable[[SparkSession, str, str], None],
    form: RecordFormat,
) -> DataFrame:
    output_path = generate_output_path(spark, f"{form.name}-index")
    with unpacked(DataFolder(spark, data_dir).trip_lines()) as input_path:
        build(spark, input_path, output_path)
    return read_index_text(spark, output_path, form)

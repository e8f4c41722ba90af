"""Data quality audits of the inputs, and coverage and accuracy metrics for the saved index."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripatlas.operators import builders, file_audits, monitoring, trip_quality
from tripatlas.queries import shared_sql as sql
from tripatlas.sources.data_folder import DataFolder
from tripatlas.sources.index_text import PAIR, TUPLE


def audit_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line counts by category, the pickup time range and the total amount for each trip file."""
    return file_audits.audit_trip_files(DataFolder(spark, data_dir).trip_lines())


AUDIT_TRIP_FILES_SQL = f"""
    WITH {sql.PARSED_LINES_CTE}, classed AS (
        SELECT *, CASE WHEN line_text = '' THEN 'empty' WHEN is_header THEN 'header'
                       WHEN {sql.EXACT_FIELDS} THEN 'good' ELSE 'bad' END AS kind
        FROM parsed)
    SELECT file_name, count(*) AS total_lines,
           count(*) FILTER (kind = 'empty') AS empty_lines, count(*) FILTER (kind = 'header') AS header_lines,
           count(*) FILTER (kind = 'good') AS good_lines, count(*) FILTER (kind = 'bad') AS bad_lines,
           min(pickup_datetime) FILTER (kind = 'good') AS first_pickup,
           max(pickup_datetime) FILTER (kind = 'good') AS last_pickup,
           CAST(sum(amount) FILTER (kind = 'good') AS DECIMAL(28, 6)) AS total_amount
    FROM classed GROUP BY file_name"""


def audit_index_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each saved index file for malformed lines, null means, invalid zones and duplicate keys."""
    data = DataFolder(spark, data_dir)
    return file_audits.audit_index_files(
        {form: data.index_lines(form) for form in (TUPLE, PAIR)}
    )


AUDIT_INDEX_FILES_SQL = f"""
    WITH {sql.TUPLE_INDEX_CTE}, {sql.PAIR_INDEX_CTE}, lines AS (
        SELECT 'tuple' AS form, * FROM index_tuple_lines NATURAL LEFT JOIN tuple_all_records
        UNION ALL SELECT 'pair', * FROM index_pair_lines NATURAL LEFT JOIN pair_all_records),
    numbered AS (
        SELECT *, row_number() OVER (
            PARTITION BY form, weekday, hour, zone_digits ORDER BY file_name, line_no) AS occurrence
        FROM lines)
    SELECT form, file_name, count(*) AS total_lines, count(weekday) AS record_lines,
           count(weekday) FILTER (average_duration ISNULL OR average_amount ISNULL) AS null_means,
           count(weekday) FILTER (
               (pickup_id BETWEEN 1 AND 265 AND dropoff_id BETWEEN 1 AND 265) IS NOT TRUE) AS bad_zones,
           count(weekday) FILTER (occurrence > 1) AS repeated_keys
    FROM numbered GROUP BY form, file_name"""


def compare_builders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys where the three builders disagree because they accept different malformed lines."""
    return builders.compare_builders(DataFolder(spark, data_dir).trip_lines())


COMPARE_BUILDERS_SQL = f"""
    WITH {sql.PARSED_LINES_CTE}, usable AS (
        SELECT *, {sql.EXACT_FIELDS} AS in_pair, {sql.EXTRA_FIELDS} AS in_csv FROM body
        WHERE {sql.OPTIONAL_AMOUNT})
    SELECT {sql.KEY}, count(*) FILTER (in_pair) AS pair_trips, count(*) FILTER (in_csv) AS csv_trips,
           count(*) AS sql_trips, avg(duration) FILTER (in_pair) AS pair_duration,
           avg(duration) FILTER (in_csv) AS csv_duration, avg(duration) AS sql_duration,
           avg(amount) FILTER (in_pair) AS pair_amount, avg(amount) FILTER (in_csv) AS csv_amount
    FROM usable GROUP BY ALL HAVING pair_trips <> csv_trips OR csv_trips <> sql_trips"""


def diff_saved_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys where the tuple-format and pair-format indexes differ."""
    data = DataFolder(spark, data_dir)
    return file_audits.diff_indexes(
        data.saved_index(TUPLE), data.saved_index(PAIR), (TUPLE.name, PAIR.name)
    )


DIFF_SAVED_INDEXES_SQL = f"""
    WITH {sql.TUPLE_INDEX_CTE}, {sql.PAIR_INDEX_CTE}
    SELECT {sql.KEY},
           CASE WHEN p.saved ISNULL THEN 'only_tuple' WHEN t.saved ISNULL THEN 'only_pair'
                ELSE 'changed' END AS status,
           t.average_duration AS tuple_duration, t.average_amount AS tuple_amount,
           p.average_duration AS pair_duration, p.average_amount AS pair_amount
    FROM tuple_index t FULL JOIN pair_index p USING ({sql.KEY})
    WHERE t.saved IS DISTINCT FROM p.saved OR t.average_duration IS DISTINCT FROM p.average_duration
       OR t.average_amount IS DISTINCT FROM p.average_amount"""


def trip_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips that would be excluded from the index or distort it, by ingestion date."""
    data = DataFolder(spark, data_dir)
    return trip_quality.trip_quality_by_day(data.trips(), data.zones())


TRIP_QUALITY_BY_DAY_SQL = """
    SELECT CAST(received_at AS DATE) AS received_date, count(*) AS trip_count,
           count(*) FILTER (pickup_datetime ISNULL OR dropoff_datetime ISNULL OR pickup_id ISNULL
                            OR dropoff_id ISNULL OR amount ISNULL) AS incomplete,
           count(*) FILTER (dropoff_datetime < pickup_datetime) AS backward,
           count(*) FILTER (dropoff_datetime > pickup_datetime + INTERVAL 24 HOUR) AS over_a_day,
           count(*) FILTER (amount <= 0) AS not_charged,
           count(*) FILTER ((pickup_id NOTNULL AND p.zone_id ISNULL)
                            OR (dropoff_id NOTNULL AND d.zone_id ISNULL)) AS unknown_zone,
           count(*) FILTER (pickup_datetime > received_at) AS clock_ahead
    FROM trips LEFT JOIN zones p ON p.zone_id = pickup_id LEFT JOIN zones d ON d.zone_id = dropoff_id
    GROUP BY 1"""


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that were ingested more than once and therefore bias the means."""
    return trip_quality.duplicate_trips(DataFolder(spark, data_dir).trips())


DUPLICATE_TRIPS_SQL = f"""
    WITH {sql.KEYED_TRIPS_CTE}
    SELECT min(trip_id) AS first_trip_id, {sql.TRIP_VALUES}, count(*) AS copies,
           max(received_at) AS last_received_at
    FROM keyed GROUP BY ALL HAVING copies > 1"""


def refunded_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the charge it cancels, if any."""
    return trip_quality.refunded_trips(DataFolder(spark, data_dir).trips())


REFUNDED_TRIPS_SQL = f"""
    WITH {sql.KEYED_TRIPS_CTE}, numbered AS (
        SELECT *, abs(amount) AS size, row_number() OVER (PARTITION BY {sql.TRIP_VALUES} ORDER BY trip_id) AS n
        FROM keyed)
    SELECT r.trip_id AS refund_id, c.trip_id AS charge_id, r.amount
    FROM (FROM numbered WHERE amount < 0) r
    LEFT JOIN (FROM numbered WHERE amount > 0) c
    USING (pickup_datetime, dropoff_datetime, pickup_id, dropoff_id, size, n)"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag by dropoff date, to decide how long a rebuild should wait for late data."""
    return trip_quality.late_arrivals(DataFolder(spark, data_dir).trips())


LATE_ARRIVALS_SQL = """
    WITH delays AS (
        SELECT CAST(dropoff_datetime AS DATE) AS dropoff_date,
               CAST(trunc((epoch_us(received_at) - epoch_us(dropoff_datetime)) / 1e6) AS BIGINT) AS delay
        FROM trips WHERE dropoff_datetime NOTNULL)
    SELECT dropoff_date, count(*) AS trip_count, count(*) FILTER (delay > 3600) AS over_an_hour,
           count(*) FILTER (delay > 86400) AS over_a_day,
           list_sort(list(delay))[(count(*) * 99 + 99) // 100] AS p99_delay, max(delay) AS max_delay
    FROM delays GROUP BY dropoff_date"""


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily invalid requests, hits and misses against the saved index."""
    data = DataFolder(spark, data_dir)
    return monitoring.request_coverage(data.saved_index(), data.requests())


REQUEST_COVERAGE_SQL = f"""
    WITH {sql.TUPLE_INDEX_CTE}, {sql.REQUESTS_CTE}
    SELECT CAST(requested_at AS DATE) AS request_date, count(*) AS request_count,
           count(*) FILTER (NOT valid) AS invalid, count(saved) FILTER (valid) AS hits,
           count(*) FILTER (valid AND saved ISNULL) AS misses, hits / nullif(hits + misses, 0) AS hit_rate
    FROM checked LEFT JOIN tuple_index USING ({sql.KEY}) GROUP BY 1"""


def top_missed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most requested keys missing from the saved index."""
    data = DataFolder(spark, data_dir)
    return monitoring.top_missed_keys(data.saved_index(), data.requests())


TOP_MISSED_KEYS_SQL = f"""
    WITH {sql.TUPLE_INDEX_CTE}, {sql.REQUESTS_CTE}
    SELECT {sql.KEY}, count(*) AS request_count,
           CAST(row_number() OVER (ORDER BY count(*) DESC, weekday_number, hour, pickup_id, dropoff_id)
                AS INTEGER) AS place
    FROM asked ANTI JOIN tuple_index USING ({sql.KEY})
    GROUP BY weekday_number, {sql.KEY} QUALIFY place <= 100"""


def index_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-route drift between the saved index and newer trips, to decide whether to rebuild."""
    data = DataFolder(spark, data_dir)
    return monitoring.index_drift(data.saved_index(), data.trips())


INDEX_DRIFT_SQL = f"""
    WITH {sql.KEYED_TRIPS_CTE}, {sql.TUPLE_INDEX_CTE},
    quotes AS (FROM tuple_index WHERE average_duration NOTNULL AND average_amount NOTNULL)
    SELECT pickup_id, dropoff_id, count(*) AS trip_count, count(saved) AS quoted_count,
           avg(duration) FILTER (saved) AS actual_duration, avg(average_duration) AS quoted_duration,
           avg(amount) FILTER (saved) AS actual_amount, avg(average_amount) AS quoted_amount
    FROM keyed LEFT JOIN quotes USING ({sql.KEY}) GROUP BY pickup_id, dropoff_id"""


def index_backtest(
    spark: SparkSession, data_dir: str, cutoff: date = date(2018, 3, 1)
) -> DataFrame:
    """Build an index from trips before ``cutoff`` and report its daily error on the remaining trips."""
    return monitoring.index_backtest(DataFolder(spark, data_dir).trips(), cutoff)


INDEX_BACKTEST_SQL = f"""
    WITH {sql.KEYED_TRIPS_CTE},
    earlier AS (SELECT {sql.KEY}, {sql.MEANS} FROM keyed WHERE pickup_datetime < '2018-03-01' GROUP BY ALL)
    SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS test_count,
           count(average_duration) AS answered_count, avg(abs(duration - average_duration)) AS duration_error,
           avg(abs(amount - average_amount)) AS amount_error
    FROM keyed LEFT JOIN earlier USING ({sql.KEY}) WHERE pickup_datetime >= '2018-03-01' GROUP BY 1"""

"""Queries that ingest raw trip files, end to end or one step at a time."""

from pyspark.sql import DataFrame, SparkSession

from tripatlas.plans import loads
from tripatlas.queries import shared_sql as sql
from tripatlas.schema import LINE_ID_COLUMNS, ROUTE_COLUMNS
from tripatlas.sources import trip_csv
from tripatlas.sources.data_folder import DataFolder, unpack, unpacked
from tripatlas.sources.text_lines import read_lines
from tripatlas.storage.workspace import generate_output_path


def ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw trip files into a typed table so downstream jobs do not have to parse text."""
    with unpacked(DataFolder(spark, data_dir).trip_lines()) as input_path:
        return loads.ingest_trips(
            spark, input_path, generate_output_path(spark, "trips")
        )


INGEST_TRIPS_SQL = f"""
    WITH {sql.PARSED_LINES_CTE} SELECT file_name, line_no, {sql.TRIP_VALUES} FROM body WHERE {sql.EXACT_FIELDS}"""


def quarantine_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected lines and their rejection reasons to a quarantine table for data providers to fix."""
    return loads.quarantine_trip_lines(
        DataFolder(spark, data_dir).trip_lines(),
        generate_output_path(spark, "quarantine"),
    )


QUARANTINE_TRIP_LINES_SQL = f"""
    WITH {sql.PARSED_LINES_CTE}
    SELECT file_name, line_no,
           CASE WHEN field_count <> 17 THEN 'field_count'
                WHEN pickup_datetime ISNULL THEN 'pickup_datetime'
                WHEN dropoff_datetime ISNULL THEN 'dropoff_datetime'
                WHEN pickup_id ISNULL THEN 'pickup_id'
                WHEN dropoff_id ISNULL THEN 'dropoff_id'
                ELSE 'amount' END AS reason,
           line_text
    FROM body WHERE NOT {sql.EXACT_FIELDS}"""


def sample_trip_lines(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Save a 1% sample of valid lines, stratified by weekday and hour, as trip files for trial builds."""
    return loads.save_trip_sample(
        DataFolder(spark, data_dir).trip_lines(),
        generate_output_path(spark, "sample"),
        seed=seed,
    )


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a directory of trip files as numbered lines."""
    return read_lines(spark, unpack(DataFolder(spark, data_dir).trip_lines())).drop(
        "file_path"
    )


SCAN_LINES_SQL = "SELECT file_name, line_no, line_text FROM trip_lines"


def drop_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop each trip file's header line, including repeated headers."""
    return trip_csv.drop_header(DataFolder(spark, data_dir).trip_lines())


DROP_HEADER_SQL = f"WITH {sql.PARSED_LINES_CTE} SELECT file_name, line_no, line_text FROM parsed WHERE NOT is_header"


def drop_blank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop empty trip lines."""
    return trip_csv.drop_blank_lines(DataFolder(spark, data_dir).trip_lines())


DROP_BLANK_LINES_SQL = f"{SCAN_LINES_SQL} WHERE line_text <> ''"


def filter_field_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip lines that have exactly 17 fields."""
    return trip_csv.filter_field_count(DataFolder(spark, data_dir).trip_lines())


FILTER_FIELD_COUNT_SQL = (
    f"{SCAN_LINES_SQL} WHERE len(string_split(line_text, ',')) = 17"
)


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's field count and the raw text of the five extracted fields."""
    return trip_csv.extract_fields(DataFolder(spark, data_dir).trip_lines()).drop(
        "line_text"
    )


SPLIT_FIELDS_SQL = f"""
    WITH {sql.PARSED_LINES_CTE}
    SELECT file_name, line_no, CAST(field_count AS INTEGER) AS field_count,
           fields[2] AS pickup_datetime_text, fields[3] AS dropoff_datetime_text,
           fields[8] AS pickup_id_text, fields[9] AS dropoff_id_text, fields[17] AS amount_text
    FROM parsed"""


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's pickup and dropoff timestamps, returning null for malformed or invalid values."""
    parsed = trip_csv.parse_lines(DataFolder(spark, data_dir).trip_lines())
    return parsed.select(*LINE_ID_COLUMNS, "pickup_datetime", "dropoff_datetime")


PARSE_TIMESTAMPS_SQL = f"""
    WITH {sql.PARSED_LINES_CTE} SELECT file_name, line_no, pickup_datetime, dropoff_datetime FROM parsed"""


def cast_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each line's zone IDs and amount to numbers, returning null for non-numeric values."""
    return trip_csv.parse_lines(DataFolder(spark, data_dir).trip_lines()).select(
        *LINE_ID_COLUMNS, *ROUTE_COLUMNS, "amount"
    )


CAST_NUMBERS_SQL = f"WITH {sql.PARSED_LINES_CTE} SELECT file_name, line_no, pickup_id, dropoff_id, amount FROM parsed"


def project_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived lines into typed trips, without intermediate files."""
    return trip_csv.project_trips(DataFolder(spark, data_dir).trip_lines())


PROJECT_TRIPS_SQL = INGEST_TRIPS_SQL

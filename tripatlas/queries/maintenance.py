"""Index maintenance queries: overwrite, incremental merge, upsert, retraction and backfill."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripatlas.functions.clock import in_months
from tripatlas.operators.index import build_index
from tripatlas.plans.backfill import MonthlyIndex
from tripatlas.plans.maintenance import (
    IncrementalIndex,
    RefreshableIndex,
    RetractableIndex,
)
from tripatlas.queries import shared_sql as sql
from tripatlas.sources.data_folder import DataFolder
from tripatlas.sources.tables import read_index_table, write_index_table
from tripatlas.storage.workspace import generate_output_path


def overwrite_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the saved index to a table, then overwrite it with an index built from the trips."""
    data = DataFolder(spark, data_dir)
    path = generate_output_path(spark, "index-table")
    write_index_table(data.index_records(), path)
    write_index_table(build_index(data.trips()), path, replace=True)
    return read_index_table(spark, path)


OVERWRITE_INDEX_SQL = (
    f"WITH {sql.BUILT_INDEX_CTE} SELECT {sql.INDEX_COLUMNS} FROM built"
)


def merge_index_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge trips into an index by ingestion month, then replay the last batch to show idempotency."""
    trips = DataFolder(spark, data_dir).trips()
    index = IncrementalIndex(spark, generate_output_path(spark, "incremental-index"))
    if merged_months := index.merge_by_month(trips):
        index.merge(
            merged_months[-1],
            trips.filter(in_months("received_at", merged_months[-1:])),
        )
    return index.read()


MERGE_INDEX_INCREMENT_SQL = f"""
    WITH {sql.KEYED_TRIPS_CTE}
    SELECT {sql.KEY}, {sql.COUNTED_MEANS}, strftime(max(received_at), '%Y-%m') AS last_batch
    FROM keyed GROUP BY ALL"""


def upsert_saved_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert per-key trip means into the saved index, leaving keys with no new trips unchanged."""
    data = DataFolder(spark, data_dir)
    index = RefreshableIndex(spark, generate_output_path(spark, "refreshable-index"))
    index.store(data.saved_index())
    index.refresh(data.trips())
    return index.read()


UPSERT_SAVED_INDEX_SQL = f"""
    WITH {sql.BUILT_INDEX_CTE}, {sql.TUPLE_INDEX_CTE}
    SELECT {sql.KEY}, built.average_duration, built.average_amount, if(saved, 'updated', 'inserted') AS outcome
    FROM built LEFT JOIN tuple_index USING ({sql.KEY})
    UNION ALL SELECT {sql.INDEX_COLUMNS}, 'kept' FROM tuple_index ANTI JOIN built USING ({sql.KEY})"""


def retract_trip_files(
    spark: SparkSession, data_dir: str, name_part: str = "2018-02"
) -> DataFrame:
    """Build the index from all trip files, then retract those whose name contains ``name_part``."""
    lines = DataFolder(spark, data_dir).trip_lines()
    index = RetractableIndex(spark, generate_output_path(spark, "retractable-index"))
    index.build(lines)
    return index.retract(lines.filter(col("file_name").contains(name_part)))


RETRACT_TRIP_FILES_SQL = f"""
    WITH {sql.PARSED_LINES_CTE}, good AS (
        SELECT *, contains(file_name, '2018-02') AS withdrawn FROM body WHERE {sql.EXACT_FIELDS}),
    remaining AS (SELECT {sql.KEY}, {sql.MEANS} FROM good WHERE NOT withdrawn GROUP BY ALL)
    SELECT {sql.KEY}, count(*) FILTER (withdrawn) AS removed_count,
           count(*) FILTER (NOT withdrawn) AS trip_count, average_duration, average_amount
    FROM good LEFT JOIN remaining USING ({sql.KEY}) GROUP BY ALL"""


def backfill_monthly_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a resumable backfill over the full trip history, storing one index per pickup month."""
    index = MonthlyIndex(spark, generate_output_path(spark, "monthly-index"))
    index.backfill(DataFolder(spark, data_dir).trips())
    return index.read()


BACKFILL_MONTHLY_INDEX_SQL = f"""
    WITH {sql.KEYED_TRIPS_CTE}
    SELECT strftime(pickup_datetime, '%Y-%m') AS pickup_month, {sql.KEY}, {sql.COUNTED_MEANS}
    FROM keyed GROUP BY ALL"""

"""Approximate queries and membership filters based on sketches."""

from pyspark.sql import DataFrame, SparkSession

from tripatlas.operators import sketches
from tripatlas.queries import shared_sql as sql
from tripatlas.sources.data_folder import DataFolder
from tripatlas.sources.tables import write_table
from tripatlas.storage.workspace import generate_output_path


def approx_route_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each route's median and tail durations using fixed memory per route."""
    return sketches.approx_route_percentiles(DataFolder(spark, data_dir).trips())


def approx_index_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative number of distinct keys and routes by month, without building the index."""
    return sketches.approx_index_size(DataFolder(spark, data_dir).trips())


def approx_hot_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most requested keys, as candidates for caching, without counting every key."""
    return sketches.approx_hot_requests(DataFolder(spark, data_dir).requests())


def screen_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a stored key bitmap to identify requested keys that are definitely absent from the saved index."""
    data = DataFolder(spark, data_dir)
    key_bitmap = write_table(
        sketches.build_key_bitmap(data.index_records()),
        generate_output_path(spark, "key-bitmap"),
    )
    return sketches.screen_requests(key_bitmap, data.requests())


SCREEN_REQUESTS_SQL = f"""
    WITH {sql.TUPLE_INDEX_CTE}, {sql.REQUESTS_CTE}
    SELECT DISTINCT {sql.KEY}, saved NOTNULL AS maybe_saved FROM asked LEFT JOIN tuple_index USING ({sql.KEY})"""

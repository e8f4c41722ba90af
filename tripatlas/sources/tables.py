"""Readers and writers for Parquet tables. Reads always use an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from tripatlas.schema import INDEX_SCHEMA, KEY_COLUMNS, MEAN_COLUMNS, ROUTE_COLUMNS
from tripatlas.storage.files import publishing, resolve_readable_path


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file, directory or glob."""
    return spark.read.schema(schema).parquet(resolve_readable_path(spark, path))


def read_stream(
    spark: SparkSession, path: str, schema: str, max_batch_bytes: int = 256 << 30
) -> DataFrame:
    """Stream Parquet files from a directory or glob.

    A backlog is processed in micro-batches of ``max_batch_bytes``, which limits the work lost if the query stops.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(path)
    )


def write_table(df: DataFrame, path: str, *, replace: bool = False) -> DataFrame:
    """Write ``df`` as a Parquet table and return a DataFrame that reads it back."""
    spark = df.sparkSession
    with publishing(spark, path, replace=replace) as output_dir:
        df.write.parquet(output_dir)
    return spark.read.schema(df.schema).parquet(path)


def write_index_table(index: DataFrame, path: str, *, replace: bool = False) -> None:
    """Write an index for lookups, partitioned by weekday and sorted by route to enable data skipping.

    Fails if an index already exists, unless ``replace`` is set. In that case the whole table is overwritten,
    including weekday partitions that are absent from the new index.
    """
    clustered = (
        index.select(*KEY_COLUMNS, *MEAN_COLUMNS)
        .hint("rebalance", "weekday")
        .sortWithinPartitions("weekday", *ROUTE_COLUMNS, "hour")
    )
    with publishing(index.sparkSession, path, replace=replace) as output_dir:
        clustered.write.partitionBy("weekday").parquet(output_dir)


def read_index_table(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, INDEX_SCHEMA).select(*KEY_COLUMNS, *MEAN_COLUMNS)

"""Streaming deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. The query must run in update mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation combines them
    map-side first. The current timestamp is fixed per batch, even on replay, so a row is new if and only if all
    its occurrences so far have the same batch timestamp.
    """
    timestamped_df = stream.withColumn("batch_time", current_timestamp())
    flagged_df = timestamped_df.groupBy(*stream.columns).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return flagged_df.filter("is_new").drop("is_new")

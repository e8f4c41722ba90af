"""Stratified sampling of raw trip lines for trial builds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from tripatlas.functions.columns import deterministic_uniform, integer_divide
from tripatlas.operators.index import add_trip_keys
from tripatlas.scaling.ordered import take_top_n_per_group
from tripatlas.schema import LINE_ID_COLUMNS, TIME_SLOT_COLUMNS
from tripatlas.sources.trip_csv import EXACT_FIELDS, parse_data_lines

# Approximate number of tasks used to sort the sample for one weekday and hour.
_BLOCKS_PER_SAMPLE = 32


def sample_trip_lines(lines: DataFrame, one_in: int = 100, seed: int = 0) -> DataFrame:
    """Sample one in ``one_in`` valid lines, rounded up, from each pick-up weekday and hour.

    Lines are ranked by a pseudorandom value derived from the seed and their file position, lowest first. The sample
    is deterministic for a seed, regardless of partitioning or retries. ``draw_no`` is the rank within each stratum.
    """
    if one_in < 1:
        raise ValueError(f"one_in must be at least 1, not {one_in}")
    valid_lines = add_trip_keys(
        parse_data_lines(lines).filter(EXACT_FIELDS.fault().isNull())
    )
    sampled_lines = take_top_n_per_group(
        valid_lines.select(
            *TIME_SLOT_COLUMNS,
            *LINE_ID_COLUMNS,
            "line_text",
            deterministic_uniform(seed, *LINE_ID_COLUMNS).alias("lot"),
        ),
        group=TIME_SLOT_COLUMNS,
        order=["lot", *LINE_ID_COLUMNS],
        block=floor(col("lot") * one_in * _BLOCKS_PER_SAMPLE),
        quota=lambda group_size: integer_divide(group_size + one_in - 1, one_in),
    )
    return sampled_lines.select(
        *TIME_SLOT_COLUMNS,
        col("position").alias("draw_no"),
        *LINE_ID_COLUMNS,
        "line_text",
    )

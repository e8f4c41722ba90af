"""Running totals, row numbers and exact percentiles for groups too large for one task.

A window function shuffles a whole group to one task. Here each group is split into *blocks*: ranges of its sort
order, defined by an expression that is non-decreasing in that order. One window runs over a group's block
subtotals and another within each block, so no task ever sorts a whole group.

The input is read more than once and must be deterministic. Group columns must not be null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exists,
    floor,
    lit,
    row_number,
    shiftright,
    when,
)

from tripatlas.functions.columns import signed_log, integer_divide
from tripatlas.scaling.joins import LookupTable, flag_skewed_keys
from tripatlas.session import HOT_KEY_ROWS

# Percentile blocks are log-scaled, each about 6% wide, so fewer than 1,500 cover the whole bigint range.
_BLOCKS_PER_LOG_UNIT = 16


def id_block(id_column: str) -> Column:
    """Bucket a unique ID column into blocks of 65,536 consecutive IDs, and so of at most that many rows."""
    return shiftright(id_column, 16)


def compute_running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: str | Sequence[str],
    block: Column,
    columns: Sequence[str],
    merge_ties: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Replace each of ``columns`` with its cumulative sum within the group, including the current row.

    ``order`` must be unique within a group, unless ``merge_ties`` can aggregate tied rows. Ties are summed in
    arbitrary order and are merged only in blocks too large for one task. Only hot groups are split into blocks.
    """
    with_blocks = flag_skewed_keys(df, group).withColumn(
        "_block", when(col("is_hot"), block)
    )
    block_key = [*group, "_block"]
    sums = (F.sum(name).alias(name) for name in columns)
    subtotals = (
        with_blocks.filter("is_hot")
        .groupBy(*block_key)
        .agg(count("*").alias("_size"), *sums)
    )
    preceding_sums = (
        _sum_preceding_blocks(name, group).alias(f"_before_{name}") for name in columns
    )
    offsets = LookupTable.of(
        subtotals.select(*block_key, "_size", *preceding_sums), block_key
    )
    if merge_ties:
        with_blocks = _transform_oversized_blocks(with_blocks, offsets, merge_ties)
    block_window = _cumulative_window(
        block_key, [order] if isinstance(order, str) else order
    )
    totals = {
        name: coalesce(f"_before_{name}", lit(0)) + F.sum(name).over(block_window)
        for name in columns
    }
    return offsets.join_to(with_blocks, "left").withColumns(totals).select(df.columns)


def take_top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    block: Column,
    quota: Callable[[Column], Column],
) -> DataFrame:
    """Return the first ``quota(group size)`` rows of each group, with a 1-based ``position`` column.

    Blocks that start beyond the quota are pruned before any row is shuffled or sorted.
    """
    df = df.withColumn("_block", block)
    blocks = LookupTable.of(
        _compute_block_offsets(df, group, count("*"))
        .select(*group, "_block", "_before", quota(col("_total")).alias("_quota"))
        .filter(col("_before") < col("_quota")),
        [*group, "_block"],
    )
    # The join implies this filter, but an explicit predicate can be pushed down ahead of upstream work.
    (last_block,) = blocks.rows.agg(F.max("_block")).first()
    position = col("_before") + row_number().over(
        _cumulative_window([*group, "_block"], order)
    )
    return (
        blocks.join_to(df.filter(col("_block") <= lit(last_block)))
        .withColumn("position", position)
        .filter(col("position") <= col("_quota"))
        .drop("_block", "_before", "_quota")
    )


def percentile_rank(size: Column, percent: int) -> Column:
    """Return the 1-based nearest rank of a percentile among ``size`` values: ``ceil(size * percent / 100)``."""
    return integer_divide(size * percent + 99, 100)


def compute_exact_percentiles(
    histogram: DataFrame, group: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return each group's ``value_count`` and its exact, uninterpolated percentiles as ``p<percent>`` columns.

    ``histogram`` has one row per group and distinct ``value``, with the ``count`` of that value. Only the
    blocks that contain a requested rank are sorted.
    """
    histogram = histogram.withColumn(
        "_block", floor(signed_log("value") * _BLOCKS_PER_LOG_UNIT)
    )
    ranks = {percent: percentile_rank(col("_total"), percent) for percent in percents}
    blocks = _compute_block_offsets(histogram, group, F.sum("count")).filter(
        exists(
            array(*ranks.values()),
            lambda rank: (rank - col("_before")).between(1, col("_size")),
        )
    )
    cumulative_count = col("_before") + F.sum("count").over(
        _cumulative_window([*group, "_block"], ["value"])
    )
    return (
        histogram.join(blocks, [*group, "_block"])
        .withColumn("_reached", cumulative_count)
        .groupBy(*group)
        .agg(
            F.max("_total").alias("value_count"),
            *(
                F.min(when(col("_reached") >= rank, col("value"))).alias(f"p{percent}")
                for percent, rank in ranks.items()
            ),
        )
    )


def _transform_oversized_blocks(
    df: DataFrame, blocks: LookupTable, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the rows of blocks whose ``_size`` exceeds the hot key threshold."""
    is_oversized = col("_size") > HOT_KEY_ROWS.get(df.sparkSession)
    oversized = LookupTable.of(
        blocks.rows.filter(is_oversized).select(*blocks.key), blocks.key
    )
    if not oversized.size_bytes:
        return df
    return oversized.join_to(df, "left_anti").unionByName(
        transform(oversized.join_to(df, "left_semi"))
    )


def _compute_block_offsets(
    df: DataFrame, group: Sequence[str], size: Column
) -> DataFrame:
    """Return each block's ``_size``, its offset within the group (``_before``) and the group's ``_total``."""
    group_window = _cumulative_window(group, ["_block"]).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_sizes = df.groupBy(*group, "_block").agg(size.alias("_size"))
    return block_sizes.withColumns(
        {
            "_before": _sum_preceding_blocks("_size", group),
            "_total": F.sum("_size").over(group_window),
        }
    )


def _sum_preceding_blocks(subtotal: str, group: Sequence[str]) -> Column:
    return F.sum(subtotal).over(_cumulative_window(group, ["_block"])) - col(subtotal)


def _cumulative_window(partition: Sequence[str], order: Sequence[str]) -> WindowSpec:
    window = Window.partitionBy(*partition).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

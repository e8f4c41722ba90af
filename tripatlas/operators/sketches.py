"""Sketches and bitmaps used as low-cost alternatives to exact counts, sorts and lookups."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    trunc,
    xxhash64,
)

from tripatlas.functions.clock import hour_of_week, month_name, split_hour_of_week
from tripatlas.functions.columns import route_in_range, integer_divide
from tripatlas.operators.index import get_indexable_trips
from tripatlas.operators.requests import requested_keys, filter_valid_requests
from tripatlas.schema import MIN_ZONE_ID, KEY_COLUMNS, MAX_ZONE_ID, ROUTE_COLUMNS

_ZONE_COUNT = MAX_ZONE_ID - MIN_ZONE_ID + 1
# 2^16 HyperLogLog registers take 32 KB and give a standard error of 0.4%.
_REGISTER_BITS = 16
# Per-task frequency sketches are merged in this many groups before the final merge.
_MERGE_GROUPS = 256


def approx_route_percentiles(trips: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate each route's p50, p90 and p99 duration, with a relative rank error of at most ``1 / accuracy``."""
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "duration", [percentile / 100 for percentile in percentiles], accuracy
    )
    route_stats = (
        get_indexable_trips(trips)
        .groupBy(*ROUTE_COLUMNS)
        .agg(count("*").alias("trip_count"), estimates.alias("at"))
    )
    columns = (
        col("at")[position].alias(f"p{percentile}_duration")
        for position, percentile in enumerate(percentiles)
    )
    return route_stats.select(*ROUTE_COLUMNS, "trip_count", *columns)


def approx_index_size(trips: DataFrame) -> DataFrame:
    """Estimate the distinct keys and routes per month, and the cumulative distinct keys through that month."""

    def build_hll_sketch(columns: tuple[str, ...]) -> Column:
        return hll_sketch_agg(xxhash64(*columns), _REGISTER_BITS)

    monthly_sketches = (
        get_indexable_trips(trips)
        .groupBy(trunc(col("pickup_datetime").cast("date"), "month").alias("month"))
        .agg(
            count("*").alias("trip_count"),
            build_hll_sketch(KEY_COLUMNS).alias("keys"),
            build_hll_sketch(ROUTE_COLUMNS).alias("routes"),
        )
    )
    # This window is unpartitioned, but processes only one sketch per calendar month regardless of trip volume.
    cumulative_sketch = hll_union_agg("keys").over(Window.orderBy("month"))
    return monthly_sketches.select(
        month_name("month").alias("pickup_month"),
        "trip_count",
        hll_sketch_estimate("keys").alias("month_keys"),
        hll_sketch_estimate("routes").alias("month_routes"),
        hll_sketch_estimate(cumulative_sketch).alias("keys_so_far"),
    )


def approx_hot_requests(requests: DataFrame, min_share: float = 1 / 2000) -> DataFrame:
    """Find hot keys with at least ``min_share`` of the valid request rows, in a single pass with fixed memory.

    Keys below half that share are never reported, and the count error is at most a quarter of that share.
    """
    # A frequent-items sketch with m entries has a count error of at most 3.5 / m times its row count.
    sketch_size = math.ceil(3.5 / (min_share / 4))
    max_candidates = math.ceil(2 / min_share)
    partial_sketches = (
        filter_valid_requests(requests)
        .select(
            encode_key().alias("key"),
            (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            count("*").alias("rows"),
            call_function(
                "approx_top_k_accumulate", col("key"), lit(sketch_size)
            ).alias("sketch"),
        )
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(sketch_size)
    )
    # Group by a constant because an ungrouped merge fails when a task has no sketch to merge.
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(F.sum("rows").alias("rows"), merged_sketch.alias("sketch"))
        .select(
            "rows",
            inline(
                call_function(
                    "approx_top_k_estimate", col("sketch"), lit(max_candidates)
                )
            ),
        )
        .filter(col("count") >= col("rows") * min_share * 0.75)
        .select(*_decode_key(col("item")), col("count").alias("estimated_count"))
    )


def build_key_bitmap(index: DataFrame) -> DataFrame:
    """Build a sparse bitmap of the index's keys, with one row of 64 ``bits`` per non-zero ``word``.

    Each possible valid request key maps to one bit: at most 184,341 words, or 1.5 MB. For a large
    index this is smaller than a Bloom filter, and it has no false positives.
    """
    word_index, bit_mask = _bitmap_position()
    return (
        index.filter(route_in_range())
        .groupBy(word_index.alias("word"))
        .agg(bit_or(bit_mask).alias("bits"))
    )


def screen_requests(bitmap: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each requested key with a ``maybe_saved`` flag, using only the bitmap from ``build_key_bitmap``."""
    return flag_keys_in_bitmap(bitmap, requested_keys(requests), "maybe_saved")


def flag_keys_in_bitmap(
    bitmap: DataFrame, df: DataFrame, flag_column: str
) -> DataFrame:
    """Add a column flagging whether each row's key is in a ``build_key_bitmap`` result. Zone IDs must be in range."""
    word_index, bit_mask = _bitmap_position()
    is_set = coalesce("bits", lit(0)).bitwiseAND(bit_mask) != 0
    # The valid key space bounds the bitmap's size, so it is always safe to broadcast.
    joined = df.withColumn("word", word_index).join(broadcast(bitmap), "word", "left")
    return joined.select(*df.columns, is_set.alias(flag_column))


def encode_key() -> Column:
    """Encode a valid request key as a dense, zero-based integer."""
    pickup, dropoff = (col(zone) - MIN_ZONE_ID for zone in ROUTE_COLUMNS)
    return (hour_of_week() * _ZONE_COUNT + pickup) * _ZONE_COUNT + dropoff


def _decode_key(encoded_key: Column) -> list[Column]:
    return [
        *split_hour_of_week(integer_divide(encoded_key, _ZONE_COUNT * _ZONE_COUNT)),
        (integer_divide(encoded_key, _ZONE_COUNT) % _ZONE_COUNT + MIN_ZONE_ID).alias(
            "pickup_id"
        ),
        (encoded_key % _ZONE_COUNT + MIN_ZONE_ID).alias("dropoff_id"),
    ]


def _bitmap_position() -> tuple[Column, Column]:
    encoded_key = encode_key()
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), (encoded_key % 64).cast("int")
    )
    return integer_divide(encoded_key, 64), bit_mask

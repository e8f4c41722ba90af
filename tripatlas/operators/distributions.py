"""Distributions of trip measures: value lists, spread, percentiles and outliers.

Lists and percentiles need each group's values sorted. Groups are counted first to detect skew. Non-skewed
groups are collected and sorted directly; hot groups are aggregated to counts per distinct value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    element_at,
    flatten,
    size,
    sort_array,
    stddev_samp,
    struct,
    transform,
    when,
)

from tripatlas.functions.totals import mean, mean_columns, sum_of_list, trip_totals
from tripatlas.operators.index import get_indexable_trips
from tripatlas.scaling.joins import LookupTable, flag_skewed_keys
from tripatlas.scaling.ordered import (
    compute_exact_percentiles,
    id_block,
    percentile_rank,
)
from tripatlas.schema import AMOUNT_TYPE, KEY_COLUMNS, MEASURE_COLUMNS, ROUTE_COLUMNS
from tripatlas.storage.workspace import materialize

_MEASURE_TYPES = {"duration": "bigint", "amount": AMOUNT_TYPE}


def value_counts(
    trips: DataFrame, group_cols: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Count the occurrences of each ``value`` per group and ``measure`` (duration or amount).

    Contains the same information as ``collect_values``, but rows stay small regardless of group size.
    """
    return _count_values(get_indexable_trips(trips), group_cols)


def collect_values(trips: DataFrame) -> DataFrame:
    """Return each key's sorted ``durations`` and ``amounts``, with one element per trip, and their means.

    For hot keys, only the distinct values and their counts are shuffled and sorted; they are expanded to full
    length as the output row is written. That row must still fit Spark's 2 GB limit, which allows about 100
    million trips for one key. Use ``value_counts`` beyond that.
    """
    non_skewed, skewed = _split_hot_groups(trips, KEY_COLUMNS)
    value_lists = _collect_sorted_lists(non_skewed, KEY_COLUMNS).unionByName(
        _lists_from_counts(_count_values(skewed, KEY_COLUMNS), KEY_COLUMNS)
    )
    return value_lists.select(*KEY_COLUMNS, "durations", "amounts", *mean_columns())


def collect_value_pages(trips: DataFrame) -> DataFrame:
    """Collect sorted ``durations`` and ``amounts`` per key and ``page`` of trip IDs, to bound list size."""
    paged_trips = get_indexable_trips(trips).withColumn("page", id_block("trip_id"))
    return _collect_sorted_lists(paged_trips, [*KEY_COLUMNS, "page"]).select(
        *KEY_COLUMNS, "page", "durations", "amounts"
    )


def mean_of_lists(value_lists: DataFrame) -> DataFrame:
    """Build the index by averaging each key's ``durations`` and ``amounts`` lists, which may span multiple rows."""
    list_means = {
        f"average_{name}": mean(F.sum(sum_of_list(f"{name}s")), F.sum(size(f"{name}s")))
        for name in MEASURE_COLUMNS
    }
    return value_lists.groupBy(*KEY_COLUMNS).agg(
        *(column.alias(name) for name, column in list_means.items())
    )


def index_spread(trips: DataFrame) -> DataFrame:
    """Compute each key's trip count and the mean, min, max and sample standard deviation of both measures."""
    statistics = {"min": F.min, "max": F.max, "stddev": _standard_deviation}
    spread_cols = {
        f"{name}_{measure}": agg_func(measure)
        for measure in MEASURE_COLUMNS
        for name, agg_func in statistics.items()
    }
    return (
        get_indexable_trips(trips)
        .groupBy(*KEY_COLUMNS)
        .agg(
            *trip_totals(),
            *(column.alias(name) for name, column in spread_cols.items()),
        )
        .select(*KEY_COLUMNS, "trip_count", *mean_columns(), *spread_cols)
    )


def measure_percentiles(
    trips: DataFrame,
    group_cols: Sequence[str] = KEY_COLUMNS,
    percentiles: Sequence[int] = (50, 90),
) -> DataFrame:
    """Compute each group's ``trip_count`` and exact percentiles, as ``p<N>_duration`` and ``p<N>_amount``."""
    non_skewed, skewed = _split_hot_groups(trips, group_cols)
    percentile_cols = (
        element_at(
            f"{measure}s", percentile_rank(col("trip_count"), percentile).cast("int")
        )
        for measure in MEASURE_COLUMNS
        for percentile in percentiles
    )
    non_skewed_percentiles = _collect_sorted_lists(non_skewed, group_cols).select(
        *group_cols, "trip_count", *percentile_cols
    )
    return _percentiles_from_counts(
        _count_values(skewed, group_cols), group_cols, percentiles
    ).union(non_skewed_percentiles)


def trip_outliers(
    trips: DataFrame, min_trips: int = 10, iqr_multiplier: int = 3
) -> DataFrame:
    """Return trips whose duration or amount is more than ``iqr_multiplier`` IQRs outside their route's quartiles.

    Routes with fewer than ``min_trips`` trips are skipped. The trips are scanned twice: once to build
    per-route histograms, and once to compare each trip with its route's quartiles.
    """
    route_stats = _percentiles_from_counts(
        materialize(value_counts(trips, ROUTE_COLUMNS)), ROUTE_COLUMNS, (25, 75)
    )
    quartiles = LookupTable.of(
        route_stats.filter(col("trip_count") >= min_trips), ROUTE_COLUMNS
    )

    def is_outlier(measure: str) -> Column:
        q1 = col(f"p25_{measure}")
        q3 = col(f"p75_{measure}")
        margin = (q3 - q1) * iqr_multiplier
        return (~col(measure).between(q1 - margin, q3 + margin)).alias(f"far_{measure}")

    return (
        quartiles.join_to(
            get_indexable_trips(trips),
            sizes=quartiles.rows.withColumnRenamed("trip_count", "count"),
        )
        .select(
            "trip_id",
            *ROUTE_COLUMNS,
            *MEASURE_COLUMNS,
            *map(is_outlier, MEASURE_COLUMNS),
        )
        .filter(col("far_duration") | col("far_amount"))
    )


def _standard_deviation(measure: str) -> Column:
    """Compute the sample stddev, forcing 0 for identical values to avoid rounding error from partial aggregates."""
    return when((count("*") > 1) & (F.min(measure) == F.max(measure)), 0.0).otherwise(
        stddev_samp(measure)
    )


def _percentiles_from_counts(
    counts: DataFrame, group_cols: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute the same result as ``measure_percentiles`` from the output of ``_count_values``."""
    pivoted_cols = (
        F.max(_when_measure(measure, col(f"p{percentile}")))
        .cast(data_type)
        .alias(f"p{percentile}_{measure}")
        for measure, data_type in _MEASURE_TYPES.items()
        for percentile in percentiles
    )
    percentiles_by_measure = compute_exact_percentiles(
        counts, [*group_cols, "measure"], percentiles
    )
    return percentiles_by_measure.groupBy(*group_cols).agg(
        F.max("value_count").alias("trip_count"), *pivoted_cols
    )


def _split_hot_groups(
    trips: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the indexable trips into non-skewed and skewed (hot) groups."""
    flagged_trips = flag_skewed_keys(get_indexable_trips(trips), group_cols)
    return flagged_trips.filter(~col("is_hot")), flagged_trips.filter("is_hot")


def _collect_sorted_lists(
    keyed_trips: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    list_cols = (
        sort_array(collect_list(name)).alias(f"{name}s") for name in MEASURE_COLUMNS
    )
    # Partial aggregation does not reduce shuffle size for collect_list, so repartition the raw rows first.
    return (
        keyed_trips.repartition(*group_cols)
        .groupBy(*group_cols)
        .agg(*trip_totals(), *list_cols)
    )


def _lists_from_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the same result as ``_collect_sorted_lists`` from the output of ``_count_values``."""
    aggregates = [F.sum(_when_measure("duration", col("count"))).alias("trip_count")]
    for measure, data_type in _MEASURE_TYPES.items():
        value = col("value").cast(data_type)
        runs = sort_array(
            collect_list(_when_measure(measure, struct(value.alias("value"), "count")))
        )
        expanded_runs = transform(
            runs, lambda run: array_repeat(run["value"], run["count"].cast("int"))
        )
        aggregates += [
            flatten(expanded_runs).alias(f"{measure}s"),
            F.sum(_when_measure(measure, value * col("count"))).alias(f"{measure}_sum"),
        ]
    return counts.groupBy(*group_cols).agg(*aggregates)


def _count_values(keyed_trips: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    measures = keyed_trips.select(
        *group_cols, col("duration").cast(AMOUNT_TYPE), "amount"
    )
    unpivoted = measures.unpivot(
        list(group_cols), list(MEASURE_COLUMNS), "measure", "value"
    )
    return unpivoted.groupBy(*group_cols, "measure", "value").count()


def _when_measure(measure: str, column: Column) -> Column:
    return when(col("measure") == measure, column)

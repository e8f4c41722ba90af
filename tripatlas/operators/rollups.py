"""Index rollups at other spatial and temporal grains. Means come from summed totals to avoid averaging averages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, first, grouping_id, unix_date, when

from tripatlas.functions.clock import week_start
from tripatlas.functions.columns import coalesce_zero
from tripatlas.functions.totals import TOTALS, summed_totals
from tripatlas.operators.index import totals_to_means, aggregate_totals
from tripatlas.operators.zones import DISTRICT_COLUMNS, attach_districts
from tripatlas.schema import KEY_COLUMNS, ROUTE_COLUMNS, TIME_SLOT_COLUMNS

# Grouping columns for each grain.
GRAINS = {
    "key": KEY_COLUMNS,
    "route_weekday": ("weekday", *ROUTE_COLUMNS),
    "route_hour": ("hour", *ROUTE_COLUMNS),
    "route": ROUTE_COLUMNS,
    "weekday_hour": TIME_SLOT_COLUMNS,
    "all": (),
}


def index_rollup(trips: DataFrame) -> DataFrame:
    """Build the index at every grain in ``GRAINS``, with nulls in the rolled-up columns.

    The grouping sets expand pre-aggregated per-key totals rather than individual trips.
    """
    # Spark's grouping ID has one bit per key column, set when that column is rolled up.
    grain = coalesce(
        *(
            when(
                grouping_id()
                == int(
                    "".join(
                        "0" if column in grain_columns else "1"
                        for column in KEY_COLUMNS
                    ),
                    2,
                ),
                name,
            )
            for name, grain_columns in GRAINS.items()
        )
    )
    grouped = aggregate_totals(trips).groupingSets(
        [list(grain_columns) for grain_columns in GRAINS.values()], *KEY_COLUMNS
    )
    return totals_to_means(
        grouped.agg(grain.alias("grain"), *summed_totals()).select(
            "grain", *KEY_COLUMNS, *TOTALS
        )
    )


def district_index(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the index by district instead of by zone."""
    return totals_to_means(
        aggregate_totals(
            attach_districts(trips, zones), [*TIME_SLOT_COLUMNS, *DISTRICT_COLUMNS]
        )
    )


def rolling_index(trips: DataFrame, weeks: int = 4) -> DataFrame:
    """Compute the count and means over a trailing window of ``weeks`` calendar weeks, per key and week with trips."""
    if weeks < 1:
        raise ValueError(f"weeks must be at least 1, not {weeks}")
    trailing_window = (
        Window.partitionBy(*KEY_COLUMNS)
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * (weeks - 1), 0)
    )
    weekly = aggregate_totals(
        trips, [week_start("pickup_datetime").alias("week_start"), *KEY_COLUMNS]
    )
    return totals_to_means(
        weekly.withColumns({name: F.sum(name).over(trailing_window) for name in TOTALS})
    )


def weekly_route_trend(trips: DataFrame) -> DataFrame:
    """Return each route's weekly trip count and means alongside those of the previous calendar week."""
    weekly = totals_to_means(
        aggregate_totals(
            trips, [week_start("pickup_datetime").alias("week_start"), *ROUTE_COLUMNS]
        )
    )
    previous_week_window = (
        Window.partitionBy(*ROUTE_COLUMNS)
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    previous_columns = {
        "previous_count": first("trip_count").over(previous_week_window),
        "previous_duration": first("average_duration").over(previous_week_window),
        "previous_amount": first("average_amount").over(previous_week_window),
    }
    return weekly.withColumns(previous_columns).withColumn(
        "previous_count", coalesce_zero("previous_count")
    )

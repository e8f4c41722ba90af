"""Analytical reports on trip distributions, rollups, traffic patterns and occupancy."""

from pyspark.sql import DataFrame, SparkSession

from tripatlas.operators import distributions, occupancy, rollups, traffic
from tripatlas.queries import shared_sql as sql
from tripatlas.sources.data_folder import DataFolder


def index_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and the min, max and standard deviation of duration and amount per key."""
    return distributions.index_spread(DataFolder(spark, data_dir).trips())


INDEX_SPREAD_SQL = f"""
    WITH {sql.KEYED_TRIPS_CTE}
    SELECT {sql.KEY}, {sql.COUNTED_MEANS},
           min(duration) AS min_duration, max(duration) AS max_duration, stddev(duration) AS stddev_duration,
           min(amount) AS min_amount, max(amount) AS max_amount, stddev(amount) AS stddev_amount
    FROM keyed GROUP BY ALL"""


def index_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median and 90th percentile of duration and amount per key."""
    return distributions.measure_percentiles(DataFolder(spark, data_dir).trips())


INDEX_PERCENTILES_SQL = f"""
    WITH {sql.KEYED_TRIPS_CTE}, lists AS (
        SELECT {sql.KEY}, count(*) AS n, list_sort(list(duration)) AS d, list_sort(list(amount)) AS a
        FROM keyed GROUP BY ALL)
    SELECT {sql.KEY}, n AS trip_count,
           d[(n + 1) // 2] AS p50_duration, d[n - n // 10] AS p90_duration,
           a[(n + 1) // 2] AS p50_amount, a[n - n // 10] AS p90_amount
    FROM lists"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each duration and amount per key, for keys with too many values to collect."""
    return distributions.value_counts(DataFolder(spark, data_dir).trips())


VALUE_COUNTS_SQL = f"""
    WITH {sql.KEYED_TRIPS_CTE}
    SELECT {sql.KEY}, 'duration' AS measure, CAST(duration AS DECIMAL(18, 6)) AS value, count(*) AS count
    FROM keyed GROUP BY ALL
    UNION ALL SELECT {sql.KEY}, 'amount', amount, count(*) FROM keyed GROUP BY ALL"""


def trip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose duration or amount is an outlier for their route."""
    return distributions.trip_outliers(DataFolder(spark, data_dir).trips())


TRIP_OUTLIERS_SQL = f"""
    WITH {sql.KEYED_TRIPS_CTE}, lists AS (
        SELECT pickup_id, dropoff_id, count(*) AS n, list_sort(list(duration)) AS d, list_sort(list(amount)) AS a
        FROM keyed GROUP BY ALL HAVING n >= 10),
    quartiles AS (
        SELECT pickup_id, dropoff_id, d[(n + 3) // 4] AS d1, d[n - n // 4] AS d3,
               CAST(a[(n + 3) // 4] AS DECIMAL(30, 6)) AS a1, CAST(a[n - n // 4] AS DECIMAL(30, 6)) AS a3
        FROM lists)
    SELECT trip_id, pickup_id, dropoff_id, duration, amount,
           greatest(d1 - duration, duration - d3) > 3 * (d3 - d1) AS far_duration,
           greatest(a1 - amount, amount - a3) > 3 * (a3 - a1) AS far_amount
    FROM keyed JOIN quartiles USING (pickup_id, dropoff_id) WHERE far_duration OR far_amount"""


def index_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the index at six grains, for lookups that omit the hour, weekday or zones."""
    return rollups.index_rollup(DataFolder(spark, data_dir).trips())


INDEX_ROLLUP_SQL = f"""
    WITH {sql.KEYED_TRIPS_CTE}, grains AS (
        SELECT 'key' AS grain, {sql.KEY}, duration, amount FROM keyed
        UNION ALL SELECT 'route_weekday', weekday, NULL, pickup_id, dropoff_id, duration, amount FROM keyed
        UNION ALL SELECT 'route_hour', NULL, hour, pickup_id, dropoff_id, duration, amount FROM keyed
        UNION ALL SELECT 'route', NULL, NULL, pickup_id, dropoff_id, duration, amount FROM keyed
        UNION ALL SELECT 'weekday_hour', weekday, hour, NULL, NULL, duration, amount FROM keyed
        UNION ALL SELECT 'all', NULL, NULL, NULL, NULL, duration, amount FROM keyed)
    SELECT grain, {sql.KEY}, {sql.COUNTED_MEANS} FROM grains GROUP BY ALL"""


def district_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index at district level, which gives each mean a much larger sample size."""
    data = DataFolder(spark, data_dir)
    return rollups.district_index(data.trips(), data.zones())


DISTRICT_INDEX_SQL = f"""
    WITH {sql.KEYED_TRIPS_CTE}
    SELECT weekday, hour, coalesce(p.district, 'unknown') AS pickup_district,
           coalesce(d.district, 'unknown') AS dropoff_district, {sql.COUNTED_MEANS}
    FROM keyed LEFT JOIN zones p ON p.zone_id = pickup_id LEFT JOIN zones d ON d.zone_id = dropoff_id
    GROUP BY ALL"""


def rolling_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing four-week means per key and week."""
    return rollups.rolling_index(DataFolder(spark, data_dir).trips())


ROLLING_INDEX_SQL = f"""
    WITH {sql.KEYED_TRIPS_CTE}, weeks AS (SELECT DISTINCT {sql.WEEK_START} AS week_start, {sql.KEY} FROM keyed)
    SELECT week_start, {sql.KEY}, {sql.COUNTED_MEANS} FROM weeks JOIN keyed USING ({sql.KEY})
    WHERE CAST(pickup_datetime AS DATE) BETWEEN week_start - 21 AND week_start + 6 GROUP BY ALL"""


def weekly_route_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's mean duration and amount week over week."""
    return rollups.weekly_route_trend(DataFolder(spark, data_dir).trips())


WEEKLY_ROUTE_TREND_SQL = f"""
    WITH {sql.KEYED_TRIPS_CTE}, weeks AS (
        SELECT {sql.WEEK_START} AS week_start, pickup_id, dropoff_id, {sql.COUNTED_MEANS}
        FROM keyed GROUP BY ALL)
    SELECT w.*, coalesce(p.trip_count, 0) AS previous_count, p.average_duration AS previous_duration,
           p.average_amount AS previous_amount
    FROM weeks w LEFT JOIN weeks p
    ON p.pickup_id = w.pickup_id AND p.dropoff_id = w.dropoff_id AND p.week_start = w.week_start - 7"""


def best_departure_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fastest and the cheapest departure hour per route and weekday."""
    return traffic.best_departure_hour(DataFolder(spark, data_dir).trips())


BEST_DEPARTURE_HOUR_SQL = f"""
    WITH {sql.BUILT_INDEX_CTE}, marked AS (
        SELECT *, average_duration - min(average_duration) OVER same_day <= 1e-9 AS fast,
               average_amount - min(average_amount) OVER same_day <= 1e-9 AS cheap
        FROM built WINDOW same_day AS (PARTITION BY weekday, pickup_id, dropoff_id))
    SELECT weekday, pickup_id, dropoff_id, CAST(count(*) AS INTEGER) AS hours_known,
           min(hour) FILTER (fast) AS fastest_hour,
           arg_min(average_duration, hour) FILTER (fast) AS fastest_duration,
           min(hour) FILTER (cheap) AS cheapest_hour,
           arg_min(average_amount, hour) FILTER (cheap) AS cheapest_amount
    FROM marked GROUP BY weekday, pickup_id, dropoff_id"""


def busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by trip count per weekday and hour, with zone names and means."""
    data = DataFolder(spark, data_dir)
    return traffic.busiest_routes(data.trips(), data.zones())


BUSIEST_ROUTES_SQL = f"""
    WITH {sql.BUILT_INDEX_CTE}
    SELECT {sql.KEY},
           CAST(row_number() OVER (PARTITION BY weekday, hour ORDER BY trip_count DESC, pickup_id, dropoff_id)
                AS INTEGER) AS place,
           p.zone_name AS pickup_name, d.zone_name AS dropoff_name, trip_count, average_duration, average_amount
    FROM built LEFT JOIN zones p ON p.zone_id = pickup_id LEFT JOIN zones d ON d.zone_id = dropoff_id
    QUALIFY place <= 10"""


def route_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of each route's mean duration per weekday and hour to its overall mean."""
    return traffic.route_congestion(DataFolder(spark, data_dir).trips())


ROUTE_CONGESTION_SQL = f"""
    WITH {sql.BUILT_INDEX_CTE},
    routes AS (SELECT pickup_id, dropoff_id, {sql.MEAN_DURATION} AS route_duration FROM keyed GROUP BY ALL)
    SELECT {sql.KEY}, trip_count, average_duration, route_duration,
           if(route_duration > 0, average_duration / route_duration, NULL) AS slowdown
    FROM built JOIN routes USING (pickup_id, dropoff_id)"""


def route_asymmetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two directions of each zone pair by weekday and hour."""
    return traffic.route_asymmetry(DataFolder(spark, data_dir).trips())


ROUTE_ASYMMETRY_SQL = f"""
    WITH {sql.BUILT_INDEX_CTE},
    up AS (SELECT *, pickup_id AS low_id, dropoff_id AS high_id FROM built WHERE pickup_id < dropoff_id),
    down AS (SELECT *, dropoff_id AS low_id, pickup_id AS high_id FROM built WHERE pickup_id > dropoff_id)
    SELECT weekday, hour, low_id, high_id,
           coalesce(up.trip_count, 0) AS up_count, up.average_duration AS up_duration,
           up.average_amount AS up_amount, coalesce(down.trip_count, 0) AS down_count,
           down.average_duration AS down_duration, down.average_amount AS down_amount
    FROM up FULL JOIN down USING (weekday, hour, low_id, high_id)"""


def zone_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare arrivals and departures by zone, weekday and hour to show cab surpluses and shortages."""
    return traffic.zone_flow_balance(DataFolder(spark, data_dir).trips())


ZONE_FLOW_BALANCE_SQL = f"""
    WITH {sql.KEYED_TRIPS_CTE}, moves AS (
        SELECT pickup_id AS zone_id, pickup_datetime AS moment, -1 AS cabs FROM keyed
        UNION ALL SELECT dropoff_id, dropoff_datetime, 1 FROM keyed)
    SELECT zone_id, lower(dayname(moment)) AS weekday, CAST(hour(moment) AS INTEGER) AS hour,
           count(*) FILTER (cabs < 0) AS departures, count(*) FILTER (cabs > 0) AS arrivals,
           CAST(sum(cabs) AS BIGINT) AS net_arrivals
    FROM moves GROUP BY ALL"""


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak and average number of concurrent trips per hour, for fleet sizing."""
    return occupancy.trips_under_way(DataFolder(spark, data_dir).trips())


TRIPS_UNDER_WAY_SQL = f"""
    WITH {sql.KEYED_TRIPS_CTE}, ends AS (
        SELECT unnest([pickup_datetime, dropoff_datetime, date_trunc('hour', pickup_datetime)]) AS moment,
               unnest([1, -1, 0]) AS step
        FROM keyed WHERE dropoff_datetime > pickup_datetime),
    levels AS (
        SELECT moment, date_trunc('hour', moment) AS hour_start, count(*) FILTER (step = 1) AS pickups,
               sum(sum(step)) OVER (ORDER BY moment) AS under_way, lead(moment) OVER (ORDER BY moment) AS next_moment
        FROM ends GROUP BY moment)
    SELECT hour_start, CAST(sum(pickups) AS BIGINT) AS pickups, CAST(max(under_way) AS BIGINT) AS peak_trips,
           sum(under_way * (epoch_us(least(next_moment, hour_start + INTERVAL 1 HOUR)) - epoch_us(moment))) / 36e8
               AS average_trips
    FROM levels GROUP BY hour_start HAVING sum(pickups) > 0"""

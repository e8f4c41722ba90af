"""Graph queries on the zone network: shortest paths, ranking, components and communities."""

from pyspark.sql import DataFrame, SparkSession

from tripatlas.graphs import communities, components, journeys, rank
from tripatlas.queries import shared_sql as sql
from tripatlas.sources.data_folder import DataFolder


def cheapest_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest path for each requested key, allowing any number of transfers."""
    data = DataFolder(spark, data_dir)
    return journeys.cheapest_connections(data.trips(), data.requests())


def earliest_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the earliest arrival for each pair of zones, departing on Monday at 08:00."""
    return journeys.earliest_arrival(DataFolder(spark, data_dir).trips())


def zone_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones for each hour of the week by where cabs end up in a random walk over the trip graph."""
    return rank.zone_rank(DataFolder(spark, data_dir).trips())


def zone_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the zone graph for each hour of the week."""
    return components.zone_components(DataFolder(spark, data_dir).trips())


ZONE_COMPONENTS_SQL = f"""
    WITH RECURSIVE {sql.BUILT_INDEX_CTE}, reach(weekday, hour, a, b) AS (
        SELECT weekday, hour, z, z FROM (SELECT weekday, hour, unnest([pickup_id, dropoff_id]) AS z FROM built)
        UNION
        SELECT r.weekday, r.hour, r.a, l.dropoff_id
        FROM reach r JOIN built l ON l.weekday = r.weekday AND l.hour = r.hour AND l.pickup_id = r.b)
    SELECT weekday, hour, a AS zone_id, min(b) AS component_id, count(*) AS component_size
    FROM (SELECT * FROM reach INTERSECT SELECT weekday, hour, b, a FROM reach) GROUP BY ALL"""


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of zones whose trips mostly stay within the group."""
    data = DataFolder(spark, data_dir)
    return communities.zone_communities(data.trips(), data.zones())

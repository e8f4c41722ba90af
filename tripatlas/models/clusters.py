"""Cluster zones by weekly pickup profile, using k-means weighted by trip count."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    from_json,
    inline,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from tripatlas.functions.clock import hour_of_week
from tripatlas.functions.columns import compute_once
from tripatlas.operators.index import get_indexable_trips
from tripatlas.schema import HOURS_PER_WEEK
from tripatlas.storage.workspace import materialize

Profile = list[float]


def cluster_zones(trips: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Return each pickup zone's ``trip_count``, ``cluster_id`` (lowest member zone ID) and centroid ``distance``.

    A profile is the distribution of trips over the 168 hours of the week, and a centroid is the profile of all
    trips in a cluster. Iteration stops when no zone changes cluster. Initialization is deterministic: while there
    are too few clusters, the zone with the largest weighted error seeds a new one. Weighting by trip count keeps
    low-volume zones, whose profiles are mostly noise, from forming singleton clusters.
    """
    if n_clusters < 1:
        raise ValueError(f"clusters must be at least 1, not {n_clusters}")
    zones = materialize(_build_zone_profiles(trips))
    centroids = [[0.0] * HOURS_PER_WEEK]
    while True:
        assignments = _assign_clusters(zones, centroids)
        new_centroids = _compute_centroids(assignments)
        if len(new_centroids) < n_clusters:
            new_centroids += _find_worst_fit_profile(
                _assign_clusters(zones, new_centroids or centroids)
            )
        if not new_centroids or new_centroids == centroids:
            break
        centroids = new_centroids
    # Small enough to broadcast: one row per cluster.
    cluster_ids = broadcast(
        assignments.groupBy("cluster").agg(F.min("zone_id").alias("cluster_id"))
    )
    distance = sqrt("squared_distance").alias("distance")
    return assignments.join(cluster_ids, "cluster").select(
        "zone_id", "trip_count", "cluster_id", distance
    )


def _build_zone_profiles(trips: DataFrame) -> DataFrame:
    hourly_counts = (
        get_indexable_trips(trips)
        .groupBy(col("pickup_id").alias("zone_id"), "weekday", "hour")
        .count()
    )
    zone_counts = hourly_counts.groupBy("zone_id").agg(
        F.sum("count").alias("trip_count"),
        collect_list(struct(hour_of_week(), "count")).alias("hours"),
    )
    zones = compute_once(zone_counts, by_hour=map_from_entries("hours"))
    week_hours = sequence(lit(0), lit(HOURS_PER_WEEK - 1))
    counts = transform(
        week_hours, lambda hour: coalesce(try_element_at("by_hour", hour), lit(0))
    )
    return zones.select("zone_id", "trip_count", counts.alias("counts")).withColumn(
        "profile", transform("counts", lambda count: count / col("trip_count"))
    )


def _assign_clusters(zones: DataFrame, centroids: list[Profile]) -> DataFrame:
    """Add the index of each zone's nearest centroid as ``cluster``, and the ``squared_distance`` to it."""

    def score_centroid(centroid: Column, index: Column) -> Column:
        squared_diffs = zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
        squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        return struct(
            squared_distance.alias("squared_distance"), index.alias("cluster")
        )

    centroids_literal = from_json(lit(json.dumps(centroids)), "array<array<double>>")
    return zones.select(
        "*", inline(array(array_min(transform(centroids_literal, score_centroid))))
    )


def _compute_centroids(assignments: DataFrame) -> list[Profile]:
    """Compute the centroid of each non-empty cluster. Only 168 counts per cluster are collected to the driver."""
    hourly_counts = (
        assignments.select("cluster", posexplode("counts"))
        .groupBy("cluster", "pos")
        .sum("col")
    )
    counts_by_cluster: dict[int, list[int]] = {}
    for cluster, _, count in sorted(hourly_counts.collect()):
        counts_by_cluster.setdefault(cluster, []).append(count)
    return [
        [count / sum(counts) for count in counts]
        for counts in counts_by_cluster.values()
    ]


def _find_worst_fit_profile(assignments: DataFrame) -> list[Profile]:
    """Return a list with the zone profile that has the largest weighted error, or an empty list if all are zero."""
    error = col("squared_distance") * col("trip_count")
    worst_fit = (
        assignments.filter(error > 0)
        .orderBy(error.desc(), "zone_id")
        .select("profile")
        .take(1)
    )
    return [row.profile for row in worst_fit]

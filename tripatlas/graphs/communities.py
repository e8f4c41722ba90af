"""Detect communities of densely connected zones by modularity optimization.

All weights are normalized by the total number of trip endpoints. A community's *volume* is the sum of its zones'
normalized degrees, and a zone's *tie* to a community is its normalized edge weight to it. Modularity is the sum
over zones of the tie to their own community minus its expected value: normalized degree times community volume.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    least,
    lit,
    stack,
    struct,
    when,
)

from tripatlas.functions.columns import deterministic_uniform
from tripatlas.operators.index import filter_complete_trips
from tripatlas.schema import ROUTE_COLUMNS
from tripatlas.storage.workspace import IterationStateStore, materialize, step_tables

# Below this modularity, an assignment captures almost no community structure.
_WEAK_MODULARITY = 0.02


def zone_communities(
    trips: DataFrame, zones: DataFrame, tolerance: float = 5e-5
) -> DataFrame:
    """Return each zone with its ``trip_ends`` and ``community_id``, the minimum zone ID in its community.

    The search moves zones and merges communities, accepting only steps that increase modularity, until no single
    move or merge gains more than ``tolerance``. It is initialized from the districts for fast convergence. If the
    resulting modularity is weak, it restarts from singleton communities and returns the better result.
    """
    if tolerance <= 0:
        raise ValueError(f"tolerance must be above 0, not {tolerance}")
    district_label = coalesce(concat(lit("district "), col("district")), lit("none"))
    with step_tables(trips.sparkSession) as state_store:
        search = _CommunitySearch(trips, tolerance, state_store)
        candidates = [
            search.climb(search.zones.join(zones, "zone_id", "left"), district_label)
        ]
        if candidates[0].modularity < _WEAK_MODULARITY:
            candidates.append(search.climb(search.zones, col("zone_id")))
        best = max(candidates, key=lambda assignment: assignment.modularity)
        return materialize(best.zones.select("zone_id", "trip_ends", "community_id"))


@dataclass(frozen=True)
class _CommunityAssignment:
    """Each zone's community and best move: a ``target`` (null for a singleton) and its modularity ``gain``."""

    zones: DataFrame
    modularity: float
    best_gain: float
    best_zone: int | None


class _CommunitySearch:
    """Modularity optimizer for an undirected graph weighted by trip count, excluding self-loops."""

    def __init__(
        self, trips: DataFrame, tolerance: float, state_store: IterationStateStore
    ):
        self._tolerance = tolerance
        self._steps = state_store
        self._seeds = count()
        self._moving_share = 1.0
        routes = (
            filter_complete_trips(trips)
            .filter(col("pickup_id") != col("dropoff_id"))
            .groupBy(*ROUTE_COLUMNS)
            .count()
        )
        symmetric_edges = routes.select(
            stack(lit(2), *ROUTE_COLUMNS, *reversed(ROUTE_COLUMNS)).alias(
                "zone_id", "neighbour"
            ),
            "count",
        )
        self._edges, metrics = state_store.save_and_measure(
            symmetric_edges, ends=F.sum("count")
        )
        self._all_ends = float(metrics["ends"] or 1)
        self.zones = self._edges.groupBy("zone_id").agg(
            F.sum("count").alias("trip_ends")
        )

    def climb(self, zones: DataFrame, label: Column) -> _CommunityAssignment:
        """Run hill climbing from the assignment given by ``label`` until no gain exceeds the tolerance."""
        assignment = self._assess(zones, label)
        while improved := self._move_zones(assignment) or self._merge_communities(
            assignment
        ):
            assignment = improved
        return assignment

    def _move_zones(
        self, assignment: _CommunityAssignment
    ) -> _CommunityAssignment | None:
        """Apply the best move plus a random sample of the other moves whose gain exceeds the tolerance.

        Moves can conflict, so halve the sample fraction until the gain is sufficient. The best move alone suffices.
        """
        if assignment.best_gain <= self._tolerance:
            return None
        while True:
            is_sampled = (
                deterministic_uniform(next(self._seeds), "zone_id") < self._moving_share
            )
            should_move = (col("zone_id") == assignment.best_zone) | (
                is_sampled & (col("gain") > self._tolerance)
            )
            candidate = self._assess(
                assignment.zones,
                when(should_move, col("target")).otherwise(col("community_id")),
            )
            if candidate.modularity >= assignment.modularity + assignment.best_gain / 2:
                self._moving_share = min(2 * self._moving_share, 1.0)
                return candidate
            self._moving_share /= 2

    def _merge_communities(
        self, assignment: _CommunityAssignment
    ) -> _CommunityAssignment | None:
        """Merge community pairs that are mutual best matches. The pairs are disjoint, so their gains are additive."""
        gain = 2 * (
            col("trips") / self._all_ends - col("volume") * col("target_volume")
        )
        pair = [
            least("community_id", "target").alias("low"),
            greatest("community_id", "target").alias("high"),
        ]
        best_matches = (
            self._trips_to_communities(
                assignment.zones.select("zone_id", "community_id", "volume")
            )
            .groupBy("community_id", "volume", "target", "target_volume")
            .agg(F.sum("trips").alias("trips"))
            .filter((col("community_id") != col("target")) & (gain > self._tolerance))
            .groupBy("community_id")
            .agg(F.max(struct(gain, *pair)).alias("choice"))
        )
        mutual_matches = (
            best_matches.groupBy("choice.low", "choice.high")
            .count()
            .filter(col("count") == 2)
        )
        merges, metrics = self._steps.save_and_measure(
            mutual_matches.select(col("high").alias("community_id"), "low"),
            pairs=F.count("*"),
        )
        if not metrics["pairs"]:
            return None
        return self._assess(
            assignment.zones.join(merges, "community_id", "left"),
            coalesce("low", "community_id"),
        )

    def _assess(self, zones: DataFrame, label: Column) -> _CommunityAssignment:
        """Group zones by ``label`` and compute the modularity and each zone's best move."""
        members = self._members(zones, label)
        normalized_degree = col("trip_ends") / self._all_ends
        edge_weight = col("trips") / self._all_ends
        is_internal = col("target") == col("community_id")
        # Moving a singleton zone into a community increases modularity by twice its excess weight to that community.
        excess_weight = edge_weight - normalized_degree * col("target_volume")
        internal_excess_weight = col("home_tie") - normalized_degree * (
            col("volume") - normalized_degree
        )
        moves = (
            self._trips_to_communities(members)
            .groupBy(*members.columns)
            .agg(
                F.max(when(is_internal, edge_weight).otherwise(0.0)).alias("home_tie"),
                F.max(
                    when(
                        ~is_internal & (excess_weight > 0),
                        struct(excess_weight.alias("pull"), "target"),
                    )
                ).alias("best"),
            )
            .select(
                *members.columns,
                "home_tie",
                "best.target",
                (2 * (coalesce("best.pull", lit(0.0)) - internal_excess_weight)).alias(
                    "gain"
                ),
            )
        )
        moves, metrics = self._steps.save_and_measure(
            moves,
            modularity=coalesce(
                F.sum(col("home_tie") - normalized_degree * col("volume")), lit(0.0)
            ),
            best_gain=coalesce(F.max("gain"), lit(0.0)),
            best_zone=F.max(struct("gain", "zone_id"))["zone_id"],
        )
        return _CommunityAssignment(moves, **metrics)

    def _members(self, zones: DataFrame, label: Column) -> DataFrame:
        """Assign each zone its community's minimum zone ID and volume. Zones with a null label become singletons."""
        labelled_zones = zones.select("zone_id", "trip_ends", label.alias("label"))
        communities = labelled_zones.groupBy("label").agg(
            F.min("zone_id").alias("smallest"), F.sum("trip_ends").alias("total_ends")
        )
        return labelled_zones.join(communities, "label", "left").select(
            "zone_id",
            "trip_ends",
            coalesce("smallest", "zone_id").alias("community_id"),
            (coalesce("total_ends", "trip_ends") / self._all_ends).alias("volume"),
        )

    def _trips_to_communities(self, members: DataFrame) -> DataFrame:
        """Count ``trips`` between each zone and each adjacent ``target`` community, and include the target's volume."""
        neighbours = members.select("zone_id", "community_id", "volume").toDF(
            "neighbour", "target", "target_volume"
        )
        return (
            self._edges.join(neighbours, "neighbour")
            .groupBy("zone_id", "target", "target_volume")
            .agg(F.sum("count").alias("trips"))
            .join(members, "zone_id")
        )

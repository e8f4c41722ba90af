"""PageRank over the taxi zone graph for each weekday and hour."""

from functools import partial
from itertools import cycle

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from tripatlas.graphs.hourly import NODE, NODE_SCHEMA, get_nodes, solve_hourly_graphs
from tripatlas.graphs.matrices import compute_pagerank
from tripatlas.schema import KEY_COLUMNS, TIME_SLOT_COLUMNS
from tripatlas.storage.workspace import IterationStateStore

# Convergence threshold on the total relative change in visits over all remaining iterations.
_TOLERANCE = 1e-9
# Iterations between checkpoints are recomputed if an executor is lost. Cycles of two or three zones are in the same
# phase at every checkpoint, which lets their remaining visits be extrapolated exactly.
_STEPS_PER_CHECKPOINT = 6
_ORIGIN_KEY = [*TIME_SLOT_COLUMNS, "pickup_id"]


def zone_rank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each zone's PageRank as a ``score`` that sums to 1 per weekday and hour.

    With probability ``damping`` the random walk follows one of the zone's outgoing trips. Otherwise, or if there
    are none, it teleports to a random zone in that hour's graph.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")

    def local_solver(links: pd.DataFrame) -> pd.DataFrame:
        return compute_pagerank(links, damping, _TOLERANCE)

    distributed_solver = partial(_rank_with_joins, damping=damping)
    return solve_hourly_graphs(
        trips, local_solver, distributed_solver, f"{NODE_SCHEMA}, score double"
    )


def _rank_with_joins(
    links: DataFrame, steps: IterationStateStore, damping: float
) -> DataFrame:
    """Compute PageRank by starting a walk in every zone and summing expected visits before the first teleport.

    Self-loops are summed as a geometric series, so only edges between different zones need iteration.
    """
    is_self_loop = col("pickup_id") == col("dropoff_id")
    self_loop_ratio = F.sum(when(is_self_loop, col("trip_count")).otherwise(0)) / F.sum(
        "trip_count"
    )
    origins = steps.save(
        links.groupBy(_ORIGIN_KEY).agg(
            F.sum("trip_count").alias("leaving"),
            (1 / (1 - damping * self_loop_ratio)).alias("stops"),
        )
    )
    probability = col("stops") * col("trip_count") / col("leaving") * damping
    transitions = steps.save(
        links.where(~is_self_loop)
        .join(origins, _ORIGIN_KEY)
        .select(*KEY_COLUMNS, probability.alias("chance"))
    )
    zones = _iterate_until_converged(
        steps.save(get_nodes(links)), transitions, steps, damping
    )
    zones = zones.join(
        origins.withColumnRenamed("pickup_id", "zone_id"), list(NODE), "left"
    ).withColumn("visits", col("arrivals") * coalesce("stops", lit(1.0)))
    # Safe to broadcast: at most 168 rows, one per weekday and hour.
    totals = broadcast(
        zones.groupBy(*TIME_SLOT_COLUMNS).agg(F.sum("visits").alias("all_visits"))
    )
    return zones.join(totals, list(TIME_SLOT_COLUMNS)).select(
        *NODE, (col("visits") / col("all_visits")).alias("score")
    )


def _iterate_until_converged(
    nodes: DataFrame, transitions: DataFrame, steps: IterationStateStore, damping: float
) -> DataFrame:
    """Iterate until each zone's ``arrivals`` converge, extrapolating after every second checkpoint.

    Convergence is measured on regular iterations only, so a poor extrapolation costs time but not accuracy.
    """
    zones = nodes.withColumns({"arrivals": lit(1.0), "gain": lit(0.0)})
    decay = damping**_STEPS_PER_CHECKPOINT
    for should_extrapolate in cycle((False, True)):
        zones, metrics = steps.save_and_measure(
            _propagate_arrivals(zones, transitions),
            gain=F.max(F.abs("gain") / col("arrivals")),
        )
        if metrics["gain"] * decay / (1 - decay) < _TOLERANCE:
            return zones
        if should_extrapolate:
            zones = zones.withColumn("arrivals", _aitken_extrapolate(decay))


def _propagate_arrivals(zones: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run one checkpoint interval and return ``arrivals``, its delta (``gain``) and prior delta (``earlier_gain``)."""
    base = zones.select(
        *NODE, lit(1.0).alias("arrivals"), col("arrivals").alias("before"), "gain"
    )
    for _ in range(_STEPS_PER_CHECKPOINT):
        contributions = transitions.join(
            zones.withColumnRenamed("zone_id", "pickup_id").hint("shuffle_hash"),
            _ORIGIN_KEY,
        ).select(
            *TIME_SLOT_COLUMNS,
            "dropoff_id",
            col("arrivals") * col("chance"),
            lit(0.0),
            lit(0.0),
        )
        zones = (
            base.union(contributions)
            .groupBy(*NODE)
            .sum("arrivals", "before", "gain")
            .toDF(*base.columns)
        )
    return zones.select(
        *NODE,
        "arrivals",
        (col("arrivals") - col("before")).alias("gain"),
        col("gain").alias("earlier_gain"),
    )


def _aitken_extrapolate(decay: float) -> Column:
    """Extrapolate a zone's arrivals, assuming its deltas keep shrinking at their latest ratio (Aitken's method).

    The asymptotic ratio never exceeds ``decay``. The second cap ensures that two checkpoint intervals followed by
    an extrapolation always reduce the error.
    """
    ratio = greatest(try_divide("gain", "earlier_gain"), lit(0.0))
    ratio = least(ratio, lit(min(decay, (1 - decay) / (1 + decay))))
    return greatest(col("arrivals") + col("gain") * ratio / (1 - ratio), lit(1.0))

"""Strongly connected components of the zone graph for each weekday and hour."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, stack

from tripatlas.graphs.hourly import NODE, NODE_SCHEMA, get_nodes, solve_hourly_graphs
from tripatlas.graphs.matrices import strong_components
from tripatlas.scaling.joins import LookupTable
from tripatlas.schema import KEY_COLUMNS, TIME_SLOT_COLUMNS
from tripatlas.storage.workspace import IterationStateStore


def zone_components(trips: DataFrame) -> DataFrame:
    """Return the ID (minimum zone ID) and size of each zone's strongly connected component, per hourly graph."""
    schema = f"{NODE_SCHEMA}, component_id bigint, component_size bigint"
    return solve_hourly_graphs(trips, strong_components, _components_with_joins, schema)


def _components_with_joins(links: DataFrame, steps: IterationStateStore) -> DataFrame:
    """Find components iteratively by labelling each zone with its minimum upstream and downstream zone IDs.

    If the two labels are equal, that value is the component ID. Zones in any unresolved component share the same
    label pair, so edges between different pairs are dropped and the remaining graph is relabelled.
    """
    nodes, resolved_dfs = get_nodes(links), []
    is_resolved = col("upstream") == col("downstream")
    while True:
        labels, metrics = steps.save_and_measure(
            _propagate_min_labels(nodes, links, steps), zones=count_if(~is_resolved)
        )
        resolved_dfs.append(
            labels.filter(is_resolved).select(
                *NODE, col("upstream").alias("component_id")
            )
        )
        if not metrics["zones"]:
            break
        nodes = labels.filter(~is_resolved)
        links = steps.save(
            links.join(
                nodes.withColumnRenamed("zone_id", "pickup_id"),
                [*TIME_SLOT_COLUMNS, "pickup_id"],
            )
            .join(
                nodes.withColumnRenamed("zone_id", "dropoff_id"),
                [*TIME_SLOT_COLUMNS, "dropoff_id", "upstream", "downstream"],
                "left_semi",
            )
            .select(*KEY_COLUMNS)
        )
    members = reduce(DataFrame.union, resolved_dfs)
    component_key = [*TIME_SLOT_COLUMNS, "component_id"]
    sizes = LookupTable.of(
        members.groupBy(*component_key).agg(count("*").alias("component_size")),
        component_key,
    )
    return sizes.join_to(members)


def _propagate_min_labels(
    nodes: DataFrame, links: DataFrame, steps: IterationStateStore
) -> DataFrame:
    """Label each zone with the minimum zone ID that reaches it (``upstream``) and that it reaches (``downstream``)."""
    directions = {
        "upstream": ("pickup_id", "dropoff_id"),
        "downstream": ("dropoff_id", "pickup_id"),
    }
    directed_edges = links.select(
        *TIME_SLOT_COLUMNS,
        stack(
            lit(2),
            *(
                expr
                for direction, endpoints in directions.items()
                for expr in (lit(direction), *endpoints)
            ),
        ),
    ).toDF(*TIME_SLOT_COLUMNS, "side", "zone_id", "neighbour")
    labels = steps.save(
        nodes.select(
            *NODE,
            explode(lit(list(directions))).alias("side"),
            col("zone_id").alias("label"),
            lit(True).alias("changed"),
        )
    )
    while True:
        candidate_labels = directed_edges.join(
            labels.filter("changed"), [*NODE, "side"]
        ).select(*TIME_SLOT_COLUMNS, col("neighbour").alias("zone_id"), "side", "label")
        labels, metrics = steps.save_and_measure(
            labels.select(*NODE, "side", "label", col("label").alias("before"))
            .unionByName(candidate_labels, allowMissingColumns=True)
            .groupBy(*NODE, "side")
            .agg(
                F.min("label").alias("label"),
                (F.min("label") < F.min("before")).alias("changed"),
            ),
            changes=count_if("changed"),
        )
        if not metrics["changes"]:
            return labels.groupBy(*NODE).pivot("side", list(directions)).min("label")

"""Connected components of an undirected graph, using iterative graph contraction."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    stack,
    xxhash64,
)

from tripatlas.llm.batches import Columns, map_batches
from tripatlas.scaling.joins import SkewedKeys
from tripatlas.storage.workspace import materialize, step_tables


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Return each ``node`` with its component's ``root``, given (``node``, ``other``) edges. Self-loops are ignored.

    Each iteration ranks the nodes in a new random order, repartitions the edges evenly and contracts each partition
    to star graphs. Every node is then relabeled with the lowest-ranked node among itself and its neighbors, and nodes
    that share a label are merged. The graph shrinks by a constant factor, so even a long chain needs few iterations.
    Every iteration is checkpointed to a table.
    """
    with step_tables(edges.sparkSession) as steps:
        edges, metrics = steps.save_and_measure(
            _normalize_edges(edges), links=count("*")
        )
        label_history: list[tuple[DataFrame, SkewedKeys]] = []
        while metrics["links"] or not label_history:
            iteration = len(label_history)
            partitioned = edges.repartition(
                max(1, math.ceil(metrics["links"] / edges_per_task))
            )
            ranked = partitioned.select(
                "*",
                *(
                    _hash_rank(column, iteration).alias(f"{column}_rank")
                    for column in ("node", "other")
                ),
            )
            edges = steps.save(
                map_batches(ranked, _contract_partition, "node bigint, other bigint")
            )

            both_directions = stack(lit(2), "node", "other", "other", "node").alias(
                "node", "other"
            )
            neighbors = edges.select(both_directions).select(
                "node", explode(array("node", "other")).alias("other")
            )
            min_neighbor = min_by("other", _hash_rank("other", iteration))
            labels = steps.save(
                neighbors.groupBy("node").agg(
                    min_neighbor.alias("root"), count("*").alias("count")
                )
            )
            skewed_keys, labels = SkewedKeys.among(labels, ["node"]), labels.drop(
                "count"
            )
            label_history.append((labels, skewed_keys))

            for _ in ("one end", "the other end"):
                relabeled = skewed_keys.join(edges, labels, ["node"])
                edges = relabeled.select(
                    col("other").alias("node"), col("root").alias("other")
                )
            edges, metrics = steps.save_and_measure(
                _normalize_edges(edges), links=count("*")
            )
        return materialize(_resolve_roots(label_history))


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge pairs with vectorized union-find. ``roots`` maps each element to the smallest element in its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> Columns:
    """Return an edge from each non-root node to its root."""
    is_child = roots != np.arange(len(nodes))
    return {"node": nodes[is_child], "other": nodes[roots[is_child]]}


def _hash_rank(column: str, iteration: int) -> Column:
    """Return a node's pseudorandom rank for an iteration. The hash is collision-free for bigints."""
    return xxhash64(column, lit(iteration))


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if record_batches := list(batches):
        edges = pa.Table.from_batches(record_batches)
        ranks = np.concatenate([edges["node_rank"], edges["other_rank"]])
        _, first_indices, local_ids = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        nodes = np.concatenate([edges["node"], edges["other"]])[first_indices]
        yield build_star_edges(
            nodes, union_pairs(np.arange(len(nodes)), *np.split(local_ids, 2))
        )


def _resolve_roots(label_history: list[tuple[DataFrame, SkewedKeys]]) -> DataFrame:
    """Resolve each node's final root by joining the label tables from the last (smallest) back to the first."""
    *earlier, (roots, _) = label_history
    for labels, skewed_keys in reversed(earlier):
        # Only a high-degree node can be the label of many nodes, so the same skewed keys apply.
        joined = skewed_keys.join(labels, roots.toDF("root", "final"), ["root"], "left")
        roots = joined.select("node", coalesce("final", "root").alias("root"))
    return roots


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    return ordered.filter(col("node") != col("other")).distinct()

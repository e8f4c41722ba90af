"""In-memory algorithms that run in one task on the sparse or dense adjacency matrix of a small hourly graph."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_pagerank(
    links: pd.DataFrame, damping: float, tolerance: float
) -> pd.DataFrame:
    """Compute PageRank by summing random-walk visits from every zone until the remainder is below ``tolerance``."""
    zones = _unique_zones(links)
    src, dst = _matrix_indices(zones, links)
    weights = links["trip_count"].to_numpy()
    transition_probs = damping * weights / np.bincount(src, weights)[src]
    ranks, residual = np.ones((2, len(zones)))
    while residual.sum() * damping / (1 - damping) >= tolerance:
        residual = np.bincount(dst, residual[src] * transition_probs, len(zones))
        ranks += residual
    return _build_zone_frame(links, zones, score=ranks / ranks.sum())


def strong_components(links: pd.DataFrame) -> pd.DataFrame:
    """Find strongly connected components with Kosaraju's algorithm, whose two DFS passes are linear in the edges."""
    zones = _unique_zones(links)
    src, dst = _matrix_indices(zones, links)
    postorder = [
        node
        for tree in _depth_first_trees(src, dst, range(len(zones)))
        for node in tree
    ]
    min_indices, sizes = np.empty((2, len(zones)), np.int64)
    for members in _depth_first_trees(dst, src, postorder[::-1]):
        min_indices[members], sizes[members] = min(members), len(members)
    return _build_zone_frame(
        links, zones, component_id=zones[min_indices], component_size=sizes
    )


def cheapest_chains(routes: pd.DataFrame) -> pd.DataFrame:
    """Run Floyd-Warshall on ``direct_amount`` and return the routes flagged ``asked`` with their minimum ``amount``."""
    zones = _unique_zones(routes)
    cost = np.full((len(zones), len(zones)), np.inf)
    cost[_matrix_indices(zones, routes)] = routes["direct_amount"].fillna(np.inf)
    for via in range(len(zones)):
        np.minimum(cost, cost[:, via, None] + cost[via], out=cost)
    requested_routes = routes[routes["asked"]].drop(columns="asked")
    min_costs = cost[_matrix_indices(zones, requested_routes)]
    return requested_routes.assign(
        amount=np.where(np.isfinite(min_costs), min_costs, np.nan)
    )


def _depth_first_trees(
    src: np.ndarray, dst: np.ndarray, order: Sequence[int]
) -> Iterator[list[int]]:
    """Run a depth-first search from each unvisited node in ``order``, yielding each tree's nodes in postorder."""
    edge_order = np.argsort(src)
    neighbours = dst[edge_order]
    offsets = np.searchsorted(src[edge_order], np.arange(len(order) + 1))
    next_edge = offsets[:-1].copy()
    visited = bytearray(len(order))
    for root in order:
        if visited[root]:
            continue
        visited[root] = True
        stack, postorder = [root], []
        while stack:
            edge = next_edge[stack[-1]]
            next_edge[stack[-1]] += 1
            if edge == offsets[stack[-1] + 1]:
                postorder.append(stack.pop())
            elif not visited[node := int(neighbours[edge])]:
                visited[node] = True
                stack.append(node)
        yield postorder


def _unique_zones(routes: pd.DataFrame) -> np.ndarray:
    return np.union1d(routes["pickup_id"], routes["dropoff_id"])


def _matrix_indices(
    zones: np.ndarray, routes: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    return np.searchsorted(zones, routes["pickup_id"]), np.searchsorted(
        zones, routes["dropoff_id"]
    )


def _build_zone_frame(
    links: pd.DataFrame, zones: np.ndarray, **columns: np.ndarray
) -> pd.DataFrame:
    time_slot = {name: links[name].iat[0] for name in ("weekday", "hour")}
    return pd.DataFrame({**time_slot, "zone_id": zones, **columns})

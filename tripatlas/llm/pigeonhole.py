"""Plan a Hamming distance search using the generalised pigeonhole principle (Qin et al., 2018).

Split the 64 bits into m partitions and give each a threshold of at least -1, such that the thresholds sum to
``distance - m + 1``. Any fingerprint within the distance is then within the threshold on at least one partition.
This holds for any such allocation, so each fingerprint uses the one that yields the fewest candidates: it skips
partitions where its value is a hot key and uses a larger radius in the others. Estimates affect cost, never results.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

FINGERPRINT_BITS = 64
BitPositions = tuple[int, ...]

# Each probe is one shuffled row, and costs about as much as verifying this many candidates.
_PROBE_COST = 30
# Wider partitions get one histogram per segment of at most this many bits. Segments are assumed independent.
_SEGMENT_BITS = 16
_PROBE_BATCH_SIZE = 1 << 18


def partition_count(n_fingerprints: int, distance: int) -> int:
    """Return the lowest-cost partition count for uniformly distributed fingerprints. It decreases with input size."""

    def estimate_cost(n_parts: int) -> float:
        width = FINGERPRINT_BITS // n_parts
        n_probes = sum(
            _hamming_ball_size(width, (distance + 1 + part) // n_parts - 1)
            for part in range(n_parts)
        )
        return (n_parts + n_probes) * _PROBE_COST + n_probes * n_fingerprints / 2**width

    return min(range(1, distance + 2), key=estimate_cost)


def group_bits(
    cooccurrence: np.ndarray, n_fingerprints: int, n_parts: int
) -> list[BitPositions]:
    """Greedily group the most correlated bits into partitions of near-equal width.

    ``cooccurrence[i, j]`` counts the fingerprints that have both bits set. Grouping correlated bits confines
    skew to a few partitions, which the affected fingerprints can then skip.
    """
    joint_probs = cooccurrence / max(n_fingerprints, 1)
    means = np.diag(joint_probs)
    scale = np.sqrt(np.outer(means * (1 - means), means * (1 - means)))
    # Constant bits have no selectivity, so treat them as fully correlated with each other.
    constant = np.outer(np.diag(scale) == 0, np.diag(scale) == 0).astype(float)
    correlation = np.divide(
        np.abs(joint_probs - np.outer(means, means)),
        scale,
        out=constant,
        where=scale > 0,
    )
    np.fill_diagonal(correlation, 0)
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for part in range(n_parts):
        group = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < (FINGERPRINT_BITS + part) // n_parts:
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        groups.append(tuple(group))
    return groups


def split_into_segments(partition: BitPositions) -> list[BitPositions]:
    return [
        tuple(segment.tolist())
        for segment in np.array_split(
            partition, math.ceil(len(partition) / _SEGMENT_BITS)
        )
    ]


def extract_bits(fingerprints: np.ndarray, bits: BitPositions) -> np.ndarray:
    """Extract the given bits from each fingerprint and pack them into an integer."""
    return sum(
        ((fingerprints >> bit) & 1) << position for position, bit in enumerate(bits)
    ).astype(np.int64)


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds for each query, given ``costs[partition, threshold + 1, query]``.

    Uses dynamic programming over a budget of ``distance + 1`` units, where a threshold of t consumes t + 1.
    ``min_costs[u]`` is the minimum cost of allocating exactly u units to the partitions processed so far.
    """
    n_parts, n_options, n_queries = costs.shape
    min_costs, choices = costs[0], []
    for part in range(1, n_parts):
        option_costs = [
            costs[part, : units + 1] + min_costs[units::-1]
            for units in range(n_options)
        ]
        min_costs = np.array([options.min(axis=0) for options in option_costs])
        choices.append(np.array([options.argmin(axis=0) for options in option_costs]))
    remaining = np.full(n_queries, n_options - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, np.arange(n_queries)])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


@dataclass(frozen=True)
class SearchPlan:
    """A Hamming search plan. ``histograms`` holds fingerprint counts by value for each segment of each partition."""

    distance: int
    partitions: Sequence[BitPositions]
    histograms: dict[BitPositions, np.ndarray]

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        costs = np.zeros((len(self.partitions), self.distance + 2, len(fingerprints)))
        for part, bits in enumerate(self.partitions):
            probe_costs = [
                [_hamming_ball_size(len(bits), radius) * _PROBE_COST]
                for radius in range(self.distance + 1)
            ]
            costs[part, 1:] = self.candidate_counts(fingerprints, bits) + np.array(
                probe_costs, float
            )
        return allocate_thresholds(costs)

    def candidate_counts(
        self, fingerprints: np.ndarray, partition: BitPositions
    ) -> np.ndarray:
        """Estimate the number of candidates within each Hamming radius of each fingerprint on this partition."""
        first, *others = split_into_segments(partition)
        counts = self._rings(first)[:, extract_bits(fingerprints, first)]
        for segment in others:
            probs = (
                self._rings(segment)[:, extract_bits(fingerprints, segment)]
                / self.histograms[segment].sum()
            )
            counts = np.array(
                [
                    (counts[: d + 1] * probs[d::-1]).sum(axis=0)
                    for d in range(self.distance + 1)
                ]
            )
        return counts.cumsum(axis=0)

    def lookups(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[int, bool, np.ndarray, np.ndarray]]:
        """Yield batches of index entries and probes as (partition index, is_probe, lookup keys, fingerprints)."""
        for part, (bits, thresholds) in enumerate(
            zip(self.partitions, self.thresholds(fingerprints), strict=True)
        ):
            mask = np.uint64(sum(1 << bit for bit in bits))
            yield part, False, fingerprints & mask, fingerprints
            for radius in range(min(thresholds.max(initial=-1), len(bits)) + 1):
                flips = np.array(
                    [
                        sum(1 << bit for bit in subset)
                        for subset in combinations(bits, radius)
                    ],
                    np.uint64,
                )
                queries = fingerprints[thresholds >= radius]
                for batch in np.array_split(
                    queries, math.ceil(len(queries) * len(flips) / _PROBE_BATCH_SIZE)
                ):
                    yield part, True, (
                        (batch & mask)[:, None] ^ flips
                    ).ravel(), np.repeat(batch, len(flips))

    def _rings(self, segment: BitPositions) -> np.ndarray:
        """Count the fingerprints at each exact Hamming distance from each possible segment value."""
        counts = np.zeros((self.distance + 1, 1 << len(segment)))
        counts[0] = self.histograms[segment]
        for bit in range(len(segment)):
            halves = counts.reshape(len(counts), -1, 2, 1 << bit)
            halves[1:] += halves[:-1, :, ::-1].copy()
        return counts


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, n_flips) for n_flips in range(radius + 1))

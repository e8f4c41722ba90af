"""Bin packing over a length histogram, using the configuration linear program (Gilmore and Gomory).

A *configuration* is a multiset of lengths that fits in one sequence. The LP chooses how often to use each one so
that the demand for every length is covered by the fewest sequences. It is solved with multiplicative weights: a
length's price increases while its demand is unmet, and a configuration's usage increases while its total price
exceeds the cost of one sequence. New configurations come from a knapsack over the prices (column generation).
The solution is then rounded twice: once using only nearly full configurations and once using all of them.
Best-fit decreasing packs the chunks remaining after each rounding, and the plan with fewer sequences is returned.

Time and memory depend on the capacity, not on the number of chunks in the histogram.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np

# (length, number of copies) pairs, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]

_PRICING_ROUNDS = 20
_STEPS_PER_PRICING = 120
# Exponents for the price update and for the damping term that keeps usage and prices from oscillating.
_PRICE_LEARNING_RATE = 0.003
_DAMPING = 0.7
# Values within roughly this fraction of a sequence are treated as ties when sampling new configurations.
_TIE_TOLERANCE = 6e-3
# A configuration is pruned if it covers less than this fraction of the demand for each of its lengths.
_PRUNE_THRESHOLD = 2e-3
# Low-priced lengths converge slowly, so one rounding pass defers sequences with a larger unused fraction to best fit.
_GAP_TOLERANCE = 0.01


@dataclass(frozen=True)
class Relaxation:
    """LP relaxation result: fractional usage per configuration and a lower bound on the number of sequences."""

    uses: dict[Configuration, float]
    lower_bound: float


def plan_sequences(demand: np.ndarray) -> Counter[Configuration]:
    """Return the sequence count per configuration needed to pack exactly ``demand[n]`` chunks of each length n.

    The capacity is ``len(demand) - 1``, and ``demand[0]`` must be 0.
    """
    usage, plans = solve_relaxation(demand).uses, []
    nearly_full = {
        key: n
        for key, n in usage.items()
        if _total_length(key) >= (1 - _GAP_TOLERANCE) * (len(demand) - 1)
    }
    for solution in (nearly_full, usage):
        remaining = demand.tolist()
        plans.append(
            _best_fit_decreasing(_round_solution(solution, remaining), remaining)
        )
    return min(plans, key=Counter.total)


def solve_relaxation(demand: np.ndarray) -> Relaxation:
    capacity = len(demand) - 1
    lengths = np.flatnonzero(demand)
    prices = np.where(demand > 0, np.arange(capacity + 1) / capacity, 0)
    usage = {
        ((n, capacity // n),): demand[n] / (capacity // n) for n in lengths.tolist()
    }
    lower_bound, rng = 0.0, np.random.default_rng(0)
    for round_idx in range(_PRICING_ROUNDS if usage else 0):
        candidates, best_value = price_configurations(prices, demand, rng)
        # Scaling the prices so that no configuration's value exceeds one sequence gives a feasible dual solution.
        lower_bound = max(lower_bound, prices @ demand / best_value)
        for configuration, amount in _initial_usage(
            [key for key in candidates if key not in usage], demand
        ).items():
            usage[configuration] = amount / (round_idx + 1)
        usage, prices = _apply_multiplicative_updates(usage, prices, demand)
    return Relaxation(usage, lower_bound)


def price_configurations(
    prices: np.ndarray, demand: np.ndarray, rng: np.random.Generator
) -> tuple[list[Configuration], float]:
    """Return a high-value configuration containing each length, and the maximum value of any configuration.

    Values come from the unbounded knapsack. Near ties are broken at random, weighted by demand. Otherwise every
    candidate would be filled with the same few lengths, whose demand could support only a few of them.
    """
    capacity = len(prices) - 1
    lengths = np.flatnonzero(demand)
    value = np.zeros(capacity + 1)
    choice = [0] * (capacity + 1)
    item_prices = prices[lengths]
    demand_bias = _TIE_TOLERANCE * np.log(demand[lengths] * lengths)
    noise = rng.gumbel(scale=_TIE_TOLERANCE, size=2 * capacity)
    for space, n_feasible in enumerate(
        np.searchsorted(lengths, np.arange(capacity + 1), side="right").tolist()
    ):
        if n_feasible:
            options = item_prices[:n_feasible] + value[space - lengths[:n_feasible]]
            sampled_idx = (
                options + demand_bias[:n_feasible] + noise[space : space + n_feasible]
            ).argmax()
            value[space], choice[space] = options.max(), int(lengths[sampled_idx])

    def backtrack_from(length: int) -> Configuration:
        copies = Counter([length])
        space = capacity - length
        while choice[space]:
            copies[choice[space]] += 1
            space -= choice[space]
        return _make_configuration(copies)

    return list(dict.fromkeys(map(backtrack_from, lengths.tolist()))), value[capacity]


def _apply_multiplicative_updates(
    usage: dict[Configuration, float], prices: np.ndarray, demand: np.ndarray
) -> tuple[dict[Configuration, float], np.ndarray]:
    """Apply multiplicative updates to the prices and to the usage of the current configurations."""
    column, length, copies = _constraint_matrix_entries(list(usage))
    amounts = np.array(list(usage.values()))
    for _ in range(_STEPS_PER_PRICING):
        coverage = np.bincount(length, amounts[column] * copies, len(demand))
        demand_ratio = np.clip(demand / np.maximum(coverage, 1e-12), 0.25, 4)
        prices = prices * demand_ratio**_PRICE_LEARNING_RATE
        amounts *= np.bincount(
            column, (prices * demand_ratio**_DAMPING)[length] * copies
        )
    keep_mask = (
        np.bincount(
            column, amounts[column] * copies >= _PRUNE_THRESHOLD * demand[length]
        )
        > 0
    )
    return {
        key: amount
        for key, amount, keep in zip(usage, amounts.tolist(), keep_mask, strict=True)
        if keep
    }, prices


def _initial_usage(
    candidates: list[Configuration], demand: np.ndarray
) -> dict[Configuration, float]:
    """Return initial usage for new configurations such that together they do not exceed any length's demand."""
    column, length, copies = _constraint_matrix_entries(candidates)
    usage = np.full(len(candidates), np.inf)
    np.minimum.at(usage, column, demand[length] / np.bincount(length, copies)[length])
    return dict(zip(candidates, usage.tolist(), strict=True))


def _constraint_matrix_entries(configurations: list[Configuration]) -> np.ndarray:
    """Return the LP constraint matrix in sparse coordinate form: column, length and copies arrays."""
    entries = [
        (column, *entry)
        for column, configuration in enumerate(configurations)
        for entry in configuration
    ]
    return np.array(entries, np.int64).reshape(-1, 3).T.copy()


def _round_solution(
    usage: dict[Configuration, float], remaining: list[int]
) -> Counter[Configuration]:
    """Round usage down, capped by the ``remaining`` demand, which is decremented in place."""
    plan: Counter[Configuration] = Counter()
    for configuration in sorted(
        usage, key=lambda key: (-_total_length(key), -usage[key])
    ):
        count = min(
            int(usage[configuration]),
            *(remaining[length] // copies for length, copies in configuration)
        )
        if count:
            plan[configuration] = count
            for length, copies in configuration:
                remaining[length] -= count * copies
    return plan


def _best_fit_decreasing(
    plan: Counter[Configuration], remaining: list[int]
) -> Counter[Configuration]:
    """Pack the remaining chunks, longest first, into the tightest fit. Identical sequences are updated in bulk."""
    capacity = len(remaining) - 1
    bins_by_space: defaultdict[int, Counter[Configuration]] = defaultdict(Counter)
    free_spaces: list[int] = []

    def add_bins(configuration: Configuration, count: int) -> None:
        if count:
            space = capacity - _total_length(configuration)
            if not bins_by_space[space]:
                insort(free_spaces, space)
            bins_by_space[space][configuration] += count

    for configuration, count in [*plan.items(), ((), sum(remaining))]:
        add_bins(configuration, count)
    for length in range(capacity, 0, -1):
        unassigned = remaining[length]
        while unassigned:
            space = free_spaces[bisect_left(free_spaces, length)]
            configuration, count = bins_by_space[space].popitem()
            if not bins_by_space[space]:
                free_spaces.remove(space)
            copies = min(space // length, unassigned)
            filled = min(count, unassigned // copies)
            add_bins(
                _make_configuration(
                    Counter(dict(configuration)) + Counter({length: copies})
                ),
                filled,
            )
            add_bins(configuration, count - filled)
            unassigned -= filled * copies
    return Counter(
        {
            key: count
            for bins in bins_by_space.values()
            for key, count in bins.items()
            if key
        }
    )


def _make_configuration(copies: Counter[int]) -> Configuration:
    return tuple(sorted(copies.items(), reverse=True))


def _total_length(configuration: Configuration) -> int:
    return sum(length * copies for length, copies in configuration)

"""Bin packing of a length histogram using the Gilmore-Gomory configuration linear program.

A configuration is a multiset of lengths that fits in one bin. The LP chooses how many times to use
each configuration to cover all items with the fewest bins. Its size depends only on the capacity,
so solving takes the same few seconds for a thousand items as for a trillion.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Item lengths in descending order.
Configuration = tuple[int, ...]

PRICING_PASSES = 40
_UPDATES_PER_PASS = 40
_PRICE_LEARNING_RATE = 0.02
_USAGE_LEARNING_RATE = 10.0
_INITIAL_USAGE = 0.05
_MIN_USAGE = 1e-4
# Thresholds for rounding up fractional usage. Each is tried and the best result is kept.
_ROUNDING_POINTS = (0.0, 0.1, 0.25, 0.5, 1.0)


@dataclass(frozen=True)
class Relaxation:
    """LP relaxation result: fractional ``uses`` per configuration and a bin count ``lower_bound``."""

    uses: dict[Configuration, float]
    lower_bound: float


def plan_bins(demand: np.ndarray) -> Counter[Configuration]:
    """Plan bins holding exactly ``demand[length]`` items of each length from 1 to the last index."""
    usage = solve_relaxation(demand).uses
    plans = (
        _round_solution(usage, demand, threshold) for threshold in _ROUNDING_POINTS
    )
    return min(plans, key=Counter.total)


def solve_relaxation(demand: np.ndarray) -> Relaxation:
    """Solve the LP relaxation using multiplicative weights and column generation.

    Each length has a dual price, which rises while the length is under-covered and falls while
    it is over-covered. A configuration's usage rises while its total price exceeds the cost of a
    bin. Between these updates, a knapsack pricing step adds the highest-value configurations.
    """
    capacity = len(demand) - 1
    prices = np.arange(capacity + 1) / capacity
    usage = {
        bin_: float(n) for bin_, n in _best_fit_decreasing(Counter(), demand).items()
    }
    lower_bound = 0.0
    for _ in range(PRICING_PASSES if usage else 0):
        configurations, best_value = _solve_pricing_problem(prices, demand)
        lower_bound = max(lower_bound, float(prices @ demand) / best_value)
        for configuration in configurations:
            usage.setdefault(
                configuration, _INITIAL_USAGE * _max_copies(configuration, demand)
            )
        usage = _update_weights(usage, prices, demand)
    return Relaxation(usage, lower_bound)


def _solve_pricing_problem(
    prices: np.ndarray, demand: np.ndarray
) -> tuple[list[Configuration], float]:
    """Return the best configuration containing each demanded length, and the maximum bin value."""
    capacity = len(demand) - 1
    lengths = np.flatnonzero(demand)[::-1]
    best_value = np.zeros(capacity + 1)
    first_length = [0] * (capacity + 1)
    for space in range(lengths[-1], capacity + 1):
        feasible_lengths = lengths[lengths <= space]
        candidate_values = (
            prices[feasible_lengths] + best_value[space - feasible_lengths]
        )
        best_index = candidate_values.argmax()
        best_value[space], first_length[space] = candidate_values[best_index], int(
            feasible_lengths[best_index]
        )

    def backtrack(length: int) -> Iterator[int]:
        space = capacity
        while length:
            yield length
            space -= length
            length = first_length[space]

    return [
        tuple(sorted(backtrack(n), reverse=True)) for n in lengths.tolist()
    ], best_value[capacity]


def _update_weights(
    usage: dict[Configuration, float], prices: np.ndarray, demand: np.ndarray
) -> dict[Configuration, float]:
    """Update ``prices`` in place and return the new usage, dropping negligible entries."""
    amounts = np.array(list(usage.values()))
    lengths = np.fromiter(
        (length for configuration in usage for length in configuration), np.int64
    )
    config_indices = np.repeat(
        np.arange(len(usage)), [len(configuration) for configuration in usage]
    )
    shares = lengths / np.bincount(config_indices, lengths)[config_indices]
    for _ in range(_UPDATES_PER_PASS):
        coverage = np.bincount(lengths, amounts[config_indices], len(demand))
        shortfall = np.clip(np.log((demand + 1e-9) / (coverage + 1e-9)), -1, 1)
        prices *= np.exp(_PRICE_LEARNING_RATE * shortfall)
        profit = np.bincount(config_indices, prices[lengths]) - 1
        weighted_shortfall = np.bincount(config_indices, shares * shortfall[lengths])
        amounts *= np.exp(
            np.clip(_USAGE_LEARNING_RATE * profit + weighted_shortfall, -1, 1)
        )
    return {bin_: n for bin_, n in zip(usage, amounts.tolist()) if n > _MIN_USAGE}


def _round_solution(
    usage: dict[Configuration, float], demand: np.ndarray, threshold: float
) -> Counter[Configuration]:
    """Take the integer parts, round up fractions of at least ``threshold``, and best-fit the rest."""
    bins, remaining = Counter(), demand.copy()
    integer_parts = sorted(
        ((int(n), bin_) for bin_, n in usage.items() if n >= 1), reverse=True
    )
    fractional_parts = sorted(
        ((n % 1, bin_) for bin_, n in usage.items() if n % 1 >= threshold), reverse=True
    )
    for requested, configuration in [
        *integer_parts,
        *((1, bin_) for _, bin_ in fractional_parts),
    ]:
        if copies := min(requested, int(_max_copies(configuration, remaining))):
            bins[configuration] += copies
            np.subtract.at(remaining, list(configuration), copies)
    return _best_fit_decreasing(bins, remaining)


def _max_copies(configuration: Configuration, supply: np.ndarray) -> float:
    return min(
        supply[length] / configuration.count(length) for length in set(configuration)
    )


def _best_fit_decreasing(
    bins: Counter[Configuration], demand: np.ndarray
) -> Counter[Configuration]:
    """Add each item, longest first, to the fullest bin it fits. Identical bins are filled in bulk."""
    capacity = len(demand) - 1
    bins_by_space = [[] for _ in range(capacity + 1)]
    for configuration, count in [*bins.items(), ((), int(demand.sum()))]:
        bins_by_space[capacity - sum(configuration)].append((configuration, count))
    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            space = next(
                space for space in range(length, capacity + 1) if bins_by_space[space]
            )
            configuration, count = bins_by_space[space].pop()
            items_per_bin = min(space // length, remaining)
            n_filled = min(count, remaining // items_per_bin)
            bins_by_space[space - items_per_bin * length].append(
                (configuration + (length,) * items_per_bin, n_filled)
            )
            if n_filled < count:
                bins_by_space[space].append((configuration, count - n_filled))
            remaining -= items_per_bin * n_filled
    packed = Counter()
    for configuration, count in (
        entry for bucket in bins_by_space[:capacity] for entry in bucket
    ):
        packed[tuple(sorted(configuration, reverse=True))] += count
    return packed

"""Bin packing over a length histogram, by solving and rounding the configuration linear program (LP).

A *configuration* is the item lengths in one bin, in descending order. The LP finds the usage of each configuration that
covers all items with the fewest bins. Its size depends only on the bin capacity, not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from itertools import chain

import numpy as np

Configuration = tuple[int, ...]

ROUNDING_PASSES = 4
ROUNDED_UP_SHARE = 0.6
PRICING_ROUNDS = 32
STEPS_PER_PRICING = 60
# Good configurations have similar values, so usage needs a large learning rate and prices a small one.
USE_RATE, PRICE_RATE = 15.0, 0.003
# Fractions of a configuration's maximum usage: its initial usage, and the threshold for pruning it.
ENTRY_SHARE, EXIT_SHARE = 1e-2, 1e-3


def plan_bins(counts: np.ndarray) -> Counter[Configuration]:
    """Return the number of bins per configuration, providing exactly ``counts[length]`` slots for each length.

    The bin capacity is the last index of ``counts``. Usage is rounded down, or up for the largest fractional parts.
    The LP is then re-solved for the remaining items, and any final remainder is packed with best-fit decreasing.
    """
    bins: Counter[Configuration] = Counter()
    remaining = counts.copy()

    def allocate_bins(configuration: Configuration, n_requested: int) -> int:
        lengths, copies = np.unique(configuration, return_counts=True)
        if n_bins := min(n_requested, int((remaining[lengths] // copies).min())):
            bins[configuration] += n_bins
            remaining[lengths] -= n_bins * copies
        return n_bins

    for _ in range(ROUNDING_PASSES):
        usage = solve_relaxation(remaining)
        for configuration in sorted(usage, key=usage.get, reverse=True):
            allocate_bins(configuration, int(usage[configuration]))
        fractions = {
            configuration: weight % 1 for configuration, weight in usage.items()
        }
        n_to_round_up = int(ROUNDED_UP_SHARE * sum(fractions.values()))
        for configuration in sorted(fractions, key=fractions.get, reverse=True):
            n_to_round_up -= allocate_bins(configuration, min(1, n_to_round_up))
    return pack_best_fit_decreasing(remaining, bins)


def solve_relaxation(counts: np.ndarray) -> dict[Configuration, float]:
    """Return the fractional usage of each configuration, using multiplicative weights on dual prices and usage.

    Prices rise for under-covered lengths, and usage rises for configurations whose value exceeds the cost of a bin.
    Between rounds, knapsack column generation adds the best configuration for each length at the current prices.
    """
    capacity = len(counts) - 1
    usage = {
        configuration: float(n_bins)
        for configuration, n_bins in pack_best_fit_decreasing(counts, Counter()).items()
    }
    prices = np.where(counts > 0, np.arange(capacity + 1) / capacity, 0.0)
    for _ in range(PRICING_ROUNDS if usage else 0):
        usage = {
            config: weight
            for config, weight in usage.items()
            if weight > EXIT_SHARE * _max_configuration_uses(config, counts)
        }
        for configuration in best_configurations(prices):
            usage.setdefault(
                configuration,
                ENTRY_SHARE * _max_configuration_uses(configuration, counts),
            )
        usage, prices = _reweight(usage, prices, counts)
    return usage


def _max_configuration_uses(configuration: Configuration, counts: np.ndarray) -> float:
    return min(
        counts[length] / copies for length, copies in Counter(configuration).items()
    )


def _reweight(
    usage: dict[Configuration, float], prices: np.ndarray, counts: np.ndarray
) -> tuple[dict[Configuration, float], np.ndarray]:
    """Run one round of updates. Usage also responds directly to shortages, to damp oscillation around the optimum."""
    entries = [
        (column, *entry)
        for column, lengths in enumerate(usage)
        for entry in Counter(lengths).items()
    ]
    column, length, copies = map(np.array, zip(*entries))
    weights = np.array(list(usage.values()))
    share = copies * length / np.bincount(column, copies * length)[column]
    for _ in range(STEPS_PER_PRICING):
        coverage = np.bincount(length, weights[column] * copies, len(counts))
        shortage = np.log(
            np.maximum(counts, EXIT_SHARE) / np.maximum(coverage, EXIT_SHARE)
        )
        prices = prices * np.exp(PRICE_RATE * np.clip(shortage, -1, 1))
        profit = np.bincount(column, prices[length] * copies) - 1
        weights *= np.exp(
            np.clip(USE_RATE * profit, -1, 1)
            + np.bincount(column, share * shortage[length])
        )
    return dict(zip(usage, weights.tolist())), prices


def best_configurations(prices: np.ndarray) -> list[Configuration]:
    """Return the highest-value configuration containing each length with a nonzero price, by dynamic programming."""
    capacity = len(prices) - 1
    best_values = np.zeros(capacity + 1)
    solutions = [()]
    for size in range(1, capacity + 1):
        gains = prices[1 : size + 1] + best_values[size - 1 :: -1]
        length = int(gains.argmax()) + 1
        best_values[size] = gains[length - 1]
        solutions.append(
            (length, *solutions[size - length])
            if prices[length]
            else solutions[size - length]
        )
    return [
        _merge_configurations((length,), solutions[capacity - length])
        for length in np.flatnonzero(prices).tolist()
    ]


def pack_best_fit_decreasing(
    counts: np.ndarray, bins: Counter[Configuration]
) -> Counter[Configuration]:
    """Return ``bins`` with the items in ``counts`` added, longest first, each to the tightest bin that fits it.

    Identical bins are filled as a group, so the running time does not grow with the counts.
    """
    capacity = len(counts) - 1
    groups = sorted(
        (capacity - sum(config), config, n_bins) for config, n_bins in bins.items()
    )
    for length in np.flatnonzero(counts)[::-1].tolist():
        n_items = int(counts[length])
        while n_items:
            best_fit_index = bisect_left(groups, (length,))
            is_new = best_fit_index == len(groups)
            free_space, config, n_bins = (
                (capacity, (), n_items) if is_new else groups.pop(best_fit_index)
            )
            copies = min(free_space // length, n_items)
            n_filled = min(n_bins, n_items // copies)
            insort(
                groups,
                (
                    free_space - copies * length,
                    _merge_configurations(config, (length,) * copies),
                    n_filled,
                ),
            )
            if n_filled < n_bins and not is_new:
                insort(groups, (free_space, config, n_bins - n_filled))
            n_items -= n_filled * copies
    packed: Counter[Configuration] = Counter()
    for _, config, n_bins in groups:
        packed[config] += n_bins
    return packed


def _merge_configurations(*parts: Configuration) -> Configuration:
    return tuple(sorted(chain(*parts), reverse=True))

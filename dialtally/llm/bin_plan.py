"""Bin packing by linear grouping, computed from a histogram of item lengths.

Implements the scheme of Fernandez de la Vega and Lueker (1981), with configurations found by
Gilmore and Gomory's column generation (1961). Identical bins are stored as a single ``BinRun``, so
the plan's size and cost depend on the capacity and not on the number of items.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7

# Column generation stops once the bin count is provably within this fraction of the optimum.
_OPTIMALITY_GAP = 2e-4

ItemQueue = deque[list[int]]
"""Unassigned items as ``[length, count]`` pairs, in descending order of length."""


class BinRun(NamedTuple):
    """A run of ``bins`` identical bins, each holding items with the given ``lengths``."""

    bins: int
    lengths: tuple[int, ...]


def plan_bins(
    histogram: Mapping[int, int], capacity: int, groups: int, small: int
) -> list[BinRun]:
    """Pack ``histogram[length]`` items of each length. Lengths up to ``small`` only fill gaps."""
    large = {
        length: count
        for length, count in histogram.items()
        if small < length < capacity
    }
    queues = build_linear_groups(large, groups)
    sizes = np.array(list(queues), int)
    demand = np.array(
        [sum(count for _, count in queue) for queue in queues.values()], float
    )
    runs = []
    for configuration, n_bins in solve_configuration_lp(sizes, demand, capacity):
        runs += _fill_slots(
            n_bins, [queues[size] for size in np.repeat(sizes, configuration)]
        )
    rest = Counter(
        {length: count for length, count in histogram.items() if length not in large}
    )
    for queue in queues.values():
        for length, count in queue:
            rest[length] += count
    return best_fit_decreasing(runs, rest, capacity)


def build_linear_groups(
    histogram: Mapping[int, int], groups: int
) -> dict[int, ItemQueue]:
    """Split the items, longest first, into equal-count groups keyed by their maximum length."""
    group_size = -(-sum(histogram.values()) // groups)
    queues: dict[int, ItemQueue] = {}
    free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                queue = queues.setdefault(length, deque())
                free_slots = group_size
            n_assigned = min(count, free_slots)
            queue.append([length, n_assigned])
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return queues


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Solve the configuration LP and return (items per size, bin count) pairs, rounded down."""
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1.0 / (capacity // sizes))
    # Perturb the demands: equal values tie in the ratio test and can make the simplex method cycle.
    primal = basis_inv @ (
        demand / demand.max() + np.random.default_rng(0).random(len(sizes)) * 1e-7
    )
    while True:
        duals = basis_inv.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, duals, capacity)
        gains = candidates @ duals - 1
        lower_bound = demand @ sizes / capacity / demand.max()
        if min(gains.max(), primal.sum() / lower_bound - 1) <= _OPTIMALITY_GAP:
            break
        while gains.max() > _OPTIMALITY_GAP:
            entering = candidates[gains.argmax()]
            nonzero = np.flatnonzero(entering)
            direction = basis_inv[:, nonzero] @ entering[nonzero]
            rows = np.flatnonzero(direction > _TOLERANCE)
            leaving = rows[np.argmin(primal[rows] / direction[rows])]
            step = primal[leaving] / direction[leaving]
            pivot = basis_inv[leaving] / direction[leaving]
            primal -= step * direction
            basis_inv -= np.outer(direction, pivot)
            basis[leaving], primal[leaving], basis_inv[leaving] = entering, step, pivot
            gains -= gains.max() * (candidates @ pivot)
    bin_counts = np.floor(basis_inv @ demand + 1e-6)
    return [(row, int(count)) for row, count in zip(basis, bin_counts) if count > 0]


def _solve_pricing_knapsack(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find the highest-value configuration containing each size."""
    best_value = np.zeros(capacity + 1)
    last_item = np.zeros(capacity + 1, int)
    # Capacities that differ by less than the smallest size are independent and can be batched.
    for start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(start, min(start + sizes.min(), capacity + 1))
        remaining = capacities[:, None] - sizes
        values = np.where(remaining >= 0, best_value[remaining.clip(0)] + duals, 0)
        best_value[capacities], last_item[capacities] = values.max(axis=1).clip(
            0
        ), values.argmax(axis=1)
    candidates = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(rows := np.flatnonzero(best_value[capacities] > 0)):
        chosen = last_item[capacities[rows]]
        candidates[rows, chosen] += 1
        capacities[rows] -= sizes[chosen]
    return candidates


def _fill_slots(n_bins: int, slots: list[ItemQueue]) -> list[BinRun]:
    """Fill each slot in a configuration's bins with actual items from that slot's group."""
    runs = [BinRun(n_bins, ())]
    for queue in slots:
        filled = []
        for count, lengths in runs:
            while count and queue:
                n_assigned = min(count, queue[0][1])
                filled.append(BinRun(n_assigned, (*lengths, queue[0][0])))
                count -= n_assigned
                queue[0][1] -= n_assigned
                if not queue[0][1]:
                    queue.popleft()
            if count:
                filled.append(BinRun(count, lengths))
        runs = filled
    return [run for run in runs if run.lengths]


def best_fit_decreasing(
    runs: list[BinRun], items: Mapping[int, int], capacity: int
) -> list[BinRun]:
    """Assign each item, longest first, to the fullest bin it fits in, or open a new bin."""
    runs_by_free_space: list[list[BinRun]] = [[] for _ in range(capacity + 1)]

    def add_run(n_bins: int, lengths: tuple[int, ...]) -> None:
        if n_bins and lengths:
            runs_by_free_space[capacity - sum(lengths)].append(BinRun(n_bins, lengths))

    for run in runs:
        add_run(*run)
    for length, count in sorted(items.items(), reverse=True):
        while count:
            free = next(
                (n for n in range(length, capacity) if runs_by_free_space[n]), capacity
            )
            n_bins, lengths = (
                runs_by_free_space[free].pop() if free < capacity else (count, ())
            )
            # A bin that receives an item remains the best fit for as long as the next item fits.
            items_per_bin = min(free // length, count)
            bins_used = min(n_bins, count // items_per_bin)
            add_run(bins_used, lengths + (length,) * items_per_bin)
            add_run(n_bins - bins_used, lengths)
            count -= bins_used * items_per_bin
    return [run for bucket in runs_by_free_space for run in bucket]

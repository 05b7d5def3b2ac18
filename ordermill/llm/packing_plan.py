"""Plan sequence packing from a histogram of chunk lengths using linear grouping.

Uses the bin packing scheme of Fernandez de la Vega and Lueker (1981), with configurations optimised
by column generation (Gilmore and Gomory, 1961). Sequences with the same layout are stored as one
run, so plan size depends on the sequence capacity rather than the number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7
_PIVOTS_PER_SIZE = 20


class Run(NamedTuple):
    """A group of sequences with the same layout, given as `(length, copies)` pairs."""

    sequences: int
    contents: tuple[tuple[int, int], ...]
    free: int

    def adding(self, length: int, copies: int, num_sequences: int) -> Run:
        return Run(
            num_sequences,
            (*self.contents, (length, copies)),
            self.free - length * copies,
        )


def plan_sequences(
    histogram: Mapping[int, int],
    capacity: int,
    num_groups: int,
    small_chunk_ratio: float,
) -> list[Run]:
    """Return runs that hold exactly the chunks in `histogram`, which maps length to count.

    Chunks longer than `small_chunk_ratio * capacity` are considered large. Their lengths are
    rounded up within `num_groups` groups of equal cardinality, and the configuration LP is solved
    for those few sizes. Large chunks left over after rounding the solution down to whole sequences
    are placed by best fit, followed by the small chunks.
    """
    large_counts = {
        size: n
        for size, n in histogram.items()
        if small_chunk_ratio * capacity < size < capacity
    }
    length_groups = _group_lengths(large_counts, num_groups)
    sizes = np.array(list(length_groups), int)
    demand = np.array(
        [sum(n for _, n in queue) for queue in length_groups.values()], float
    )
    runs: list[Run] = []
    for configuration, num_sequences in _solve_configuration_lp(
        sizes, demand, capacity
    ):
        runs += _fill_configuration(
            configuration, num_sequences, length_groups, capacity
        )
    remaining = Counter(
        {size: n for size, n in histogram.items() if size not in large_counts}
    )
    for queue in length_groups.values():
        for length, count in queue:
            remaining[length] += count
    return _pack_best_fit_decreasing(
        [run for run in runs if run.contents], remaining, capacity
    )


def _group_lengths(histogram: Mapping[int, int], num_groups: int) -> dict[int, deque]:
    """Map each rounded-up size to the `(length, count)` pairs it covers, longest first."""
    cardinality = -(-sum(histogram.values()) // num_groups)
    length_groups: dict[int, deque] = {}
    free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                group = length_groups.setdefault(length, deque())
                free_slots = cardinality
            num_assigned = min(count, free_slots)
            group.append((length, num_assigned))
            count = count - num_assigned
            free_slots = free_slots - num_assigned
    return length_groups


def _solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Solve the LP and yield each configuration's sizes and its sequence count, rounded down.

    Starting from one chunk per sequence, each simplex pivot adds the configuration with the highest
    value at the current dual prices. Every intermediate solution satisfies the demand.
    """
    if not len(sizes):
        return
    basis = [[size] for size in sizes.tolist()]
    basis_inverse = np.eye(len(sizes))
    solution = demand.copy()
    # Groups of equal cardinality tie in every ratio test; a small perturbation prevents cycling.
    solution += np.random.default_rng(0).uniform(0, 1e-4, len(sizes))
    knapsack = _Knapsack(sizes, capacity)
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        entering = knapsack.most_valuable(basis_inverse.sum(axis=0))
        direction = basis_inverse[:, entering].sum(axis=1)
        if direction.sum() <= 1 + _TOLERANCE:
            break
        candidates = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidates[np.argmin(solution[candidates] / direction[candidates])]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        step = solution[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        solution -= step * direction
        basis_inverse[leaving], solution[leaving], basis[leaving] = (
            pivot_row,
            step,
            sizes[entering].tolist(),
        )
    for configuration, num_sequences in zip(
        basis, np.floor(solution + 0.01).astype(int).tolist()
    ):
        if num_sequences > 0:
            yield configuration, num_sequences


class _Knapsack:
    """Unbounded knapsack solver that finds the highest-value configuration for one sequence."""

    def __init__(self, sizes: np.ndarray, capacity: int):
        self._sizes, self._capacity = sizes, capacity
        self._layers = []
        capacities = np.array([capacity])
        while len(capacities):
            residuals = np.maximum(capacities[:, None] - sizes, -1)
            self._layers.insert(0, (capacities, residuals))
            capacities = np.unique(residuals[residuals >= sizes.min()])

    def most_valuable(self, prices: np.ndarray) -> list[int]:
        # The last entry (index -1) is a sentinel for sizes that do not fit.
        best_value = np.append(np.zeros(self._capacity + 1), -np.inf)
        best_item = np.zeros(self._capacity + 1, int)
        for capacities, residuals in self._layers:
            values = best_value[residuals] + prices
            best_item[capacities] = best_idx = values.argmax(axis=1)
            best_value[capacities] = np.maximum(
                values[np.arange(len(capacities)), best_idx], 0
            )
        selected, remaining = [], self._capacity
        while best_value[remaining] > 0:
            selected.append(best_item[remaining])
            remaining -= self._sizes[best_item[remaining]]
        return selected


def _fill_configuration(
    configuration: list[int],
    num_sequences: int,
    length_groups: dict[int, deque],
    capacity: int,
) -> list[Run]:
    """Fill a configuration's slots with actual lengths, removing them from `length_groups`."""
    runs = [Run(num_sequences, (), capacity)]
    for size in configuration:
        queue, next_runs = length_groups[size], []
        for run in runs:
            num_unfilled = run.sequences
            while num_unfilled and queue:
                length, count = queue.popleft()
                num_assigned = min(count, num_unfilled)
                next_runs.append(run.adding(length, 1, num_assigned))
                num_unfilled -= num_assigned
                if count > num_assigned:
                    queue.appendleft((length, count - num_assigned))
            if num_unfilled:
                next_runs.append(run._replace(sequences=num_unfilled))
        runs = next_runs
    return runs


def _pack_best_fit_decreasing(
    runs: list[Run], histogram: Mapping[int, int], capacity: int
) -> list[Run]:
    """Assign each chunk, longest first, to the fullest sequence it fits in, or to a new one."""

    def get_free_capacity(run: Run) -> int:
        return run.free

    runs = sorted(runs, key=get_free_capacity)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            run_idx = bisect_left(runs, length, key=get_free_capacity)
            run = runs.pop(run_idx) if run_idx < len(runs) else Run(count, (), capacity)
            copies = min(run.free // length, count)
            num_filled = min(run.sequences, count // copies)
            insort(runs, run.adding(length, copies, num_filled), key=get_free_capacity)
            if run.contents and num_filled < run.sequences:
                insort(
                    runs,
                    run._replace(sequences=run.sequences - num_filled),
                    key=get_free_capacity,
                )
            count -= num_filled * copies
    return runs

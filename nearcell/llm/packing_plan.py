"""Compute a packing plan from a piece length histogram using non-negative least squares (after Krell et al., 2021).

The cost depends only on the window size, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np

# Lengths are rounded up into this many size buckets for the solver. The final plan uses exact lengths.
NUM_SIZE_BUCKETS = 512

# Pairs of (length or size bucket, piece count).
Combination = tuple[tuple[int, int], ...]


class Layout(NamedTuple):
    """A group of `repeats` sequences, each with the same `contents` and `room` tokens of unused capacity."""

    room: int
    contents: Combination
    repeats: int


def plan_layouts(histogram: Mapping[int, int], window: int) -> list[Layout]:
    """Return layouts with exactly one slot per piece in the histogram. Lengths must be between 1 and `window`."""
    bucket_width = -(-window // NUM_SIZE_BUCKETS)
    capacity = window // bucket_width
    remaining = Counter(histogram)
    lengths_by_size: dict[int, list[int]] = {}
    for length in sorted(+remaining):
        lengths_by_size.setdefault(
            min(-(-length // bucket_width), capacity), []
        ).append(length)
    demand = np.zeros(capacity + 1)
    for size, lengths in lengths_by_size.items():
        demand[size] = sum(remaining[length] for length in lengths)

    candidates = find_exact_fit_combinations(lengths_by_size, capacity)
    repeats = non_negative_least_squares(candidates, demand)
    layouts = []
    for i in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        layouts += _allocate_pieces(
            candidates[i], round(repeats[i]), lengths_by_size, remaining, window
        )
    return _pack_best_fit(layouts, +remaining, window)


def find_exact_fit_combinations(
    sizes: Iterable[int], capacity: int
) -> list[Combination]:
    """Find combinations that fill `capacity` exactly: up to three pieces, or one repeated size plus one other piece."""
    sizes = set(sizes)
    partial_combinations = [
        Counter(pair)
        for pair in combinations_with_replacement(sorted(sizes), 2)
        if sum(pair) <= capacity
    ]
    partial_combinations += [
        Counter({size: count})
        for size in sizes
        for count in range(1, capacity // size + 1)
    ]
    exact_fits = set()
    for size_counts in partial_combinations:
        remainder = capacity - sum(size * count for size, count in size_counts.items())
        if remainder in sizes:
            size_counts[remainder] += 1
        if remainder in sizes or not remainder:
            exact_fits.add(tuple(sorted(size_counts.items(), reverse=True)))
    return sorted(exact_fits, reverse=True)


def non_negative_least_squares(
    combinations: list[Combination], demand: np.ndarray
) -> np.ndarray:
    """Solve for the combination repeat counts that best fit the demand per size, using the Lawson-Hanson method."""
    repeats = np.zeros(len(combinations))
    if not combinations:
        return repeats
    sizes, counts = np.array(
        [(*entries, (0, 0), (0, 0))[:3] for entries in combinations]
    ).T
    norms = np.linalg.norm(counts, axis=0)
    weights = counts / norms
    passive_set = np.empty(0, int)
    solution = np.empty(0)
    columns = np.empty((0, len(demand)))
    gram = np.empty((0, 0))
    for _ in range(4 * len(demand)):
        gains = (weights * (demand - solution @ columns)[sizes]).sum(axis=0)
        best_index = gains.argmax()
        if gains[best_index] <= 1e-6 * demand.max():
            break
        column = np.bincount(sizes[:, best_index], weights[:, best_index], len(demand))
        passive_set = np.append(passive_set, best_index)
        solution = np.append(solution, 0)
        columns = np.vstack([columns, column])
        gram = np.pad(gram, (0, 1))
        gram[-1] = gram[:, -1] = columns @ column
        while (unconstrained := np.linalg.solve(gram, columns @ demand)).min() < 0:
            # Step towards the unconstrained optimum until a repeat count reaches zero, then drop that combination.
            negative_indices = np.flatnonzero(unconstrained < 0)
            step_sizes = solution[negative_indices] / (
                solution[negative_indices] - unconstrained[negative_indices]
            )
            keep_mask = (
                np.arange(len(passive_set)) != negative_indices[step_sizes.argmin()]
            )
            solution = np.maximum(
                solution + step_sizes.min() * (unconstrained - solution), 0
            )[keep_mask]
            passive_set = passive_set[keep_mask]
            columns = columns[keep_mask]
            gram = gram[keep_mask][:, keep_mask]
        solution = unconstrained
    repeats[passive_set] = solution / norms[passive_set]
    return repeats


def _allocate_pieces(
    combination: Combination,
    repeats: int,
    lengths_by_size: Mapping[int, list[int]],
    remaining: Counter,
    window: int,
) -> Iterator[Layout]:
    """Fill up to `repeats` sequences with pieces of the combination's sizes, decrementing `remaining` in place."""
    while repeats:
        contents = []
        for size, needed in combination:
            for length in reversed(lengths_by_size[size]):
                if count := min(needed, remaining[length]):
                    contents.append((length, count))
                    needed -= count
            if needed:
                return
        num_filled = min(
            repeats, *(remaining[length] // count for length, count in contents)
        )
        remaining.subtract({length: count * num_filled for length, count in contents})
        repeats -= num_filled
        yield Layout(
            window - sum(length * count for length, count in contents),
            tuple(contents),
            num_filled,
        )


def _pack_best_fit(
    layouts: Iterable[Layout], remaining: Mapping[int, int], window: int
) -> list[Layout]:
    """Pack the remaining pieces using best-fit decreasing. Sequences with the same layout are filled together."""
    layouts = sorted(layouts)
    for length, num_pieces in sorted(remaining.items(), reverse=True):
        while num_pieces:
            best_index = bisect_left(layouts, (length,))
            free_space, contents, repeats = (
                layouts.pop(best_index)
                if best_index < len(layouts)
                else (window, (), None)
            )
            count = min(free_space // length, num_pieces)
            num_filled = min(repeats or num_pieces, num_pieces // count)
            insort(
                layouts,
                Layout(
                    free_space - length * count,
                    (*contents, (length, count)),
                    num_filled,
                ),
            )
            if repeats and repeats > num_filled:
                insort(layouts, Layout(free_space, contents, repeats - num_filled))
            num_pieces -= count * num_filled
    return layouts

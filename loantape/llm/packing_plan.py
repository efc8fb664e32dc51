"""Plan which chunk lengths to pack together, and how many times, from a length histogram.

This follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The cost
depends only on the window size, not on the number of chunks.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class Layout(NamedTuple):
    """The chunk lengths packed into one sequence, and the number of sequences with that layout."""

    lengths: tuple[int, ...]
    repeats: int


def plan_layouts(
    histogram: Mapping[int, int], window: int, depth: int = 4, classes: int = 256
) -> list[Layout]:
    """Return layouts that cover every chunk exactly once without exceeding the window.

    Lengths are rounded up into at most `classes` buckets. All combinations of up to `depth` buckets
    that fill the window are fitted to the histogram by non-negative least squares. The repeat
    counts are rounded, and any remaining chunks are packed greedily.
    """
    remaining = +Counter(histogram)
    bucket_width = -(-window // classes)
    capacity = window // bucket_width
    buckets = [
        range(bucket_width * c, max(bucket_width * (c - 1), 0), -1)
        for c in range(capacity + 1)
    ]
    demand = np.array(
        [sum(remaining[length] for length in lengths) for lengths in buckets], float
    )
    combinations = enumerate_exact_combinations(np.flatnonzero(demand), capacity, depth)
    repeats = np.rint(fit_repeat_counts(combinations, demand)).astype(np.int64)
    layouts = []
    for index in sorted(np.flatnonzero(repeats), key=lambda i: -repeats[i]):
        slot_buckets = [buckets[c] for c in combinations[index] if c]
        layouts += _assign_exact_lengths(slot_buckets, int(repeats[index]), remaining)
    return [*layouts, *_generate_greedy_layouts(remaining, window)]


def enumerate_exact_combinations(
    sizes: np.ndarray, capacity: int, depth: int
) -> np.ndarray:
    """Return every multiset of up to `depth` sizes that sums to `capacity`, as zero-padded rows."""
    sizes = np.concatenate([[0], sizes]).astype(np.int64)
    prefixes = np.zeros((1, 1), np.int64)
    for slots_left in range(depth, 1, -1):
        free_space = capacity - prefixes.sum(axis=1, keepdims=True)
        prefix_idx, size_idx = np.nonzero(
            (sizes >= prefixes[:, -1:]) & (sizes * slots_left <= free_space)
        )
        prefixes = np.column_stack([prefixes[prefix_idx], sizes[size_idx]])
    last_sizes = capacity - prefixes.sum(axis=1)
    return np.column_stack([prefixes[:, 1:], last_sizes])[np.isin(last_sizes, sizes)]


def fit_repeat_counts(combinations: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Fit non-negative repeat counts so that the usage of each size best matches `demand[size]`.

    The Lawson-Hanson active-set method selects no more combinations than there are sizes, so
    rounding loses little. Only the matrix columns of active combinations are materialized.
    """
    sizes_by_slot = np.ascontiguousarray(combinations.T)
    active = np.empty(0, np.int64)
    repeats = np.empty(0)
    usage_matrix = np.empty((len(demand), 0))
    tolerance, error = 1e-9 * demand.max(), np.inf
    while len(combinations):
        residual = demand - usage_matrix @ repeats
        gains = sum(residual[sizes] for sizes in sizes_by_slot)
        best = gains.argmax()
        prev_error = error
        error = residual @ residual
        # Each iteration reduces the error until only floating-point noise remains.
        if gains[best] <= tolerance or error >= prev_error:
            break
        column = np.bincount(combinations[best], combinations[best] > 0, len(demand))
        active = np.append(active, best)
        repeats = np.append(repeats, 0.0)
        usage_matrix = np.column_stack([usage_matrix, column])
        while (
            is_negative := (unconstrained := _solve_least_squares(usage_matrix, demand))
            < 0
        ).any():
            # Step toward the unconstrained solution until the first count reaches zero, then drop
            # that combination from the active set.
            step_sizes = repeats[is_negative] / (
                repeats[is_negative] - unconstrained[is_negative]
            )
            repeats = repeats + step_sizes.min() * (unconstrained - repeats)
            keep_mask = (
                np.arange(len(active))
                != np.flatnonzero(is_negative)[step_sizes.argmin()]
            )
            active = active[keep_mask]
            repeats = repeats[keep_mask].clip(0)
            usage_matrix = usage_matrix[:, keep_mask]
        repeats = unconstrained
    return np.bincount(active, repeats, len(combinations))


def _solve_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    # A small ridge term keeps the system solvable if rounding admits a linearly dependent column.
    gram = matrix.T @ matrix + 1e-12 * np.eye(matrix.shape[1])
    return np.linalg.solve(gram, matrix.T @ target)


def _allocate_layout(
    lengths: list[int], max_repeats: int, remaining: Counter
) -> Layout:
    """Allocate as many repeats as possible, up to `max_repeats`, updating `remaining` in place."""
    required = Counter(lengths)
    repeats = min(
        max_repeats, *(remaining[length] // count for length, count in required.items())
    )
    remaining.subtract({length: count * repeats for length, count in required.items()})
    return Layout(tuple(sorted(lengths, reverse=True)), repeats)


def _assign_exact_lengths(
    slot_buckets: list[range], repeats: int, remaining: Counter
) -> Iterator[Layout]:
    """Fill each slot of a combination with a length from its bucket, until a bucket runs out."""
    while repeats:
        lengths = []
        for bucket in slot_buckets:
            length = next((n for n in bucket if remaining[n] > lengths.count(n)), None)
            if length is None:
                return
            lengths.append(length)
        layout = _allocate_layout(lengths, repeats, remaining)
        repeats -= layout.repeats
        yield layout


def _generate_greedy_layouts(remaining: Counter, window: int) -> Iterator[Layout]:
    """Start each sequence with the longest remaining chunk, and fill it as fully as possible."""
    for longest in sorted(remaining, reverse=True):
        while count := remaining[longest]:
            yield _allocate_layout(
                [longest, *_find_best_fit(remaining, longest, window - longest)],
                count,
                remaining,
            )


def _find_best_fit(remaining: Counter, first_length: int, free_space: int) -> list[int]:
    """Return the chunk lengths that best fill `free_space`, using a bitset subset-sum search.

    Long chunks are preferred so that short ones remain available to fill later gaps.
    """
    history = []
    reachable = 1
    sum_mask = (2 << free_space) - 1
    for length in range(min(free_space, first_length), 0, -1):
        for _ in range(
            min(remaining[length] - (length == first_length), free_space // length)
        ):
            # Bit n of `reachable` is set if a subset of the chunks considered so far sums to n.
            history.append((length, reachable))
            reachable |= (reachable << length) & sum_mask
        if reachable >> free_space:
            break
    total, lengths = reachable.bit_length() - 1, []
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            lengths.append(length)
            total -= length
    return lengths

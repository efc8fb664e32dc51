"""Depth-limited suffix arrays over one shard of bytes, sorted only up to the match length.

Suffixes are compared as if the text were padded with zero bytes.
"""

import numpy as np

from loantape.llm import ragged

_INITIAL_PREFIX_BYTES = 5


def read_uint64_words(text: np.ndarray, padding: int = 0) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, plus `padding` offsets past the end."""
    padded = np.concatenate([text, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(text) + padding, "<u8", padded, strides=1)


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix offsets of `text`, sorted by the first `depth` bytes of each suffix.

    Uses the prefix doubling of Larsson and Sadakane, "Faster Suffix Sorting" (2007). Suffixes with
    equal prefixes form a group, ranked by its position in the array. Sorting a group by the ranks
    of the suffixes that follow the prefix doubles the depth. Singleton groups are skipped.
    """
    suffix_array = np.empty(len(text), np.int32)
    ranks = np.zeros(len(text) + depth, np.uint32)
    rank_bits = len(text).bit_length()
    # The `suffix_array` indices that are not final yet, and the suffixes stored at them.
    pending_indices = suffixes = np.arange(len(text), dtype=np.int32)
    keys = read_uint64_words(text).byteswap() >> np.uint64(
        64 - 8 * _INITIAL_PREFIX_BYTES
    )
    key_bits = 8 * _INITIAL_PREFIX_BYTES
    sorted_depth = _INITIAL_PREFIX_BYTES
    while len(pending_indices):
        keys, suffixes = _sort_key_value_pairs(keys, key_bits, suffixes, rank_bits)
        suffix_array[pending_indices] = suffixes
        if sorted_depth >= depth:
            break
        bounds = ragged.find_run_bounds(keys)
        group_sizes = np.diff(bounds)
        ranks[suffixes] = group_ranks = np.repeat(
            pending_indices[bounds[:-1]] + 1, group_sizes
        )
        is_tied = np.repeat(group_sizes > 1, group_sizes)
        pending_indices = pending_indices[is_tied]
        suffixes = suffixes[is_tied]
        group_ranks = group_ranks[is_tied]
        step = min(sorted_depth, depth - sorted_depth)
        keys = (
            group_ranks.astype(np.uint64) << np.uint64(rank_bits)
            | ranks[suffixes + step]
        )
        key_bits = 2 * rank_bits
        sorted_depth = sorted_depth + step
    return suffix_array


def _sort_key_value_pairs(
    keys: np.ndarray, key_bits: int, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort by key, then value. Pairs that fit are packed into a uint64, which sorts much faster."""
    if key_bits + value_bits > 64:
        order = np.lexsort([values, keys])
        return keys[order], values[order]
    packed = keys << np.uint64(value_bits) | values.view(np.uint32)
    packed.sort()
    return packed >> np.uint64(value_bits), packed.astype(np.int32) & (
        2**value_bits - 1
    )


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor, up to `depth`.

    Follows Kasai et al. (2001) in processing suffixes in text order: if a suffix and its
    predecessor remain adjacent after dropping their first byte, the LCP decreases by one. Bytes are
    therefore compared only at the end of each such run, vectorized across all runs.
    """
    size = len(text)
    if not size:
        return np.zeros(0, np.int64)
    words = read_uint64_words(text, depth + 1)
    predecessors = np.empty(size, np.int32)
    predecessors[suffix_array] = np.concatenate([[size], suffix_array[:-1]])
    continues_run = (np.diff(predecessors) == 1) & (
        text[:-1] == text.take(predecessors[:-1], mode="clip")
    )
    run_ends = np.append(np.flatnonzero(~continues_run), size - 1)

    match_lengths = np.zeros(len(run_ends), np.int64)
    active_runs = np.arange(len(run_ends))
    for offset in range(0, depth, 8):
        positions = run_ends[active_runs]
        diff_bits = words[positions + offset] ^ words[predecessors[positions] + offset]
        match_lengths[active_runs] += (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        )
        active_runs = active_runs[diff_bits == 0]

    permuted_lcp = np.repeat(
        run_ends + match_lengths, np.diff(run_ends, prepend=-1)
    ) - np.arange(size)
    lcp = np.minimum(permuted_lcp, depth)[suffix_array]
    lcp[0] = 0
    return lcp


def merge_sorted_runs(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the indices that merge the sorted runs delimited by `bounds`, using binary search."""
    if len(bounds) <= 2:
        return np.arange(bounds[0], bounds[-1])
    middle = len(bounds) // 2
    left = merge_sorted_runs(keys, bounds[: middle + 1])
    right = merge_sorted_runs(keys, bounds[middle:])
    return np.insert(
        left, np.searchsorted(keys[left], keys[right], side="right"), right
    )

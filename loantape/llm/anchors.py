"""Assign each byte window an anchor: a substring selected by the window's content alone.

Identical windows have identical anchors, and about 15 adjacent windows share one. Selection follows
Groot Koerkamp and Pibiri, "The mod-minimizer" (2024), whose anchors are over half a window long.
"""

from typing import NamedTuple

import numpy as np

from loantape.llm.suffix_array import read_uint64_words

MIN_WINDOW, MAX_WINDOW = 8, 30_000

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Positions within a chunk fit in 16 bits, and its arrays fit in the CPU cache.
_CHUNK_SIZE = 2**16


class AnchorSpans(NamedTuple):
    """Spans of windows that start in [`start`, `end`), lie in `text` and share an `anchor` hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray


def find_anchor_spans(
    data: np.ndarray, bounds: np.ndarray, window_size: int
) -> AnchorSpans:
    """Return spans covering every window within a single text of a ragged array exactly once."""
    seed_length = 7 + window_size % 2
    num_candidates = (window_size - seed_length + 1) // 2
    num_windows = max(len(data) - window_size + 1, 0)
    anchors = np.empty(num_windows, np.int32)
    for offset in range(0, num_windows, _CHUNK_SIZE - window_size + 1):
        positions = _find_anchor_positions(
            data[offset : offset + _CHUNK_SIZE], seed_length, num_candidates
        )
        anchors[offset : offset + len(positions)] = positions + np.uint32(offset)

    is_boundary = np.ones(num_windows + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    is_boundary[
        np.concatenate([bounds, bounds - window_size + 1]).clip(0, num_windows)
    ] = True
    span_bounds = np.flatnonzero(is_boundary)
    text_indices = np.searchsorted(bounds, span_bounds[:-1], side="right") - 1
    is_within_text = span_bounds[:-1] + window_size <= bounds[text_indices + 1]
    starts = span_bounds[:-1][is_within_text]
    hashes = hash_windows(data, anchors[starts], window_size - num_candidates + 1)
    return AnchorSpans(
        text_indices[is_within_text], starts, span_bounds[1:][is_within_text], hashes
    )


def _find_anchor_positions(
    chunk: np.ndarray, seed_length: int, num_candidates: int
) -> np.ndarray:
    """Locate each window's minimum-hash seed, taking its window offset modulo `num_candidates`."""
    seeds = read_uint64_words(chunk)[: len(chunk) - seed_length + 1] << np.uint64(
        64 - 8 * seed_length
    )
    positions = np.arange(len(seeds), dtype=np.uint32)
    minima = (seeds * _HASH_MULTIPLIER >> np.uint64(48)).astype(
        np.uint32
    ) << 16 | positions
    width = 1
    while step := min(width, 2 * num_candidates - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    argmin = minima & 0xFFFF
    return argmin - np.uint32(num_candidates) * (
        argmin - positions[: len(argmin)] >= num_candidates
    )


def hash_windows(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of the `length` bytes at each start offset."""
    words = read_uint64_words(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes = (hashes ^ words[starts + offset]) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes * _HASH_MULTIPLIER


def assign_hash_ranges(hashes: np.ndarray, num_ranges: int) -> np.ndarray:
    """Assign each hash to one of `num_ranges` equal-width ranges."""
    return ((hashes >> np.uint64(32)) * np.uint64(num_ranges) >> np.uint64(32)).astype(
        np.int64
    )

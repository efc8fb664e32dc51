"""Vectorized byte-pair encoding (BPE) merges over a ragged array of pre-tokens."""

from collections.abc import Mapping

import numpy as np

from loantape.llm import ragged

# Bytes that byte-level vocabularies map to their own code point. The rest map to U+0100 onward.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_MERGED_SENTINEL = -1


def is_plain_bpe(model: Mapping) -> bool:
    """Return whether `MergeTable` supports this `model` section of a tokenizer JSON file."""
    return model.get("type", "BPE") == "BPE" and not any(
        map(model.get, _UNSUPPORTED_OPTIONS)
    )


class MergeTable:
    """The ranked merges of a byte-level BPE model, stored as arrays for vectorized lookup."""

    def __init__(self, model: Mapping):
        vocabulary = model["vocab"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merge_ids = [
            (vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges
        ]
        left, right, self._merged_ids = np.array(merge_ids, np.int32).reshape(-1, 3).T
        # Sort once for binary search. The last code is a "no merge" sentinel above every pair.
        codes = np.append(_encode_pairs(left, right), np.iinfo(np.int64).max)
        self._pairs, ranks = np.unique(codes, return_index=True)
        self._ranks = ranks.astype(np.int32)
        self._no_rank = len(merge_ids)

        unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        chars = [
            chr(0x100 + unprintable.index(byte) if byte in unprintable else byte)
            for byte in range(256)
        ]
        # Each byte has two ids: at index `byte` inside a pre-token, and at `byte + 256` at its end.
        suffixes = ("", model.get("end_of_word_suffix") or "")
        self._byte_ids = np.array(
            [vocabulary[c + suffix] for suffix in suffixes for c in chars], np.int32
        )
        pairs = np.repeat(self._byte_ids, 512), np.tile(self._byte_ids, 512)
        self._byte_ranks = self._rank(*pairs).reshape(512, 512)

    def merged(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to non-empty byte sequences, and return the token ids and their bounds.

        Each iteration merges all occurrences of the lowest-ranked pair in each sequence. Sequences
        with no mergeable pair are dropped from the working arrays.
        """
        codes = data.astype(np.uint16)
        codes[bounds[1:] - 1] += 256
        # Each symbol is stored at the position of its first byte.
        symbols = self._byte_ids[codes]
        # Positions of the active sequences' symbols, and the rank of the pair starting at each.
        positions = np.arange(len(data))
        ranks = self._byte_ranks[codes, np.roll(codes, -1)]
        lengths = np.diff(bounds)
        while len(lengths):
            active_bounds = ragged.lengths_to_bounds(lengths)
            ranks[active_bounds[1:] - 1] = self._no_rank
            min_ranks = np.minimum.reduceat(ranks, active_bounds[:-1])
            has_merge = min_ranks < self._no_rank
            target_ranks = np.repeat(np.where(has_merge, min_ranks, -1), lengths)
            merge_starts = _drop_overlapping_pairs(
                np.flatnonzero(ranks == target_ranks)
            )
            symbols[positions[merge_starts]] = self._merged_ids[ranks[merge_starts]]
            symbols[positions[merge_starts + 1]] = _MERGED_SENTINEL

            keep_mask = target_ranks >= 0
            keep_mask[merge_starts + 1] = False
            new_indices = ragged.lengths_to_bounds(keep_mask)
            positions = positions[keep_mask]
            ranks = ranks[keep_mask]
            lengths = np.diff(new_indices[active_bounds])[has_merge]

            # Only the two pairs adjacent to a merge need their rank recomputed.
            changed = np.concatenate(
                [new_indices[merge_starts] - 1, new_indices[merge_starts]]
            )
            left = positions[changed]
            right = positions.take(changed + 1, mode="wrap")
            ranks[changed] = self._rank(symbols[left], symbols[right])
        is_token = symbols != _MERGED_SENTINEL
        return symbols[is_token], ragged.lengths_to_bounds(is_token)[bounds]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        codes = _encode_pairs(left, right)
        indices = np.searchsorted(self._pairs, codes)
        return np.where(
            self._pairs[indices] == codes, self._ranks[indices], self._no_rank
        )


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in each overlapping run (as in `aaaa`), starting from the leftmost."""
    run_bounds = ragged.find_run_bounds(starts - np.arange(len(starts)))
    return starts[
        (starts - np.repeat(starts[run_bounds[:-1]], np.diff(run_bounds))) & 1 == 0
    ]

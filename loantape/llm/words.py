"""Split a text column into lowercase words without allocating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from loantape.llm import ragged

WHITESPACE = b" \t\n\x0b\x0c\r"

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words in text order; `codes` index into the `spellings` vocabulary."""

    spellings: pa.Array
    codes: np.ndarray
    # Offsets into `codes` that delimit each text.
    bounds: np.ndarray
    # Whether each word starts a segment: it is first in its text or first after a delimiter.
    opens: np.ndarray


def split_words(
    texts: pa.Array | pa.ChunkedArray, delimiters: bytes = b""
) -> EncodedWords:
    """Lowercase ASCII letters and split binary texts on whitespace and the ASCII `delimiters`."""
    data, text_bounds = ragged.from_binary(texts)
    is_word_byte = ~_build_byte_mask(WHITESPACE + delimiters)[data]
    follows_word_byte = np.append(False, is_word_byte)
    follows_word_byte[text_bounds] = False
    is_word_start = is_word_byte & ~follows_word_byte[:-1]
    word_starts = np.flatnonzero(is_word_start)
    word_bytes = _LOWERCASE_TABLE[data[is_word_byte]]
    word_bounds = np.append(
        np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)
    )
    encoded = ragged.to_binary(word_bytes, word_bounds).dictionary_encode()

    bounds = np.searchsorted(word_starts, text_bounds)
    is_segment_start = np.zeros(len(word_starts) + 1, bool)
    is_segment_start[bounds] = True
    is_segment_start[
        np.searchsorted(word_starts, np.flatnonzero(_build_byte_mask(delimiters)[data]))
    ] = True
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), bounds, is_segment_start[:-1]
    )


def _build_byte_mask(chars: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(chars))

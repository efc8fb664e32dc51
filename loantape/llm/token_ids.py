"""Turn texts into token ids inside a task, exactly as the `tokenizers` library would."""

import json
from functools import lru_cache
from string import ascii_letters, digits, punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from loantape.llm import ragged
from loantape.llm.pair_merging import MergeTable, is_plain_bpe

TOKEN_ID_DTYPE = np.dtype("<u4")

# Latin, Greek and Cyrillic letters that are in normal form and have one lower-case letter each.
_FAST_PATH_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-žΑ-ΡΣ-Ωά-ώЀ-џ"
# A longer run of letters would keep a whole batch merging for many more steps.
_FAST_PATH_MAX_BYTES = 64

# The steps of a tokenizer that lower-cases, drops white space, and merges each word on its own.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


class TextEncoder:
    """Any tokenizer, run by its library."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def ids(self, texts: pa.Array) -> pa.Array:
        """The ids of each UTF-8 text as bytes of `ID_TYPE`, without added special tokens."""
        strings = [text.decode(errors="replace") for text in texts.to_pylist()]
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in strings
        )
        return pa.array(
            [np.array(one.ids, TOKEN_ID_DTYPE).tobytes() for one in encodings],
            pa.binary(),
        )


class WordEncoder(TextEncoder):
    """A tokenizer of words. Each distinct one is encoded once, and those of letters all at once."""

    def __init__(self, definition: str, table: MergeTable, special_signs: str):
        super().__init__(definition)
        self._table = table
        self._is_blank, self._is_letter, self._ends_word = (
            np.isin(np.arange(256), [ord(sign) for sign in signs])
            for signs in (
                whitespace,
                ascii_letters,
                set(digits + punctuation) - set(special_signs),
            )
        )

    def ids(self, texts: pa.Array) -> pa.Array:
        data, bounds = ragged.from_binary(texts)
        is_cut = np.append(self._is_blank[data], True)
        is_cut[1:-1] |= self._is_letter[data[:-1]] & self._ends_word[data[1:]]
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut)
        chunks = ragged.to_binary(data, cuts).dictionary_encode()
        encoded = self._chunk_ids(chunks.dictionary).take(chunks.indices)
        ids, chunk_bounds = ragged.from_binary(encoded, TOKEN_ID_DTYPE)
        return ragged.to_binary(ids, chunk_bounds[np.searchsorted(cuts, bounds)])

    def _chunk_ids(self, chunks: pa.Array) -> pa.Array:
        trimmed = pc.ascii_ltrim_whitespace(chunks.view(pa.string()))
        is_plain = np.array(
            pc.match_substring_regex(trimmed, f"^[{_FAST_PATH_LETTERS}]+$"), bool
        )
        is_plain &= pc.binary_length(trimmed).to_numpy() <= _FAST_PATH_MAX_BYTES
        plain = np.flatnonzero(is_plain)
        others = np.flatnonzero(~is_plain)
        ids, bounds = self._table.merged(
            *ragged.from_binary(pc.utf8_lower(trimmed.take(plain)))
        )
        encoded = [
            ragged.to_binary(ids.astype(TOKEN_ID_DTYPE), bounds),
            super().ids(chunks.take(others)),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.append(plain, others), kind="stable")
        )


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> TextEncoder:
    """The encoder for a tokenizer's JSON text, shared by the tasks that one worker runs in turn."""
    parts = json.loads(definition)
    steps = [
        *(parts["normalizer"] or {}).get("normalizers", ()),
        *(parts["pre_tokenizer"] or {}).get("pretokenizers", ()),
    ]
    specials = parts["added_tokens"]
    signs = "".join(token["content"] for token in specials)
    are_literal = not any(
        token["normalized"] or token["single_word"] for token in specials
    )
    is_by_word = (
        steps == _WORD_NORMALIZERS and are_literal and set(signs).isdisjoint(whitespace)
    )
    if is_by_word and is_plain_bpe(parts["model"]):
        return WordEncoder(definition, MergeTable(parts["model"]), signs)
    return TextEncoder(definition)

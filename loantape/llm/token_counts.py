"""Count tokens per document with a byte-level BPE tokenizer, in one pass without a shuffle."""

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from loantape.llm import ragged
from loantape.llm.pair_merging import MergeTable, is_plain_bpe
from loantape.llm.rows import text_bytes, unwrap_row, wrap_row
from loantape.sources.shipping import ship_package

_BATCH_BYTES = 4 * 2**20
_ADDED_TOKEN_FLAGS = ("single_word", "lstrip", "rstrip")


def count_tokens(documents: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Add `n_tokens`, the token count of the full text under the given `tokenizers` JSON file.

    No BOS or EOS token is added. A special token that appears in the text counts as one token.
    Null and empty texts have 0 tokens, and each row is counted independently.
    """
    spark = documents.sparkSession
    ship_package(spark)
    broadcast_counter = spark.sparkContext.broadcast(TokenCounter(tokenizer_file))

    @F.arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sub_batches = ragged.split_batch_by_bytes(
                pa.record_batch({"text": texts}), "text", _BATCH_BYTES
            )
            counts = [
                broadcast_counter.value.count(batch["text"]) for batch in sub_batches
            ]
            yield pa.chunked_array(counts, pa.int64()).combine_chunks()

    return unwrap_row(
        wrap_row(documents, token_count(text_bytes()).alias("n_tokens")), "n_tokens"
    )


class TokenCounter:
    """Counts tokens by splitting texts into chunks and running BPE once per distinct chunk."""

    def __init__(self, tokenizer_file: str | Path):
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        if not _is_plain_byte_level_bpe(config):
            raise ValueError(
                f"{tokenizer_file} is not a plain byte-level BPE tokenizer."
            )
        self._table = MergeTable(config["model"])
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._specials = "|".join(map(re.escape, reversed(special_tokens)))
        self._splitter = ByteLevel(add_prefix_space=False)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text of a binary array."""
        if not self._specials:
            return self._count_ordinary(texts)
        parts = pc.split_pattern_regex(texts, self._specials)
        return (
            ragged.segment_sums(
                self._count_ordinary(parts.values) + 1, parts.offsets.to_numpy()
            )
            - 1
        )

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        data, bounds = ragged.from_binary(texts)
        split_points = _find_safe_split_points(data, bounds)
        chunks = ragged.to_binary(data, split_points).dictionary_encode()
        counts = self._count_chunks(chunks.dictionary)[chunks.indices.to_numpy()]
        return ragged.segment_sums(counts, np.searchsorted(split_points, bounds))

    def _count_chunks(self, chunks: pa.Array) -> np.ndarray:
        """Count tokens per chunk. Most are single words; the rest go through the pre-tokenizer."""
        is_word = np.array(
            pc.match_substring_regex(chunks.view(pa.string()), r"^ ?\pL+$"), bool
        )
        word_indices = np.flatnonzero(is_word)
        other_indices = np.flatnonzero(~is_word)
        split_chunks = pa.array(
            map(self._split, chunks.take(other_indices).to_pylist()),
            pa.list_(pa.binary()),
        )
        pre_tokens = pa.concat_arrays([chunks.take(word_indices), split_chunks.values])
        chunk_indices = np.concatenate(
            [
                word_indices,
                other_indices[pc.list_parent_indices(split_chunks).to_numpy()],
            ]
        )
        _, bounds = self._table.merged(*ragged.from_binary(pre_tokens))
        return np.bincount(chunk_indices, np.diff(bounds), len(chunks)).astype(np.int64)

    def _split(self, chunk: bytes) -> list[str]:
        text = chunk.decode(errors="replace")
        return [
            text[start:end] for _, (start, end) in self._splitter.pre_tokenize_str(text)
        ]


def _find_safe_split_points(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the pre-token boundaries that can be determined from ASCII bytes alone.

    These fall at the end of a run of letters, and before a space adjacent to a visible character.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_visible = (data > 0x20) & (data < 0x7F)
    is_space = data == 0x20
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[1:-1] |= is_visible[:-1] & is_space[1:]
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)


def _is_plain_byte_level_bpe(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        is_plain_bpe(config["model"])
        and not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in _ADDED_TOKEN_FLAGS
        )
    )

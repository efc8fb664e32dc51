"""Compute 64-bit weighted SimHash fingerprints, so that similar texts have a low Hamming distance.

The terms of a text are its word unigrams and bigrams, with ASCII letters lowercased. Each distinct
term adds its weight at the set bits of its hash and subtracts it at the others. The weight grows
with the logarithm of the term frequency and with the term length, a proxy for rarity. Weights do
not depend on the corpus, so fingerprints are comparable across runs.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loantape.llm.bit_mixing import low_bits, mix_bits
from loantape.llm.rows import unwrap_row, text_or_empty, wrap_row
from loantape.llm.words import split_words
from loantape.sources.shipping import ship_package

FINGERPRINT_BITS = 64

# Cap the length used for weighting, so that one very long token cannot dominate a fingerprint.
FULL_WORD_BYTES = 12

# A term is encoded as a hash with the term's length packed into the low bits.
_LENGTH_BITS = 5
_TERMS_PER_BATCH = 4096


def with_fingerprints(documents: DataFrame, **texts: str) -> DataFrame:
    """Add a `fingerprint` column for `text`, or one column per `output_name=text_column` argument.

    A fingerprint is a 64-bit integer that depends only on the full text. A bit whose weights sum
    to zero is 0, as is the fingerprint of a null text or a text with no words.
    """
    ship_package(documents.sparkSession)
    texts = texts or {"fingerprint": "text"}
    simhash_udf = F.arrow_udf(fingerprints_of, "long")
    fingerprint_cols = (
        simhash_udf(text_or_empty(text).cast("binary")).alias(name)
        for name, text in texts.items()
    )
    return unwrap_row(wrap_row(documents, *fingerprint_cols), *texts)


def distance(left: str, right: str) -> Column:
    """Return the Hamming distance between two fingerprint columns."""
    return F.bit_count(F.col(left).bitwiseXOR(F.col(right)))


def fingerprint_similarity(left: str, right: str) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - distance(left, right) / FINGERPRINT_BITS


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hex digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), FINGERPRINT_BITS // 4, "0")


def fingerprints_of(texts: pa.Array) -> pa.Array:
    """Compute the SimHash fingerprint of each text in a binary array."""
    words = split_words(texts)
    hashes = np.fromiter(map(xxh64_intdigest, words.spellings.to_pylist()), np.uint64)[
        words.codes
    ]
    vocab_lengths = np.minimum(
        pc.binary_length(words.spellings).to_numpy(), FULL_WORD_BYTES
    )
    lengths = vocab_lengths.astype(np.uint64)[words.codes]
    unigrams = hashes << _LENGTH_BITS | lengths
    bigrams = (mix_bits(hashes[:-1]) + hashes[1:]) << _LENGTH_BITS | (
        lengths[:-1] + lengths[1:]
    )
    bit_weights = [
        _sum_bit_weights(
            np.append(unigrams[start:end], bigrams[start : max(start, end - 1)])
        )
        for start, end in pairwise(words.bounds)
    ]
    is_set = np.reshape(bit_weights, (-1, FINGERPRINT_BITS)) > 0
    return pa.array(np.packbits(is_set, bitorder="little").view("<i8"))


def _sum_bit_weights(occurrences: np.ndarray) -> np.ndarray:
    """For each bit, return the weight of the terms that set it minus the weight of the rest."""
    terms, counts = np.unique(occurrences, return_counts=True)
    # Integer weights keep the sum exact regardless of summation order.
    weights = np.frexp(counts)[1] * low_bits(terms, _LENGTH_BITS).astype(np.int32)
    hashes = mix_bits(terms).astype("<u8")
    set_bit_weights = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(terms), _TERMS_PER_BATCH):
        batch = slice(start, start + _TERMS_PER_BATCH)
        bits = np.unpackbits(hashes[batch].view(np.uint8), bitorder="little").reshape(
            -1, FINGERPRINT_BITS
        )
        set_bit_weights += np.einsum("t,tb->b", weights[batch], bits)
    return 2 * set_bit_weights - weights.sum()

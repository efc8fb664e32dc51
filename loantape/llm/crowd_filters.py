"""Cheap bitwise edit-distance prefilters with no false negatives, using only built-in functions.

Each character unigram, bigram and trigram toggles one bit in a bit vector. An edit adds and removes
only a few n-grams, so the bit vectors of similar lines have a small Hamming distance.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantape.functions.numbers import single_bit_mask
from loantape.llm import code_points

# (n-gram size, number of 64-bit words) per bit vector. The narrow vectors are for short lines.
SKETCH_ROWS = ((3, 14), (2, 1), (2, 1), (1, 1))


def sketches(lines: DataFrame) -> DataFrame:
    """Build a `sketch` for each `line_id`, containing the line's length and bit vectors."""
    hashes = {
        f"run_{n}": F.xxhash64(code_points.part("codes", F.col("place"), n))
        for n, _ in SKETCH_ROWS
    }
    bit_positions = (
        F.pmod(F.shiftright(f"run_{ngram_size}", 8 * row), 64 * num_words).alias(
            f"bit_{row}"
        )
        for row, (ngram_size, num_words) in enumerate(SKETCH_ROWS)
    )
    ngram_bits = (
        lines.select("line_id", code_points.from_string("line").alias("codes"))
        .withColumn(
            "place", F.explode(F.sequence(F.lit(0), code_points.count("codes")))
        )
        .withColumns(hashes)
        .select("line_id", "place", *bit_positions)
    )

    def aggregate_word(row: int, word_index: int) -> Column:
        bit = F.col(f"bit_{row}")
        mask = F.when(
            F.shiftright(bit, 6) == word_index, single_bit_mask(bit)
        ).otherwise(0)
        return F.bit_xor(mask).alias(f"word_{row}_{word_index}")

    words = (
        aggregate_word(row, i)
        for row, (_, num_words) in enumerate(SKETCH_ROWS)
        for i in range(num_words)
    )
    sketch = F.struct(F.max("place").alias("length"), *words)
    return ngram_bits.groupBy("line_id").agg(sketch.alias("sketch"))


def may_be_within_distance(
    left: Column, right: Column, max_edits: Column | int
) -> Column:
    """Return whether the lines behind two sketches could be within `max_edits` edits.

    An insertion or deletion changes one fewer n-gram than a substitution, which tightens the bound.
    """
    length_diff = F.abs(left["length"] - right["length"])
    conditions = []
    for row, (ngram_size, num_words) in enumerate(SKETCH_ROWS):
        fields = (f"word_{row}_{i}" for i in range(num_words))
        hamming_distance = sum(
            F.bit_count(left[field].bitwiseXOR(right[field])) for field in fields
        )
        conditions.append(hamming_distance + length_diff <= 2 * ngram_size * max_edits)
    return reduce(and_, conditions, length_diff <= max_edits)

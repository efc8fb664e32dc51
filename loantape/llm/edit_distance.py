"""Banded bit-parallel edit distance as a column expression.

This follows Hyyrö, "A Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit Distances"
(2003). Only the diagonals within the threshold are computed. Two bit vectors hold the positive and
negative vertical deltas of a matrix column within that band, so each column costs one match mask
lookup and a few bitwise operations.

A line is compared with several candidates at once, one block of columns at a time. The match masks
for a block are shared by all candidates, and are skipped if every candidate either matches the line
there or already exceeds its threshold.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from loantape.llm import code_points

# The band plus the carry bit of an addition must fit in a signed 64-bit integer.
MAX_EDITS = 30


def bounded_edit_distances(line: Column, candidates: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance, in code points, from a line to each candidate in an array.

    Each candidate is a struct of its `text` and its `allowed` edits, at most `max_edits`.
    Distances greater than `allowed` are returned as null.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"The threshold must be from 0 to {MAX_EDITS} edits.")

    def compute_distances(pattern: Column) -> Column:
        trimmed = F.transform(
            candidates, lambda candidate: _trim_common_affixes(pattern, candidate)
        )
        return _let(
            trimmed,
            lambda targets: _compute_banded_distances(pattern, targets, max_edits),
        )

    return _let(code_points.from_string(line), compute_distances)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Folding an empty array is the cheapest way."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _bisect_max_length(limit: Column, predicate: Callable[[Column], Column]) -> Column:
    """Binary search for the greatest length up to `limit` that satisfies a monotonic predicate."""

    def extend(length: Column, exponent: Column) -> Column:
        extended = length + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when((extended <= limit) & predicate(extended), extended).otherwise(
            length
        )

    return F.aggregate(
        F.sequence(F.log2(limit + 1).cast("int"), F.lit(0)), F.lit(0), extend
    )


def _trim_common_affixes(pattern: Column, candidate: Column) -> Column:
    """Return a candidate's code points as `columns` and its common prefix length as `head`.

    A prefix or suffix shared with the pattern costs no edits. The suffix is removed from `columns`.
    """

    def trim(target: Column) -> Column:
        pattern_len = code_points.count(pattern)
        target_len = code_points.count(target)

        def prefix_matches(n: Column) -> Column:
            return F.startswith(pattern, code_points.part(target, 0, n))

        def suffix_matches(n: Column) -> Column:
            return F.endswith(pattern, code_points.part(target, target_len - n, n))

        def trim_suffix(prefix_len: Column) -> Column:
            suffix_len = _bisect_max_length(
                F.least(pattern_len, target_len) - prefix_len, suffix_matches
            )
            trimmed = code_points.part(target, 0, target_len - suffix_len)
            return _named_struct(
                columns=trimmed,
                head=prefix_len,
                gap=pattern_len - target_len,
                allowed=candidate.allowed,
            )

        return _let(
            _bisect_max_length(F.least(pattern_len, target_len), prefix_matches),
            trim_suffix,
        )

    return _let(code_points.from_string(candidate.text), trim)


def _char_key_at(codes: Column, position: Column) -> Column:
    """Return an integer key for a code point. The hash is collision-free on four-byte inputs."""
    return F.hash(code_points.part(codes, position, 1))


def _build_match_masks(pattern: Column, start: Column) -> Column:
    """Map each character in the 64 pattern positions from `start` to a bitmask of its offsets."""

    def pack_entry(bit: Column) -> Column:
        # Positions outside the pattern cannot affect the result, whatever they match.
        return (
            F.shiftleft(_char_key_at(pattern, F.abs(start + bit)).cast("long"), 6) + bit
        )

    def set_bit(mask: Column, position: Column) -> Column:
        return mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
        )

    def build_mask_map(
        entries: Column, chars: Column, distinct_chars: Column
    ) -> Column:
        def build_mask(char: Column, index: Column) -> Column:
            next_run_start = F.coalesce(
                F.array_position(chars, F.get(distinct_chars, index + 1)), F.lit(65)
            )
            run_indices = F.sequence(
                F.array_position(chars, char) - 1, next_run_start - 2
            )
            positions = F.transform(
                run_indices, lambda i: entries[i].bitwiseAND(63).cast("int")
            )
            return F.aggregate(positions, F.lit(0).cast("long"), set_bit)

        return F.map_from_arrays(
            distinct_chars, F.transform(distinct_chars, build_mask)
        )

    def group_by_char(entries: Column) -> Column:
        chars = F.transform(entries, lambda entry: F.shiftright(entry, 6).cast("int"))
        return _let(
            chars,
            lambda c: _let(
                F.array_distinct(c), lambda d: build_mask_map(entries, c, d)
            ),
        )

    return _let(
        F.sort_array(F.transform(F.sequence(F.lit(0), F.lit(63)), pack_entry)),
        group_by_char,
    )


def _compute_next_column(
    state: Column, matches: Column, diagonal: Column, band_mask: int
) -> Column:
    """Advance the state by one matrix column.

    Bit `b` of column `j` represents row `j + b - max_edits`, so each bit tracks one diagonal.
    """

    def bitwise_nor(left: Column, right: Column) -> Column:
        return left.bitwiseOR(right).bitwiseXOR(band_mask)

    def compute_diagonal_zero(match_bits: Column) -> Column:
        carry_bits = (match_bits.bitwiseAND(state.rises) + state.rises).bitwiseXOR(
            state.rises
        )
        return (
            carry_bits.bitwiseOR(match_bits)
            .bitwiseOR(state.falls)
            .bitwiseAND(band_mask)
        )

    def build_next_state(diagonal_zero: Column) -> Column:
        horizontal_positive = state.falls.bitwiseOR(
            bitwise_nor(diagonal_zero, state.rises)
        )
        shifted = F.shiftright(diagonal_zero, 1)
        return _named_struct(
            rises=diagonal_zero.bitwiseAND(state.rises).bitwiseOR(
                bitwise_nor(shifted, horizontal_positive)
            ),
            falls=shifted.bitwiseAND(horizontal_positive),
            distance=state.distance + 1 - F.getbit(diagonal_zero, diagonal),
        )

    return _let(_let(matches, compute_diagonal_zero), build_next_state)


def _compute_banded_distances(
    pattern: Column, targets: Column, max_edits: int
) -> Column:
    # The block size is chosen so that the bands of its columns span 64 rows in total.
    band_mask = 2 ** (2 * max_edits + 1) - 1
    upper_mask = 2**max_edits - 1
    block_size = 64 - 2 * max_edits
    rises, falls, no_match = (
        F.lit(bits).cast("long") for bits in (band_mask - upper_mask, upper_mask, 0)
    )

    def process_block(states: Column, start: Column) -> Column:
        def is_active(state: Column, target: Column) -> Column:
            # The distance along the final cell's diagonal never decreases, so early exit is safe.
            may_differ = (start + block_size > target.head) & (
                start < code_points.count(target.columns)
            )
            return (state.distance <= target.allowed) & may_differ

        def advance_state(masks: Column, state: Column, target: Column) -> Column:
            def step(acc: Column, offset: Column) -> Column:
                mask = F.coalesce(
                    masks[_char_key_at(target.columns, start + offset)], no_match
                )
                matches = F.call_function("shiftrightunsigned", mask, offset)
                return _compute_next_column(
                    acc, matches, max_edits + target.gap, band_mask
                )

            num_columns = F.least(
                code_points.count(target.columns) - start, F.lit(block_size)
            )
            next_state = F.aggregate(F.sequence(F.lit(0), num_columns - 1), state, step)
            return F.when(is_active(state, target), next_state).otherwise(state)

        next_states = _let(
            _build_match_masks(pattern, start - max_edits),
            lambda masks: F.zip_with(
                states,
                targets,
                lambda state, target: advance_state(masks, state, target),
            ),
        )
        return F.when(
            F.array_max(F.zip_with(states, targets, is_active)), next_states
        ).otherwise(states)

    def distance_or_null(state: Column, target: Column) -> Column:
        return F.when(state.distance <= target.allowed, state.distance)

    def init_state(target: Column) -> Column:
        return _named_struct(rises=rises, falls=falls, distance=F.abs(target.gap))

    return F.aggregate(
        F.sequence(F.lit(0), code_points.count(pattern) + max_edits, F.lit(block_size)),
        F.transform(targets, init_state),
        process_block,
        lambda states: F.zip_with(states, targets, distance_or_null),
    )

"""Column expressions that merge half-open byte spans [`start`, `end`) and remove them from text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from loantape.llm.rows import let

_CONTINUATION_BYTES = (b"\x80", b"\xbf")


def merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans, given their sorted starts and sorted ends."""
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: (i == F.size(ends) - 1) | (end < F.get(starts, i + 1))
    )
    return F.zip_with(
        merged_starts,
        merged_ends,
        lambda a, b: F.struct(a.alias("start"), b.alias("end")),
    )


def remove_spans_from_bytes(data: Column, spans: Column) -> Column:
    """Return the bytes outside the merged `spans`. Multi-byte characters may be split."""
    return _concat_gaps(data, spans, lambda data, offset, step: offset).cast("binary")


def remove_spans_from_text(data: Column, spans: Column) -> Column:
    """Return the UTF-8 characters that lie entirely outside the merged `spans`."""

    def align_to_char_boundary(data: Column, offset: Column, step: int) -> Column:
        def boundary_or_null(position: Column) -> Column:
            return F.when(
                ~F.substring(data, position + 1, 1).between(*_CONTINUATION_BYTES),
                position,
            )

        return F.coalesce(
            *(boundary_or_null(offset + step * shift) for shift in range(4)), offset
        )

    return _concat_gaps(data, spans, align_to_char_boundary)


def _concat_gaps(
    data: Column, spans: Column, align_offset: Callable[[Column, Column, int], Column]
) -> Column:
    def concatenate(data: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            start = align_offset(data, start.cast("int"), 1)
            end = align_offset(data, end.cast("int"), -1)
            # Casting to string preserves the raw bytes and lets one concat_ws call join all gaps.
            return F.substring(data, start + 1, end - start).cast("string")

        gap_starts = F.concat(F.array(F.lit(0)), spans.end)
        gap_ends = F.concat(spans.start, F.array(F.length(data)))
        return F.concat_ws("", F.zip_with(gap_starts, gap_ends, extract_gap))

    return let(data, concatenate)

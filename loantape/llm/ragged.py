"""Ragged arrays: variable-length sequences stored as a flat NumPy array plus offsets (`bounds`).

Sequence `i` is `values[bounds[i]:bounds[i + 1]]`. This matches Arrow's binary column layout, so
converting between the two does not create a Python object per row.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow binary column to values and bounds. The column must not contain nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert values and bounds to an Arrow binary column with one sequence per row."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    column = pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, data]
    )
    return column.cast(pa.binary())


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to bounds."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each integer sequence. Empty sequences sum to 0."""
    return np.diff(lengths_to_bounds(values)[bounds])


def broadcast_segment_min(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Broadcast each sequence's minimum to all of its elements. Sequences must be non-empty."""
    return np.repeat(np.minimum.reduceat(values, bounds[:-1]), np.diff(bounds))


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand `[start, end)` ranges into a flat array of indices and its bounds."""
    bounds = lengths_to_bounds(ends - starts)
    return (
        np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], ends - starts),
        bounds,
    )


def split_batch_by_bytes(
    batch: pa.RecordBatch, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose `column` data exceeds `max_bytes` by at most one value."""
    _, bounds = from_binary(batch[column])
    for start, end in pairwise(find_run_bounds(bounds[:-1] // max_bytes)):
        yield batch.slice(start, end - start)

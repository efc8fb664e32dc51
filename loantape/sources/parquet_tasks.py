"""Executor-side tasks for `sorted_files` that write, count, stream and merge Parquet rows."""

import sys
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import groupby
from math import inf
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext, cloudpickle

from loantape.sources.file_tasks import Batches, make_atomic_opener, open_file

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_ROWS = 16_384
BATCH_FILES = 256

_PARQUET_WRITE_OPTIONS = {"store_schema": False, "write_page_checksum": True}


@dataclass(frozen=True)
class SortKey:
    """Key function that orders rows the same way as Spark's ascending sort."""

    columns: Sequence[str]
    nulls_last: Collection[str]

    def __call__(self, batch: pa.RecordBatch | pa.Table, row_index: int) -> tuple:
        values = (
            (batch[name][row_index].as_py(), name in self.nulls_last)
            for name in self.columns
        )
        return tuple(
            ((value is None) == nulls_last, value) for value, nulls_last in values
        )


class FileBoundary(NamedTuple):
    """A file and the sort key of its first row. Ties are broken by `run`, then `place`."""

    key: tuple
    run: int
    place: tuple
    uri: str


class MergePart(NamedTuple):
    """The range between consecutive `FileBoundary` values, with each run's candidate file."""

    files: tuple[FileBoundary | None, FileBoundary | None]
    start: FileBoundary
    end: FileBoundary | None


def _read(
    uri: str, columns: Sequence[str], first: int = 0, end: float = inf
) -> Batches:
    """Read rows `[first, end)` of a Parquet file, skipping row groups outside that range."""
    with open_file(uri) as stream:
        parquet_file, position = pq.ParquetFile(stream), 0
        for row_group in range(parquet_file.num_row_groups):
            group_end = position + parquet_file.metadata.row_group(row_group).num_rows
            if first < group_end and position < end:
                for batch in parquet_file.iter_batches(
                    BATCH_ROWS, [row_group], columns, use_threads=False
                ):
                    low, high = max(first - position, 0), min(
                        end - position, len(batch)
                    )
                    position += len(batch)
                    if low < high:
                        yield batch[low:high]
            position = group_end


def write_runs(
    root_uri: str, write_id: str, codec: str, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Write each run of rows with the same `_folder` to a file there, and yield the `files` count.

    Every attempt of a task uses the same file names, so retries cannot duplicate rows.
    """
    file_name = (
        f"part-{TaskContext.get().partitionId():05d}-{write_id}.c000.{codec}.parquet"
    )
    open_atomic = make_atomic_opener(root_uri)
    file_count = 0

    def split_by_folder() -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            runs = pc.run_end_encode(batch["_folder"])
            rows = batch.drop_columns("_folder")
            run_ends = runs.run_ends.to_pylist()
            for folder, start, end in zip(
                runs.values.to_pylist(), [0, *run_ends], run_ends
            ):
                yield folder, rows[start:end]

    for folder, folder_batches in groupby(split_by_folder(), itemgetter(0)):
        _, first_batch = next(folder_batches)
        with (
            open_atomic(f"{folder}/{file_name}") as stream,
            pq.ParquetWriter(
                stream, first_batch.schema, compression=codec, **_PARQUET_WRITE_OPTIONS
            ) as writer,
        ):
            writer.write_batch(first_batch)
            for _, rows in folder_batches:
                writer.write_batch(rows)
        file_count += 1
    yield pa.record_batch({"files": [file_count]})


def count_rows(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Add a `row_count` column, read from the Parquet footer of each `uri`."""

    def read_row_count(uri: str) -> int:
        with open_file(uri) as stream:
            return pq.read_metadata(stream).num_rows

    for batch in batches:
        counts = pa.array(map(read_row_count, batch["uri"].to_pylist()), pa.int64())
        yield batch.append_column("row_count", counts)


def read_pieces(
    schema: pa.Schema, size: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Read the rows of each `uri` whose indexes fall in `[_first, _first + size)`."""
    column_names = schema.names
    buffer = []
    buffered_rows = 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        uri, first = split.pop("uri"), split.pop("_first")
        for rows in _read(
            uri,
            [name for name in column_names if name not in split],
            first,
            first + size,
        ):
            for name in set(column_names) - set(rows.schema.names):
                scalar = pa.scalar(split.get(name), schema.field(name).type)
                rows = rows.append_column(name, pa.repeat(scalar, len(rows)))
            # Spark has a fixed overhead per column per batch, so combine batches from small files.
            if buffered_rows + len(rows) > BATCH_ROWS or len(buffer) == BATCH_FILES:
                yield from _combine_batches(buffer)
                buffer, buffered_rows = [], 0
            rows = rows.select(column_names)
            buffer.append(rows if rows.schema == schema else rows.cast(schema))
            buffered_rows += len(rows)
    yield from _combine_batches(buffer)


def _combine_batches(batches: Sequence[pa.RecordBatch]) -> Batches:
    return (
        pa.Table.from_batches(batches).combine_chunks().to_batches() if batches else ()
    )


def merge_parts(
    schema: pa.Schema, key: SortKey, parts: Sequence[MergePart], batches: Batches
) -> Iterator[pa.RecordBatch]:
    """For each `id`, yield the merged rows of the `MergePart` at that index in sort order."""

    def read_part_rows(
        file: FileBoundary | None, part: MergePart
    ) -> Iterator[pa.RecordBatch]:
        def count_before(rows: pa.RecordBatch, boundary: FileBoundary) -> int:
            return bisect_left(
                range(len(rows)),
                boundary,
                key=lambda i: file._replace(key=key(rows, i)),
            )

        for rows in _read(file.uri, schema.names) if file else ():
            low = count_before(rows, part.start)
            high = count_before(rows, part.end) if part.end else len(rows)
            if low < high:
                yield rows[low:high].cast(schema)
            if high < len(rows):
                return

    for part in (
        parts[part_id] for batch in batches for part_id in batch["id"].to_pylist()
    ):
        yield from merge_sorted_batches(
            *(read_part_rows(file, part) for file in part.files), key
        )


def merge_sorted_batches(
    base_batches: Batches, new_batches: Iterator[pa.RecordBatch], key: SortKey
) -> Iterator[pa.RecordBatch]:
    """Merge two sorted streams of non-empty batches, positioning new rows by binary search."""
    pending = next(new_batches, None)
    for batch in base_batches:
        while pending is not None and len(batch):
            base_key, new_key = cache(partial(key, batch)), partial(key, pending)
            new_count = bisect_left(
                range(len(pending)), base_key(len(batch) - 1), key=new_key
            )
            positions = [
                bisect_right(range(len(batch)), new_key(i), key=base_key)
                for i in range(new_count)
            ]
            # Hold back base rows after the last new row, as the next new batch may precede them.
            base_count = len(batch) if new_count < len(pending) else positions[-1]
            indices = np.insert(
                np.arange(base_count), positions, base_count + np.arange(new_count)
            )
            yield from pa.Table.from_batches(
                [batch[:base_count], pending[:new_count]]
            ).take(indices).to_batches()
            batch, pending = batch[base_count:], (
                pending[new_count:]
                if new_count < len(pending)
                else next(new_batches, None)
            )
        if len(batch):
            yield batch
    if pending is not None:
        yield pending
        yield from new_batches

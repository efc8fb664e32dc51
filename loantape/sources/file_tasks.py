"""Executor-side file operations: list, read, write and download.

Spark's file sources cannot write a file with a specific name, skip empty files, and collect an
entire directory listing in one process. These `mapInArrow` functions work around those
limitations. Spark handles assigning paths to tasks.
"""

import os
import re
import sys
import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from http.client import HTTPException
from itertools import batched, groupby
from operator import itemgetter
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]

_BATCH_BYTES = 16 * 1024 * 1024
_BATCH_ROWS = 10_000
_WRITE_BUFFER_BYTES = 64 * 1024
_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "is_folder": pa.bool_(), "size_bytes": pa.int64()}
)
_WRITE_RESULT_SCHEMA = pa.schema(
    {"file_path": pa.string(), "storage_error": pa.string()}
)
# Delay in seconds before each write attempt.
_WRITE_RETRY_DELAYS = (0, 0.2, 1)


def _open(root_uri: str) -> tuple[FileSystem, str]:
    filesystem, root = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", root_uri))
    return filesystem, root.rstrip("/")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _open(uri)
    return filesystem.open_input_file(path)


def make_atomic_opener(root_uri: str) -> Callable:
    """Return a function that opens a path relative to `root_uri` for an atomic write."""
    filesystem, root = _open(root_uri)
    return lambda path: _open_atomic(filesystem, f"{root}/{path}")


@contextmanager
def _open_atomic(filesystem: FileSystem, target: str) -> Iterator[pa.NativeFile]:
    parent_dir = target.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid4().hex}.draft"
    try:
        filesystem.create_dir(parent_dir)
        with filesystem.open_output_stream(
            temp_path, None, _WRITE_BUFFER_BYTES
        ) as stream:
            yield stream
        filesystem.move(temp_path, target)
    except Exception:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise


def _list_folder(
    filesystem: FileSystem, folder: str, recursive: bool
) -> Iterator[tuple]:
    """Yield `(full_path, is_folder, size)` for each entry in a folder. Size is None if unknown."""
    if not isinstance(filesystem, LocalFileSystem):
        # List one folder at a time, since HDFS caps entries per folder. Object stores use `paging`.
        for child in filesystem.get_file_info(
            FileSelector(folder, allow_not_found=True)
        ):
            yield child.path, not child.is_file, child.size
            if recursive and not child.is_file:
                yield from _list_folder(filesystem, child.path, recursive)
    elif os.path.isdir(folder):
        # Stream mounted folders, since pyarrow would load the whole listing into memory. Sizes
        # would cost one extra request per file here, so they are deferred to `measure_files`.
        with os.scandir(folder) as children:
            for child in children:
                is_file = child.is_file()
                yield child.path, not is_file, None
                if recursive and not is_file:
                    yield from _list_folder(filesystem, child.path, recursive)


def list_folders(
    root_uri: str, recursive: bool, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Expand each folder in a listing into its contents, passing files through unchanged."""
    filesystem, root = _open(root_uri)

    def expand_entry(entry: dict) -> Iterator[dict]:
        if not entry["is_folder"]:
            yield entry
            return
        folder = f"{root}/{entry['path']}".rstrip("/")
        for path, is_folder, size in _list_folder(filesystem, folder, recursive):
            yield {
                "path": path[len(root) + 1 :],
                "is_folder": is_folder,
                "size_bytes": size,
            }

    rows = (
        row
        for batch in batches
        for entry in batch.to_pylist()
        for row in expand_entry(entry)
    )
    return (
        pa.RecordBatch.from_pylist(chunk, _LISTING_SCHEMA)
        for chunk in batched(rows, _BATCH_ROWS)
    )


def _is_safe_relative_path(path: str) -> bool:
    """Guard against path traversal, since paths come from untrusted index lines."""
    return not {"", ".", ".."} & set(path.split("/"))


def measure_files(root_uri: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Fill in missing `size_bytes` for each `file_path`, leaving null if there is no such file."""
    filesystem, root = _open(root_uri)

    def get_size(file_path: str, size_bytes: int | None) -> int | None:
        if size_bytes is None and _is_safe_relative_path(file_path):
            return filesystem.get_file_info(f"{root}/{file_path}").size
        return size_bytes

    for batch in batches:
        sizes = pa.array([get_size(**row) for row in batch.to_pylist()], pa.int64())
        yield pa.record_batch({"file_path": batch["file_path"], "size_bytes": sizes})


def _append_content(
    batches: Batches, key: str, load: Callable[[str], bytes | None]
) -> Iterator[pa.RecordBatch]:
    """Append `load(row[key])` as `content`, flushing every `_BATCH_BYTES` to limit memory use."""
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, value in enumerate(batch.column(key).to_pylist(), start=1):
            contents.append(load(value))
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes >= _BATCH_BYTES or end == batch.num_rows:
                rows = batch.slice(end - len(contents), len(contents))
                yield rows.append_column("content", pa.array(contents, pa.binary()))
                contents, buffered_bytes = [], 0


def read_files(root_uri: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Read each `file_path` and append its bytes as a `content` column."""
    filesystem, root = _open(root_uri)

    def read_file(path: str) -> bytes:
        with filesystem.open_input_stream(f"{root}/{path}", compression=None) as stream:
            return stream.read()

    return _append_content(batches, "file_path", read_file)


def write_files(root_uri: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Write each `content` to its `file_path`, setting `storage_error` if all attempts fail."""
    filesystem, root = _open(root_uri)

    def write_with_retries(path: str, content: pa.Scalar) -> str | None:
        for delay in _WRITE_RETRY_DELAYS:
            time.sleep(delay)
            if not (
                error := _write_if_absent(filesystem, root, path, [content.as_buffer()])
            ):
                break
        return error

    for batch in batches:
        paths = batch.column("file_path").to_pylist()
        errors = list(map(write_with_retries, paths, batch.column("content")))
        yield pa.record_batch([paths, errors], schema=_WRITE_RESULT_SCHEMA)


def write_lines(root_uri: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Like `write_files`, but for sorted input with one row per `line` of each file.

    Lines are streamed, so files can be any size, but failed writes are not retried.
    """
    filesystem, root = _open(root_uri)

    def iter_chunks() -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            runs = pc.run_end_encode(batch["file_path"])
            lines = batch["line"].to_pylist()
            ends = runs.run_ends.to_pylist()
            for path, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
                yield path, b"".join(lines[start:end])

    for path, file_chunks in groupby(iter_chunks(), itemgetter(0)):
        error = _write_if_absent(
            filesystem, root, path, map(itemgetter(1), file_chunks)
        )
        yield pa.record_batch([[path], [error]], schema=_WRITE_RESULT_SCHEMA)


def _write_if_absent(
    filesystem: FileSystem, root: str, path: str, chunks: Iterable[bytes | pa.Buffer]
) -> str | None:
    """Write a file atomically unless it exists. Return an error message on failure, else None."""
    if not _is_safe_relative_path(path):
        return "the path is not inside the folder"
    target = f"{root}/{path}"
    try:
        file_type = filesystem.get_file_info(target).type
        if file_type != FileType.NotFound:
            return None if file_type == FileType.File else "a folder has this name"
        with _open_atomic(filesystem, target) as stream:
            for chunk in chunks:
                stream.write(chunk)
    except OSError as error:
        return repr(error)
    return None


def fetch_files(
    base_url: str, user_agent: str, pause: float, attempts: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Download each `file_name` from the archive into a `content` column, null on failure."""

    def download(file_name: str) -> bytes | None:
        request = Request(
            f"{base_url}/{quote(file_name)}", headers={"User-Agent": user_agent}
        )
        for attempt in range(attempts):
            time.sleep(pause * 4**attempt)
            try:
                with urlopen(request, timeout=60) as response:
                    return response.read()
            except HTTPError as error:
                if error.code != 429 and error.code < 500:
                    break
            except (OSError, HTTPException):
                continue
        return None

    return _append_content(batches, "file_name", download)

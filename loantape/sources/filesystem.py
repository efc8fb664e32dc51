"""Filesystem helpers for marker files and folder checks.

These use the session's Hadoop FileSystem API, so they share the storage, credentials and default
scheme of Spark's own readers and writers.
"""

from uuid import uuid4

from pyspark.sql import SparkSession

_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Return the absolute URI of a path, so it resolves the same way on every node."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, in the format used by `matches` and Spark's readers."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def get_small_file_options(spark: SparkSession) -> dict[str, str]:
    """Return write options that disable checksum sidecar files on local or mounted disks.

    For small files the sidecar costs as much as the file itself, and Parquet has built-in
    checksums. Returns no options if the session already configures `fs.file.impl`.
    """
    configured_impl = spark.conf.get(
        "fs.file.impl", spark._jsc.hadoopConfiguration().get("fs.file.impl")
    )
    return {} if configured_impl else _NO_CHECKSUM_OPTIONS


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern. Intended for markers, not data files."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, overwriting any existing file."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = filesystem.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text marker file, overwriting any existing file."""
    write_bytes(spark, path, text.encode())


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a marker file, or None if it does not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class OwnedFolder:
    """A folder created by this object and therefore safe to delete. The path must not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._filesystem, self._location = _get_filesystem_and_path(spark, path)
        if self._filesystem.exists(self._location):
            raise FileExistsError(path)
        self._filesystem.mkdirs(self._location)

    def discard(self) -> None:
        """Delete the folder recursively."""
        self._filesystem.cancelDeleteOnExit(self._location)
        self._filesystem.delete(self._location, True)


class TemporaryFolder(OwnedFolder):
    """A uniquely named temporary folder, deleted by `discard` or on application exit."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        super().__init__(spark, f"{parent_dir.rstrip('/')}/loantape-{uuid4().hex}")
        self._filesystem.deleteOnExit(self._location)

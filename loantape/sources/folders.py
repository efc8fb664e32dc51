"""DataFrame interface for listing, reading and writing folders with very many files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loantape.session import get_core_count
from loantape.sources import file_tasks, filesystem
from loantape.sources.paging import PageFetcher, list_files_paginated, get_page_fetcher
from loantape.sources.scratch import materialize, materialize_and_aggregate

_LISTING_SCHEMA = "path string, is_folder boolean, size_bytes bigint"
_FILE_SIZE_SCHEMA = "file_path string, size_bytes bigint"
_WRITE_RESULT_SCHEMA = "file_path string, storage_error string"
_BYTES_PER_TASK = 128 * 1024 * 1024


class Folder:
    """Files under a root folder, keyed by relative `file_path` and processed on the executors.

    Remote storage is listed with `page_fetcher`. Pass one only if `get_page_fetcher` does not
    support the storage backend.
    """

    def __init__(
        self, spark: SparkSession, root: str, page_fetcher: PageFetcher | None = None
    ):
        self.spark = spark
        self.root = root
        self._uri = filesystem.to_absolute_uri(spark, root)
        self._pages = page_fetcher or get_page_fetcher(spark, self._uri)
        self._tasks = get_core_count(spark)

    def has(self, path: str) -> bool:
        """Return whether a file or subfolder exists."""
        return filesystem.exists(self.spark, f"{self.root}/{path}")

    def listing(self, subfolder: str = "") -> DataFrame:
        """List `file_path` and `size_bytes` for all files under a subfolder, even empty ones."""
        single_row_df = self.spark.range(1, numPartitions=1)
        return self._under(single_row_df.select(F.lit(subfolder).alias("path")))

    def listing_of(self, subfolders_df: DataFrame) -> DataFrame:
        """Like `listing`, but scan only the subfolders in `path`, which must not be nested."""
        return self._under(
            subfolders_df.select("path").repartition(self._tasks, "path").distinct()
        )

    def _under(self, subfolders_df: DataFrame) -> DataFrame:
        if self._pages:
            prefix = F.ltrim(F.concat("path", F.lit("/")), F.lit("/"))
            return list_files_paginated(
                self._pages, subfolders_df.select(prefix.alias("prefix"))
            )
        listing_df = (
            subfolders_df.withColumn("is_folder", F.lit(True))
            .mapInArrow(
                partial(file_tasks.list_folders, self._uri, False), _LISTING_SCHEMA
            )
            .repartition(self._tasks, "path")
            .mapInArrow(
                partial(file_tasks.list_folders, self._uri, True), _LISTING_SCHEMA
            )
        )
        return self._measured(
            listing_df.filter("NOT is_folder").withColumnRenamed("path", "file_path")
        )

    def existing(self, paths_df: DataFrame) -> DataFrame:
        """Return `file_path` and `size_bytes` for paths that are files, without listing folders."""
        null_size = F.lit(None).cast("bigint").alias("size_bytes")
        return self._measured(paths_df.select("file_path", null_size).distinct())

    def _measured(self, files_df: DataFrame) -> DataFrame:
        """Repartition by path to avoid skew from large subfolders, then look up missing sizes."""
        partitioned_df = files_df.select("file_path", "size_bytes").repartition(
            self._tasks, "file_path"
        )
        return partitioned_df.mapInArrow(
            partial(file_tasks.measure_files, self._uri), _FILE_SIZE_SCHEMA
        ).dropna()

    def read(self, files_df: DataFrame) -> DataFrame:
        """Add the full text of each listed file as `body`. No other files are opened.

        Paths are repartitioned evenly regardless of subfolder, with the partition count scaled to
        the total `size_bytes`. Only the paths are shuffled, never the file contents.
        """
        files_df, total_bytes = materialize_and_aggregate(
            files_df, "files-to-read", F.sum("size_bytes")
        )
        num_partitions = max(self._tasks, total_bytes // _BYTES_PER_TASK)
        return self.read_dealt(files_df.repartition(num_partitions, "file_path"))

    def read_dealt(self, files_df: DataFrame) -> DataFrame:
        """Like `read`, but preserve the input's existing partitioning."""
        schema = f"{files_df.schema.toDDL()}, content binary"
        contents_df = files_df.mapInArrow(
            partial(file_tasks.read_files, self._uri), schema
        )
        return contents_df.select(
            *files_df.columns, F.col("content").cast("string").alias("body")
        )

    def write(self, files_df: DataFrame) -> DataFrame:
        """Eagerly write each `body` to its `file_path` and return each path's `storage_error`.

        Existing files are never overwritten, and a failed write leaves no partial file.
        """
        contents_df = files_df.select(
            "file_path", F.col("body").cast("binary").alias("content")
        )
        results_df = contents_df.mapInArrow(
            partial(file_tasks.write_files, self._uri), _WRITE_RESULT_SCHEMA
        )
        return materialize(results_df, "files-written")

    def write_lines(self, lines_df: DataFrame) -> DataFrame:
        """Like `write`, but for input with one row per line (`line_text` and `line_no`).

        Each file is written by a single task, which streams the sorted lines to limit memory use.
        """
        line = F.concat("line_text", F.lit("\n")).cast("binary").alias("line")
        results_df = (
            lines_df.repartition(self._tasks, "file_path")
            .sortWithinPartitions("file_path", "line_no")
            .select("file_path", line)
            .mapInArrow(
                partial(file_tasks.write_lines, self._uri), _WRITE_RESULT_SCHEMA
            )
        )
        return materialize(results_df, "files-written")

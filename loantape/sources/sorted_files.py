"""Concatenate and merge sorted Parquet files without sorting, sampling or shuffling their rows.

Spark's file scan assigns files to partitions by size, which loses their order. Here each task is
given the row ranges of the files that make up its output partition, and streams them. The
partitions are in order, so a plain write produces a sorted table.
"""

from collections.abc import Collection, Sequence
from functools import partial
from itertools import pairwise
from math import ceil
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loantape.functions.text import escape_partition_value
from loantape.operators.skew import join_hot_keys
from loantape.session import get_core_count
from loantape.sources import filesystem, parquet_tasks
from loantape.sources.ordered import file_order_columns

# The target partition size is the number of rows per core, clamped to these bounds.
MIN_PART_ROWS = 10_000
MAX_PART_ROWS = 2_000_000

# Compression codecs that have the same name in Spark and Arrow.
_COMMON_CODECS = ("snappy", "gzip", "zstd")


def append_partitions(df: DataFrame, partition_col: str, path: str) -> None:
    """Append to a table partitioned by a string column. Each task must be sorted by that column.

    Hadoop takes far longer to open a small file than to write it, since on a mounted disk it may
    spawn three processes per file. Tasks therefore write through Arrow, unless the session config
    requires Spark's own writer. The append is not atomic: a failure may leave some partitions
    written.
    """
    spark = df.sparkSession
    codec = spark.conf.get("spark.sql.parquet.compression.codec").lower()
    if (
        codec not in _COMMON_CODECS
        or int(spark.conf.get("spark.sql.files.maxRecordsPerFile")) > 0
    ):
        df.write.mode("append").partitionBy(partition_col).parquet(path)
        return
    partition_dir = F.concat(
        F.lit(f"{partition_col}="), escape_partition_value(partition_col)
    )
    write_fn = partial(
        parquet_tasks.write_runs,
        filesystem.to_absolute_uri(spark, path),
        str(uuid4()),
        codec,
    )
    df.withColumn("_folder", partition_dir).drop(partition_col).mapInArrow(
        write_fn, "files bigint"
    ).collect()
    filesystem.write_marker(spark, f"{path}/_SUCCESS")


def list_data_files(scan_df: DataFrame) -> DataFrame:
    """Return the `uri`, `place` (order in its directory) and `row_count` of each non-empty file."""
    file_cols = F.col("_metadata.file_path").alias("uri"), _place().alias("place")
    return scan_df.groupBy(*file_cols).agg(F.count("*").alias("row_count"))


def with_row_counts(files: DataFrame) -> DataFrame:
    """Add the `row_count` of the Parquet file at each `uri`. Only footers are read."""
    return files.mapInArrow(
        parquet_tasks.count_rows, f"{files.schema.toDDL()}, row_count bigint"
    )


def read_concatenated(
    files: DataFrame, block: Column, order: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the files listed by `uri` and `row_count`, concatenated in order.

    The row counts are used to split the result into equal-sized partitions, across and within
    files. Row offsets are computed per `block`, which must divide the sort order into ranges of
    moderate size. A schema column that is also in `files` is not read, but filled with that
    constant for the whole file. Columns missing from a file are null.
    """
    total_rows = files.agg(F.sum("row_count")).first()[0] or 1
    partition_size = min(
        max(ceil(total_rows / get_core_count(files.sparkSession)), MIN_PART_ROWS),
        MAX_PART_ROWS,
    )
    files = files.withColumn("_block", block)
    block_counts_df = files.groupBy("_block").agg(F.sum("row_count").alias("row_count"))
    offsets_df = block_counts_df.select(
        "_block", _row_offset(Window.orderBy("_block")).alias("_offset")
    )
    offset_in_block = _row_offset(Window.partitionBy("_block").orderBy(*order))
    start_row = F.col("_start")
    partition_id = F.col("_part")
    partition_ids = F.expr(
        f"sequence(_start div {partition_size}, (_start + row_count - 1) div {partition_size})"
    )
    constant_cols = [name for name in schema.names if name in files.columns]
    return (
        join_hot_keys(files, offsets_df, "_block")
        .withColumn("_start", F.col("_offset") + offset_in_block)
        .withColumn("_part", F.explode(partition_ids))
        .repartitionById(ceil(total_rows / partition_size), partition_id.cast("int"))
        .sortWithinPartitions(start_row)
        .select(
            "uri",
            (partition_id * partition_size - start_row).alias("_first"),
            *constant_cols,
        )
        .mapInArrow(
            partial(parquet_tasks.read_pieces, to_arrow_schema(schema), partition_size),
            schema,
        )
    )


def read_in_stored_order(scan_df: DataFrame) -> DataFrame:
    """Read the rows of a Parquet table in the order they were written."""
    return read_concatenated(
        list_data_files(scan_df), F.col("place.task"), ["place"], scan_df.schema
    )


def merged(
    base_df: DataFrame,
    new_df: DataFrame,
    order: Sequence[str],
    nulls_last: Collection[str] = (),
) -> DataFrame:
    """Merge the scans of two Parquet tables that were both written in ascending `order`.

    The first row of every file starts a new partition, so each task merges at most one file from
    each table, however the new rows are distributed. On ties, rows from `base_df` come first.
    """
    sort_key = parquet_tasks.SortKey(order, nulls_last)
    boundaries = []
    for run, scan_df in enumerate((base_df, new_df)):
        # Safe to collect: one row per file, and the driver already holds the scan's file listing.
        first_rows = scan_df.where("_metadata.row_index = 0")
        first_rows = first_rows.select(
            "_metadata.file_path", _place(), *order
        ).toArrow()
        for row_index, (uri, file_order) in enumerate(
            zip(*(first_rows[i].to_pylist() for i in range(2)))
        ):
            boundaries.append(
                parquet_tasks.FileBoundary(
                    sort_key(first_rows, row_index),
                    run,
                    tuple(file_order.values()),
                    uri,
                )
            )
    parts, current_files = [], [None, None]
    for start, end in pairwise([*sorted(boundaries), None]):
        current_files[start.run] = start
        parts.append(parquet_tasks.MergePart(tuple(current_files), start, end))
    merge_fn = partial(
        parquet_tasks.merge_parts, to_arrow_schema(base_df.schema), sort_key, parts
    )
    part_ids_df = base_df.sparkSession.range(
        len(parts), numPartitions=max(len(parts), 1)
    )
    return part_ids_df.mapInArrow(merge_fn, base_df.schema)


def _row_offset(files: WindowSpec) -> Column:
    cumulative_window = files.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("row_count").over(cumulative_window) - F.col("row_count")


def _place() -> Column:
    return F.struct(*file_order_columns("_metadata.file_name"))

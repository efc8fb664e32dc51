"""Read a folder of quarterly index files into a DataFrame of numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loantape import rules
from loantape.functions.text import decode_uri_path
from loantape.sources.folders import Folder
from loantape.sources.ordered import add_row_number_across_runs
from loantape.sources.scratch import materialize


def read_index_lines(
    spark: SparkSession, folder: str, suffix: str = rules.INDEX_FILE_SUFFIX
) -> DataFrame:
    """Return `source_file`, `line_no` and `line_text` for all files ending in `suffix`.

    Large files are read by multiple tasks, with lines numbered continuously across splits.
    Spark's text source skips empty files, so each one is represented by a single blank line. This
    ensures a quarter truncated to zero bytes is reported as invalid rather than silently dropped.
    """
    lines_df = spark.read.text(
        folder, lineSep="\n", pathGlobFilter=f"*{suffix}"
    ).select(
        decode_uri_path("_metadata.file_name").alias("source_file"),
        F.col("value").alias("line_text"),
        F.col("_metadata.file_block_start").alias("_run"),
        F.monotonically_increasing_id().alias("_position"),
    )
    empty_files_df = (
        Folder(spark, folder)
        .listing()
        .filter(
            (F.col("size_bytes") == 0) & F.col("file_path").rlike(r"^[^._/][^/]*\z")
        )
        .filter(F.col("file_path").endswith(suffix))
        .select("file_path", F.lit(""), F.lit(0), F.lit(0))
    )
    materialized_df = materialize(lines_df.union(empty_files_df), "index-lines")
    numbered_df = add_row_number_across_runs(
        materialized_df, ["source_file"], ["_run"], "line_no"
    )
    return numbered_df.select("source_file", "line_no", "line_text")

"""Row numbering for tables whose files preserve the sort order when read in name order.

A sorted write spreads even a heavily skewed group across many files. Row numbers are then derived
from each row's position in its file, so no single task has to sort or count an entire group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loantape.sources.scratch import materialize


def file_order_columns(file_name_col: str) -> list[Column]:
    """Extract the task and file counters from a name such as `part-00012-<id>-c000.parquet`."""
    patterns = {"task": r"^part-(\d+)", "piece": r"[-.]c(\d+)\.[a-z.\d]*parquet$"}
    return [
        F.regexp_extract(file_name_col, pattern, 1).try_cast("int").alias(name)
        for name, pattern in patterns.items()
    ]


def add_row_number_across_runs(
    df: DataFrame,
    group_cols: Sequence[str],
    run_order: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per group, given consecutive `_position` values in each `_run`.

    The window only processes one aggregated row per group and run.
    """
    # A struct join key works even when there are no group columns or they contain nulls.
    df = df.withColumn("_group", F.struct(F.lit(0), *group_cols))
    runs_df = df.groupBy("_group", "_run").agg(
        F.min("_position").alias("start"), F.count("*").alias("length")
    )
    cumulative_count = F.sum("length").over(
        Window.partitionBy("_group").orderBy(*run_order)
    )
    offset = cumulative_count - F.col("length") - F.col("start") + 1
    return (
        df.join(
            runs_df.select("_group", "_run", offset.alias("_shift")), ["_group", "_run"]
        )
        .withColumn(output_col, F.col("_position") + F.col("_shift"))
        .drop("_group", "_run", "_position", "_shift")
    )


def add_row_number_in_stored_order(
    scan_df: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per group, in the stored order of a group-sorted Parquet table."""
    df = scan_df.withColumns(
        {
            "_run": F.col("_metadata.file_name"),
            "_position": F.col("_metadata.row_index"),
        }
    )
    return add_row_number_across_runs(
        df, group_cols, file_order_columns("_run"), output_col
    )


def add_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Compute `row_number` via a sorted scratch table, so it scales to groups of any size."""
    return add_row_number_in_stored_order(
        materialize(df.orderBy(*group_cols, *order_cols), output_col),
        group_cols,
        output_col,
    )

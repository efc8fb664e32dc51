"""Join, deduplication and window helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_hot_keys(
    rows: DataFrame, per_key: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed `rows` to the `per_key` lookup table using null-safe key equality.

    Unless `per_key` is small enough to broadcast, adaptive query execution (AQE) splits skewed
    partitions across tasks. It does so only if no operator before or after the join shares the
    join's partitioning, as an aggregation on the same key would. Wrapping the join key in a struct
    prevents that partitioning from being reused.
    """
    key_columns = [key] if isinstance(key, str) else key
    lookup_df = per_key.withColumn("_key", F.struct(*key_columns)).drop(*key_columns)
    return rows.join(lookup_df, F.struct(*key_columns) == F.col("_key"), how).drop(
        "_key"
    )


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key. Each task deduplicates locally before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return (
        rows.withColumn("_place", row_number)
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def last_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, treating nulls as earliest."""
    return first_per_key(rows, key, [F.desc(name) for name in order_by])


def add_previous_value(
    rows: DataFrame,
    key: Sequence[str],
    bucket: Column,
    order_by: Sequence[str],
    value: Column,
) -> DataFrame:
    """Add the preceding row's `value` as `previous`, using a skew-resistant `lag`.

    `bucket` must split the sort order into ranges of bounded size. The lag is computed within each
    bucket first, so only each bucket's first and last rows enter the window over the whole key.
    """
    bucket_window = Window.partitionBy(*key, bucket).orderBy(*order_by)
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    value_struct = F.struct(value.alias("value"))
    lag_value = F.lag(value_struct).over(bucket_window)
    lead_value = F.lead(value_struct).over(bucket_window)
    interior_bucket = F.when(
        lag_value.isNotNull() & lead_value.isNotNull(), F.struct(bucket)
    )
    cross_bucket_window = Window.partitionBy(*key, "_inner_block").orderBy(*order_by)
    return (
        rows.withColumns({"_before": lag_value, "_inner_block": interior_bucket})
        .withColumn(
            "previous",
            F.coalesce("_before", F.lag(value_struct).over(cross_bucket_window))[
                "value"
            ],
        )
        .drop("_before", "_inner_block")
    )

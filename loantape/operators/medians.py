"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loantape.functions.numbers import clamp
from loantape.operators.skew import join_hot_keys
from loantape.sources.scratch import materialize

_SKETCH_ACCURACY = 10_000


def exact_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the median of each group with non-null values, averaging the middle two if even.

    Spark's `median` collects a whole group in one task. Instead, a quantile sketch first gives
    lower and upper bounds on the median. Clamping all values to those bounds preserves the median
    but leaves only about one value in two thousand distinct, and those are counted and ranked.
    """
    values = df.select(*group_cols, F.col(value_col).alias("value")).filter(
        F.col("value").isNotNull()
    )
    margin = 3 / _SKETCH_ACCURACY
    quantiles = F.percentile_approx(
        "value", [0.5 - margin, 0.5 + margin], _SKETCH_ACCURACY
    )
    bounds = values.groupBy(*group_cols).agg(
        quantiles[0].alias("low"), quantiles[1].alias("high")
    )
    counts = (
        join_hot_keys(values, materialize(bounds, "median-brackets"), group_cols)
        .groupBy(
            *group_cols,
            clamp(F.col("value"), F.col("low"), F.col("high")).alias("value"),
        )
        .count()
    )
    group_window = Window.partitionBy(*group_cols)
    ranked = counts.withColumns(
        {
            "rank": F.sum("count").over(group_window.orderBy("value")),
            "half": F.sum("count").over(group_window) / 2,
        }
    )
    lower_median = F.min(F.when(F.col("rank") >= F.col("half"), F.col("value")))
    upper_median = F.min(F.when(F.col("rank") > F.col("half"), F.col("value")))
    return ranked.groupBy(*group_cols).agg(
        ((lower_median + upper_median) / 2).alias(output_col)
    )

"""Numeric expressions shared by the cleaning rules and the analyses."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from loantape import rules


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values in a column with null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.when(F.abs(name) < math.inf, F.col(name))


def positive(name: str) -> Column:
    """Return the column's value if it is finite and positive, otherwise null."""
    value = F.col(name)
    return F.when((value > 0) & (value < math.inf), value)


def amount_bucket(name: str, step: int = rules.AMOUNT_STEP) -> Column:
    """Round to the nearest multiple of `step`, half to even. Non-finite amounts become null."""
    # Adding zero normalizes -0.0 to 0.0, which would otherwise be counted as a distinct value.
    return F.rint(finite_or_null(name) / step) * step + 0.0


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to [`low`, `high`], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def single_bit_mask(bit_index: Column) -> Column:
    """Return a 64-bit mask with only the bit at `bit_index` modulo 64 set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), bit_index.bitwiseAND(63).cast("int")
    )


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate the weighted mean, ignoring rows with a null value or weight."""
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def sum_where(condition: Column, name: str) -> Column:
    """Sum a column over the rows that match `condition`, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, F.col(name))), F.lit(0))

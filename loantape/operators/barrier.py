"""An optimization barrier that keeps expensive expressions from being evaluated repeatedly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_with_barrier(
    df: DataFrame, keep: Sequence[str], **columns: Column
) -> DataFrame:
    """Select `keep` and compute the expensive `columns` behind an optimization barrier.

    Catalyst inlines a column's expression into every filter on it, which would parse a filing
    several times. It cannot push those filters through a generator, even a single-row one.
    """
    computed = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(*keep, F.inline_outer(F.array(computed)))

"""Cross-validation folds, so that every row is scored by a model not trained on its label."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def assign_fold(key: str, num_folds: int) -> Column:
    """Assign a fold by hashing the key, so the split is stable across reruns and task retries."""
    return F.pmod(F.xxhash64(key), F.lit(num_folds)).cast("int")

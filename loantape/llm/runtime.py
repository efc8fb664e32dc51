"""How corpus operators use the cluster: small batches, and scratch tables that stay small."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from loantape.session import temporary_settings
from loantape.sources.scratch import materialize, scratch_path, scratch_scope, stored_at

_LOW_DISK_USAGE_SETTINGS = {
    # Once a table is written, nothing reads the shuffles behind it again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Prose takes a third less room than with Snappy.
    "spark.sql.parquet.compression.codec": "zstd",
    # A batch for Python is held several times over, all of them outside the executor's heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@contextmanager
def lean_storage(spark: SparkSession) -> Iterator[None]:
    """Within the block, batches are small, and tables compress well and free their shuffles."""
    with temporary_settings(spark, _LOW_DISK_USAGE_SETTINGS):
        yield


def store(rows: DataFrame, label: str) -> DataFrame:
    """Compute rows once, into a table in the shared folder that outlives any executor."""
    with lean_storage(rows.sparkSession):
        return materialize(rows, label)


def stored_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a step store what it returns, and remove the scratch tables that it made on the way."""

    @wraps(step)
    def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        path = scratch_path(spark, step.__name__.strip("_"))
        with lean_storage(spark), scratch_scope(spark):
            return stored_at(step(rows, *args, **kwargs), path)

    return run

"""Spark session configuration and helpers for running independent actions concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

RECOMMENDED_SETTINGS = {
    # Joins on filer or filing keys rely on adaptive query execution (AQE) to handle skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # Avoids an extra pass over every submission to mask tags with mismatched case.
    "spark.sql.caseSensitive": "true",
    # At Spark's default of 4,096 rows, one batch could hold gigabytes of submissions.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # A run compiles several hundred stages, and builds thousands of generated column expressions.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = Lock()
# For each (session, setting), the original value followed by each active scope's override.
_active_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_in_case_sensitive_scope: ContextVar[bool] = ContextVar("in_exact_case", default=False)


def session_builder(app_name: str = "loantape") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def get_core_count(spark: SparkSession) -> int:
    """Return the default parallelism, the minimum task count for expensive work on small inputs.

    AQE coalesces partitions by byte size, and would assign thousands of files to a single task.
    """
    return spark.sparkContext.defaultParallelism


def get_task_count(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions, with a minimum of one per core."""
    return max(
        get_core_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def is_case_sensitive(spark: SparkSession) -> bool:
    """Return whether the session resolves names case-sensitively, as XML does."""
    return spark.conf.get("spark.sql.caseSensitive").lower() == "true"


def in_exact_case() -> bool:
    """Return whether the caller is inside an `exact_case` block."""
    return _in_case_sensitive_scope.get()


@contextmanager
def exact_case() -> Iterator[None]:
    """Allow a block to write parsed XML without the pass that masks tags with mismatched case.

    Writes use a case-sensitive clone of the session, so other threads are unaffected.
    Anything parsed in the block must also be written inside it, using `get_table_writer`.
    """
    token = _in_case_sensitive_scope.set(True)
    try:
        yield
    finally:
        _in_case_sensitive_scope.reset(token)


def get_table_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for `df`, bound to a case-sensitive session when inside `exact_case`."""
    if not in_exact_case():
        return df.write
    return get_writer_with_settings(df, {"spark.sql.caseSensitive": "true"})


def get_writer_with_settings(
    df: DataFrame, settings: Mapping[str, str]
) -> DataFrameWriter:
    """Return a writer for `df` in a cloned session, isolating `settings` from other threads."""
    source_session = df.sparkSession
    cloned_session = df.sparkSession.newSession()
    for name, value in {
        **source_session.conf.getAll,
        **settings,
    }.items() - cloned_session.conf.getAll.items():
        cloned_session.conf.set(name, value)
    # A union inherits the session of its left DataFrame.
    return (
        cloned_session.range(0)
        .drop("id")
        .to(df.schema.toNullable())
        .limit(0)
        .union(df)
        .write
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a block, and restore them on exit.

    Blocks in different threads may overlap. The most recently entered active one takes precedence.
    """
    scope_token = object()
    try:
        with _settings_lock:
            for name, value in settings.items():
                overrides = _active_overrides.setdefault(
                    (spark, name), {None: spark.conf.get(name, None)}
                )
                overrides[scope_token] = value
                spark.conf.set(name, value)
        yield
    finally:
        with _settings_lock:
            for name in (
                name for name in settings if (spark, name) in _active_overrides
            ):
                _remove_override(spark, name, scope_token)


def _remove_override(spark: SparkSession, name: str, scope_token: object) -> None:
    overrides = _active_overrides[spark, name]
    overrides.pop(scope_token, None)
    *earlier_values, latest_value = overrides.values()
    if latest_value is None:
        spark.conf.unset(name)
    else:
        spark.conf.set(name, latest_value)
    if not earlier_values:
        del _active_overrides[spark, name]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle.

    Waits for all actions to finish before returning their results or raising the first error.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]

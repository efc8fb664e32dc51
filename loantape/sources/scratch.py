"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A result that several downstream steps read is written once as Parquet. Unlike cached blocks, the
table survives executor loss. It also gives the planner accurate size statistics, so it is
broadcast only when it is actually small.
"""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from loantape.session import get_table_writer
from loantape.sources.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may leave it unset."""
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if configured_dir:
        return configured_dir
    if re.fullmatch(r"local(\[.*])?", spark.conf.get("spark.master")):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
    )


@cache
def _get_session_dir(spark: SparkSession, parent: str) -> str:
    return TemporaryFolder(spark, parent).path


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, valid until the enclosing `scratch_scope` or the application ends."""
    scratch_dir = _scope.get() or _get_session_dir(spark, get_checkpoint_dir(spark))
    return f"{scratch_dir}/{label}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch tables to a temporary directory that is deleted on exit."""
    temp_dir = TemporaryFolder(spark, get_checkpoint_dir(spark))
    token = _scope.set(temp_dir.path)
    try:
        yield
    finally:
        _scope.reset(token)
        temp_dir.discard()


def stored_at(rows: DataFrame, path: str, **options: object) -> DataFrame:
    """Write `rows` to a new Parquet path and return a DataFrame that reads it back."""
    get_table_writer(rows).options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write `rows` to a scratch table and return a DataFrame that reads it back."""
    return stored_at(rows, scratch_path(rows.sparkSession, label))


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize `rows` and clean up on exit, so long-running streams do not leak files."""
    temp_dir = TemporaryFolder(rows.sparkSession, get_checkpoint_dir(rows.sparkSession))
    try:
        yield stored_at(rows, f"{temp_dir.path}/{label}")
    finally:
        temp_dir.discard()


def materialize_and_aggregate(
    rows: DataFrame, label: str, agg_expr: Column
) -> tuple[DataFrame, int]:
    """Materialize `rows` and return the result along with a count or sum computed over it."""
    materialized_df = materialize(rows, label)
    return materialized_df, materialized_df.agg(agg_expr).first()[0] or 0

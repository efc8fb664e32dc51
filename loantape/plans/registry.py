"""Discover the named queries exposed by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loantape.plans import (
    catalog,
    cleaning,
    collateral,
    extraction,
    performance,
    predictions,
    runs,
    selection,
)

_QUERY_MODULES = (
    runs,
    catalog,
    selection,
    extraction,
    cleaning,
    performance,
    collateral,
    predictions,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query modules' public `(spark, data_dir, ...)` functions, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward, builders
from tests.support import collect_sorted

# The tests run thousands of tiny queries. Reduce per-query overhead without changing query plans.
LOW_OVERHEAD_CONF = {
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "20",
    "spark.ui.retainedJobs": "50",
    "spark.ui.retainedStages": "50",
    # Without its native library, Hadoop spawns a process for each file it writes.
    "spark.driver.extraJavaOptions": (
        "-Djdk.lang.Process.launchMechanism=vfork -XX:+UseParallelGC -Xms2g"
    ),
}


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession with Spark's defaults and a non-UTC time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config(map=LOW_OVERHEAD_CONF)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    """Create a directory of small input tables with many ties, nulls, duplicates and errors."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(data_dir, seed=1)
    return data_dir


@pytest.fixture
def answer(spark, tmp_path):
    """Return a helper that runs a query on reports and returns sorted `pytest.approx` rows."""

    def run_query(query, reports, *columns):
        builders.write_tables(tmp_path, loan_reports=reports, property_reports=reports)
        return [
            pytest.approx(row)
            for row in collect_sorted(query(spark, str(tmp_path)), *columns)
        ]

    return run_query

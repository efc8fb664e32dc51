"""Distribute this package's source code to the executors."""

from functools import cache
from io import BytesIO
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

import loantape
from loantape.sources.filesystem import TemporaryFolder, to_absolute_uri, write_bytes
from loantape.sources.scratch import get_checkpoint_dir

_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in tasks, whether or not the executors have it installed."""
    with _lock:
        _ship_once(spark.sparkContext)


@cache
def _ship_once(context: SparkContext) -> None:
    spark = SparkSession.active()
    package_dir = Path(loantape.__file__).parent
    buffer = BytesIO()
    # If the package is not a directory, it came from `--py-files` and executors already have it.
    if not package_dir.is_dir():
        return
    with ZipFile(buffer, "w") as zip_file:
        for source_file in package_dir.rglob("*.py"):
            zip_file.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    zip_path = (
        f"{TemporaryFolder(spark, get_checkpoint_dir(spark)).path}/loantape-tasks.zip"
    )
    write_bytes(spark, zip_path, buffer.getvalue())
    context.addPyFile(to_absolute_uri(spark, zip_path))

"""Write job output tables and detect partial output left by interrupted runs."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loantape.session import get_table_writer
from loantape.sources import filesystem


class IncompleteOutput(RuntimeError):
    """Raised when a job tries to read output that is missing or only partially written."""


class PartialOutputError(IncompleteOutput):
    """Raised when a write was started but has not completed successfully."""


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    get_table_writer(rows).mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite a table as standard CSV with a header."""
    rows.write.mode("overwrite").csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


@dataclass(frozen=True)
class CommitMarker:
    """A marker file recording that a group of related tables was written successfully.

    Spark commits each table independently, so an interrupted job can leave a mix of new, stale and
    partial tables. The marker is cleared before the first write and lists the tables after the
    last one.
    """

    spark: SparkSession
    folder: str
    name: str

    @property
    def _path(self) -> str:
        return f"{self.folder}/_{self.name}.seal"

    @contextmanager
    def writing(self, tables: Collection[str]) -> Iterator[None]:
        """Mark the tables as uncommitted until the block exits without an error.

        Only output from a previous run may be overwritten: if there is no marker, the tables must
        not exist yet.
        """
        if not filesystem.exists(self.spark, self._path):
            for path in (f"{self.folder}/{table}" for table in tables):
                if filesystem.exists(self.spark, path):
                    raise FileExistsError(
                        f"{path} exists and is not the output of an earlier run."
                    )
        filesystem.write_marker(self.spark, self._path)
        yield
        filesystem.write_marker(self.spark, self._path, " ".join(tables))

    def require(self, *tables: str) -> None:
        """Raise `IncompleteOutput` unless the last write committed all the given tables."""
        marker = filesystem.read_marker(self.spark, self._path)
        if missing := [
            table for table in tables if table not in (marker or "").split()
        ]:
            error_cls = PartialOutputError if marker == "" else IncompleteOutput
            raise error_cls(
                f"Missing or half written in {self.folder}: {', '.join(missing)}"
            )

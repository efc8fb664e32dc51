"""A Parquet table with exactly-once batch appends.

Spark's append mode is not crash-safe: the next job also commits the task files that the failed job
left in the directory, duplicating their rows. Here each batch has its own directory, which counts
as committed only once Spark has written its `_SUCCESS` marker. An incomplete batch is rewritten.
"""

from collections.abc import Collection, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loantape.session import get_table_writer
from loantape.sources import filesystem
from loantape.sources.tables import empty_table


class AppendTable:
    """A table stored as one `<folder>/batch_<number>` directory per batch."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._own: dict[int, filesystem.OwnedFolder] = {}

    def batches(self) -> list[int]:
        """Return the IDs of the committed batches in ascending order."""
        markers = filesystem.matches(self._spark, f"{self._path('*')}/_SUCCESS")
        return sorted(
            int(marker.split("/")[-2].removeprefix("batch_")) for marker in markers
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return filesystem.exists(self._spark, f"{self._path(batch_id)}/_SUCCESS")

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Write `df` as the next batch, or as `batch_id` unless that batch is already committed."""
        if batch_id is None:
            batch_id = max(self.batches(), default=-1) + 1
        df = df.to(self._schema)
        if self.has_batch(batch_id):
            # Still evaluate the batch: a stateful stream only saves its state as rows are processed.
            df.write.mode("overwrite").format("noop").save()
            return
        with suppress(FileExistsError):
            self._own[batch_id] = filesystem.OwnedFolder(
                self._spark, self._path(batch_id)
            )
        writer = get_table_writer(df).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        overwrite_writer = writer.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        overwrite_writer.parquet(self._path(batch_id))

    def expire_own(self, keep: Collection[int]) -> None:
        """Delete the batch directories created by this instance, except the batches in `keep`."""
        for batch_id in self._own.keys() - keep:
            self._own.pop(batch_id).discard()

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        paths = [
            self._path(batch_id)
            for batch_id in (self.batches() if batch_ids is None else batch_ids)
        ]
        if not paths:
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _path(self, batch_id: int | str) -> str:
        return f"{self._folder}/batch_{batch_id}"

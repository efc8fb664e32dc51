"""Start streaming queries with a configuration suited to unbounded state."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loantape.session import temporary_settings
from loantape.streaming.tables import KeyedTable

# Amendments can arrive years late, so no watermark is safe and state must be kept off the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Keep Arrow batches small: each row sent to Python can carry its loan's full history as state.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}


@dataclass(frozen=True)
class StreamHome:
    """The shared directory that holds one streaming job's output tables and checkpoint.

    Without a trigger `interval`, such as "5 minutes", the job processes all available data and
    stops. When restarted on the same directory, it resumes from its checkpoint. `state_partitions`
    is fixed on the first run and defaults to the session's number of shuffle partitions.
    Long-running jobs should set `fold_every` to compact their tables; see `KeyedTable`.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    state_partitions: int | None = None
    fold_every: int | None = None

    def table(self, name: str, schema: str, key: Sequence[str]) -> KeyedTable:
        """Return the job's output table with the given name."""
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", schema, key, self.fold_every
        )

    def start(
        self, stream: DataFrame, on_batch: Callable[[DataFrame, int], object]
    ) -> StreamingQuery:
        """Pass each micro-batch's new and updated rows to `on_batch`, which must be idempotent."""
        conf = _ROCKSDB_STATE_CONF | _SMALL_ARROW_BATCH_CONF
        if self.state_partitions:
            conf["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # A query copies the session configuration on start, so the overrides can be temporary.
        with temporary_settings(stream.sparkSession, conf):
            return (
                stream.writeStream.outputMode("update")
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .foreachBatch(on_batch)
                .start()
            )

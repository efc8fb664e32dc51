"""A streaming output table with upserts and deletes by key. Replaying a batch is a no-op."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loantape.operators.skew import last_per_key
from loantape.sources.batches import AppendTable

DELETED_COLUMN = "is_deleted"

# Batch ID for a table's initial rows, which precede the stream's batch 0.
INITIAL_BATCH_ID = -1


class KeyedTable:
    """A merge-on-read table in which each batch upserts and deletes rows by key.

    A batch appends its changes without reading the table, and readers take the latest change per
    key. If `fold_every` is set, changes are compacted into a snapshot at that batch interval, which
    keeps reads cheap but costs a full table scan. Directories superseded by a snapshot are removed
    only if this instance wrote them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        fold_every: int | None = None,
    ):
        storage_schema = StructType.fromDDL(
            f"{schema}, {DELETED_COLUMN} boolean, batch_id bigint"
        )
        self._changes = AppendTable(spark, f"{path}/changes", storage_schema)
        self._snapshots = AppendTable(spark, f"{path}/snapshots", storage_schema)
        self._key = key
        self._fold_every = fold_every

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch has been merged. Assumes batches are merged in order."""
        return any(merged_id >= batch_id for merged_id in self._changes.batches())

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert rows by key, or delete those flagged `is_deleted`. Keys must be unique per batch."""
        if DELETED_COLUMN not in changes.columns:
            changes = changes.withColumn(DELETED_COLUMN, F.lit(False))
        self._changes.append(changes.withColumn("batch_id", F.lit(batch_id)), batch_id)
        if self._fold_every and batch_id > 0 and batch_id % self._fold_every == 0:
            self._fold(batch_id)

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self._current(*self._live_batches()).drop(DELETED_COLUMN, "batch_id")

    def _fold(self, batch_id: int) -> None:
        snapshot_ids, change_ids = self._live_batches()
        self._snapshots.append(self._current(snapshot_ids, change_ids), batch_id)
        # Retain the compacted batches until the next compaction so in-flight reads can finish.
        self._snapshots.expire_own(keep={*snapshot_ids, batch_id})
        self._changes.expire_own(keep={*change_ids, batch_id})

    def _live_batches(self) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of the changes after it."""
        snapshot_ids = self._snapshots.batches()[-1:]
        return snapshot_ids, [
            batch_id
            for batch_id in self._changes.batches()
            if [batch_id] > snapshot_ids
        ]

    def _current(
        self, snapshot_ids: Sequence[int], change_ids: Sequence[int]
    ) -> DataFrame:
        row_versions = self._changes.read(change_ids).union(
            self._snapshots.read(snapshot_ids)
        )
        return last_per_key(row_versions, self._key, ["batch_id"]).filter(
            ~F.col(DELETED_COLUMN)
        )

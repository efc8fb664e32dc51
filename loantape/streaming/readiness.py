"""Track landed files and report when each trust is complete and ready for extraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loantape.functions.filings import raw_path
from loantape.operators.skew import join_hot_keys
from loantape.sources.batches import AppendTable
from loantape.streaming.runner import StreamHome
from loantape.streaming.tables import INITIAL_BATCH_ID

_EXPECTED_FILES_SCHEMA = "file_path string, cik string, expected_files bigint"
_STATUS_SCHEMA = """
    cik string, expected_files bigint, landed_count bigint, landed_bytes bigint, ready_at timestamp
"""


class TrustReadiness:
    """Maintains one status row per trust. The input stream must not contain duplicate paths."""

    def __init__(self, home: StreamHome):
        self._home = home
        self._expected = AppendTable(
            home.spark, f"{home.folder}/expected", _EXPECTED_FILES_SCHEMA
        )
        self._status = home.table("status", _STATUS_SCHEMA, ["cik"])

    def expect(self, entries: DataFrame) -> None:
        """Register the expected files from the trusts' index entries. Later calls are no-ops."""
        if self._status.has_batch(INITIAL_BATCH_ID):
            return
        paths = entries.select("cik", raw_path().alias("file_path")).distinct()
        file_counts = paths.groupBy("cik").agg(F.count("*").alias("expected_files"))
        self._expected.append(
            join_hot_keys(paths, file_counts, "cik"), INITIAL_BATCH_ID
        )
        zero_totals = {"landed_count": F.lit(0), "landed_bytes": F.lit(0)}
        initial_status = (
            self._expected.read().drop("file_path").distinct().withColumns(zero_totals)
        )
        self._status.merge(initial_status, INITIAL_BATCH_ID)

    def start(self, files: DataFrame) -> StreamingQuery:
        """Start the query on a stream of `landed_files` rows, ignoring unexpected files."""
        if not self._status.has_batch(INITIAL_BATCH_ID):
            raise RuntimeError(
                "Call expect() with the trusts' entries before the first start."
            )
        is_ready = F.count("*") == F.col("expected_files")
        progress = (
            files.join(self._expected.read(), "file_path")
            .groupBy("cik", "expected_files")
            .agg(
                F.count("*").alias("landed_count"),
                F.sum("size_bytes").alias("landed_bytes"),
                F.when(is_ready, F.max("landed_at")).alias("ready_at"),
            )
        )
        return self._home.start(progress, self._status.merge)

    def read(self) -> DataFrame:
        """Return each trust's progress. `ready_at` is when its last file landed, null until then."""
        return self._status.read()

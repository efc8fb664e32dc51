"""Storage for filing texts that supports reading any subset without a full scan.

Each append creates a batch: a Spark table partitioned by the year in the accession number and
bucketed by accession.

- Lookups are pruned to the batches and years that contain a requested filing. A new quarter's
  filings are all in the most recent of these.
- Requested keys are shuffled to match the bucketing, so one join handles any number of keys
  without shuffling text. The bucket count scales with batch size, which bounds the keys per task.
- Each mortgage deal marker is precomputed as a boolean column, so classifying deals does not need
  to read the text.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from math import ceil
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loantape import rules
from loantape.functions.filings import accession_year
from loantape.session import get_core_count
from loantape.sources import filesystem
from loantape.sources.folders import Folder
from loantape.sources.inventory import list_raw_files
from loantape.sources.outputs import IncompleteOutput
from loantape.sources.scratch import materialize, scratch_scope
from loantape.sources.tables import empty_table
from loantape.sources.texts import text_schema

BUCKET_BYTES = 2**30
BUCKET_FILINGS = 250_000

# Use at least one bucket per core, provided each bucket gets about this much text.
_MIN_BUCKET_BYTES = 2**20
_LISTING_SCHEMA = "file_path string, size_bytes bigint"
# Written last as a commit marker, so a partially written batch is never read.
_LAYOUT_FILE = "_layout.json"


@dataclass(frozen=True)
class _Batch:
    spark: SparkSession
    folder: str
    token: str
    buckets: int
    markers: Sequence[str]

    @property
    def flags(self) -> dict[str, str]:
        """Mapping of each marker to its flag column name."""
        return {marker: f"marker_{i}" for i, marker in enumerate(self.markers)}

    def write(self, texts_df: DataFrame, listing_df: DataFrame) -> None:
        flag_cols = (
            F.col("body").contains(marker).alias(name)
            for marker, name in self.flags.items()
        )
        size_col = F.octet_length("body").cast("bigint").alias("size_bytes")
        (
            texts_df.select(
                "accession",
                size_col,
                *flag_cols,
                "body",
                accession_year().alias("year"),
            )
            .write.partitionBy("year")
            .bucketBy(self.buckets, "accession")
            .sortBy("accession")
            .saveAsTable(
                self._table, "parquet", path=f"{self.folder}/texts", compression="zstd"
            )
        )
        listing_df.select("file_path", "size_bytes").write.parquet(
            f"{self.folder}/files"
        )
        layout = {
            "token": self.token,
            "buckets": self.buckets,
            "markers": list(self.markers),
        }
        filesystem.write_marker(
            self.spark, f"{self.folder}/{_LAYOUT_FILE}", json.dumps(layout)
        )

    def texts(self) -> DataFrame:
        # Bucketing metadata lives only in the catalog, so a new session must re-register the table.
        if not self.spark.catalog.tableExists(self._table):
            flags_ddl = "".join(f"{name} boolean, " for name in self.flags.values())
            self.spark.sql(
                f"""
                CREATE TABLE IF NOT EXISTS {self._table}
                (accession string, size_bytes bigint, {flags_ddl} body string, year int) USING parquet
                PARTITIONED BY (year) CLUSTERED BY (accession) INTO {self.buckets} BUCKETS
                LOCATION {{location}}
                """,
                location=f"{self.folder}/texts",
            )
            self.spark.catalog.recoverPartitions(self._table)
        return self.spark.table(self._table)

    def found(self, markers: Sequence[str]) -> Column:
        """Return an array of the markers in each text, using precomputed flags where available."""

        def contains_marker(marker: str) -> Column:
            flag_col = self.flags.get(marker)
            return F.col(flag_col) if flag_col else F.col("body").contains(marker)

        matches = (F.when(contains_marker(marker), marker) for marker in markers)
        return F.array_compact(F.array(*matches)).cast("array<string>")

    @property
    def _table(self) -> str:
        return f"loantape_pack_{sha256(f'{self.folder} {self.token}'.encode()).hexdigest()[:24]}"


@dataclass(frozen=True)
class FilingPack:
    """An append-only `TextSource` of deduplicated filings, stored in `<folder>/batch_<number>`.

    The paths of all landed copies are recorded. New batches get a flag column for each of the
    `markers`.
    """

    spark: SparkSession
    folder: str
    markers: Sequence[str] = rules.CMBS_MARKERS

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "FilingPack":
        """Open an existing pack, raising `IncompleteOutput` if there is none."""
        pack = cls(spark, folder)
        if not pack.exists():
            raise IncompleteOutput(f"There are no packed filings in {folder}.")
        return pack

    def exists(self) -> bool:
        """Return whether at least one batch has been committed."""
        return bool(self._batches())

    def add_files(self, folder: Folder) -> None:
        """Append new filings from `<folder>/raw`. Empty files are only added to the listing.

        Joint filers' copies are identical, so only one is read. Paths are repartitioned by bucket
        first, so each text is written by the task that read it.
        """

        def load(new_filings_df: DataFrame, num_buckets: int) -> DataFrame:
            return folder.read_dealt(
                new_filings_df.repartition(num_buckets, "accession")
            )

        with scratch_scope(self.spark):
            files = self._unlisted(
                list_raw_files(folder).filter(F.col("kind") != "stray")
            )
            deduplicated_df = (
                files.filter(F.col("kind") == "filing")
                .groupBy("accession")
                .agg(
                    F.min("file_path").alias("file_path"),
                    F.max("size_bytes").alias("size_bytes"),
                )
            )
            self._add(files, deduplicated_df, load)

    def add_table(
        self, submissions: DataFrame, listing_df: DataFrame | None = None
    ) -> None:
        """Append new texts from a table of `accession` and `body`, with an optional file listing.

        The texts are shuffled into buckets once here, so later lookups do not shuffle them.
        """
        texts_df = submissions.select("accession", "body").dropna()
        sizes_df = texts_df.select(
            "accession", F.octet_length("body").alias("size_bytes")
        )
        files = (
            empty_table(self.spark, _LISTING_SCHEMA)
            if listing_df is None
            else listing_df
        )

        def load(new_filings_df: DataFrame, num_buckets: int) -> DataFrame:
            keys_df = (
                new_filings_df.select("accession")
                .repartition(num_buckets, "accession")
                .distinct()
            )
            # A semi join would be pushed below the repartition and shuffle every text twice.
            partitioned_df = texts_df.repartition(num_buckets, "accession")
            return partitioned_df.join(keys_df.hint("shuffle_hash"), "accession")

        with scratch_scope(self.spark):
            self._add(self._unlisted(files), sizes_df, load)

    def listing(self) -> DataFrame:
        """Return `file_path` and `size_bytes` for every packed file."""
        folders = [f"{batch.folder}/files" for batch in self._batches()]
        reader = self.spark.read.schema(_LISTING_SCHEMA)
        return (
            reader.parquet(*folders)
            if folders
            else empty_table(self.spark, _LISTING_SCHEMA)
        )

    def contents(self, markers: Sequence[str] = ()) -> DataFrame:
        """Return each `accession` with its `batch`, `year`, `size_bytes` and matching `markers`."""
        schema = "accession string, batch int, year int, size_bytes bigint, markers array<string>"
        batch_dfs = (
            batch.texts().select(
                "accession", F.lit(i), "year", "size_bytes", batch.found(markers)
            )
            for i, batch in enumerate(self._batches())
        )
        return reduce(DataFrame.union, batch_dfs, empty_table(self.spark, schema))

    def marked(self, requested_df: DataFrame, markers: Sequence[str]) -> DataFrame:
        requested_df = materialize(requested_df, "wanted-markers")
        filings_df = self.contents(markers).filter(
            F.col("year").isin(_distinct_years(requested_df))
        )
        flags_df = filings_df.select(
            "accession", (F.size("markers") > 0).alias("has_marker")
        )
        return requested_df.join(flags_df, "accession", "left")

    def waves(self, requested_df: DataFrame) -> list[DataFrame]:
        filings_df = self.contents().filter(
            F.col("year").isin(_distinct_years(requested_df))
        )
        batch_lookup_df = filings_df.select("accession", F.col("batch").alias("_batch"))
        matched_df = materialize(
            requested_df.join(batch_lookup_df, "accession"), "wanted-texts"
        )
        years_by_batch = (
            matched_df.groupBy("_batch").agg(F.collect_set(accession_year())).collect()
        )
        batches = self._batches()
        batch_dfs = [empty_table(self.spark, text_schema(requested_df))]
        for batch_index, years in years_by_batch:
            texts_df = batches[batch_index].texts().filter(F.col("year").isin(years))
            keys_df = matched_df.filter(F.col("_batch") == batch_index).hint(
                "shuffle_hash"
            )
            joined_df = texts_df.select("accession", "body").join(keys_df, "accession")
            batch_dfs.append(joined_df.select(*requested_df.columns, "body"))
        return [reduce(DataFrame.union, batch_dfs)]

    def _unlisted(self, files: DataFrame) -> DataFrame:
        return materialize(
            files.join(self.listing(), "file_path", "left_anti"), "new-files"
        )

    def _add(
        self,
        files: DataFrame,
        filings_df: DataFrame,
        load: Callable[[DataFrame, int], DataFrame],
    ) -> None:
        new_filings_df = materialize(
            filings_df.join(self.contents(), "accession", "left_anti"), "new-filings"
        )
        num_filings, total_bytes = (
            total or 0
            for total in new_filings_df.agg(F.count("*"), F.sum("size_bytes")).first()
        )
        if not num_filings and files.isEmpty() and self.exists():
            return
        parallelism = min(
            get_core_count(self.spark), total_bytes // _MIN_BUCKET_BYTES + 1
        )
        target_buckets = max(
            parallelism,
            ceil(total_bytes / BUCKET_BYTES),
            ceil(num_filings / BUCKET_FILINGS),
        )
        num_buckets = min(
            target_buckets,
            int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        batch_number = len(filesystem.matches(self.spark, f"{self.folder}/batch_*"))
        batch_folder = filesystem.qualify_path(
            self.spark, f"{self.folder}/batch_{batch_number:06d}"
        )
        batch = _Batch(self.spark, batch_folder, uuid4().hex, num_buckets, self.markers)
        batch.write(load(new_filings_df, num_buckets), files)

    def _batches(self) -> list[_Batch]:
        paths = filesystem.matches(self.spark, f"{self.folder}/batch_*/{_LAYOUT_FILE}")
        layouts = {path: filesystem.read_marker(self.spark, path) for path in paths}
        return [
            _Batch(self.spark, path.rpartition("/")[0], **json.loads(layout))
            for path, layout in layouts.items()
            if layout
        ]


def _distinct_years(filings_df: DataFrame) -> list[int]:
    """Return the distinct accession years. There are at most 100, so collecting them is safe."""
    return filings_df.agg(F.collect_set(accession_year())).first()[0]

"""Read landed raw submissions, stored as loose files, packed tables, or both."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loantape.functions.filings import raw_path
from loantape.sources.folders import Folder
from loantape.sources.pack import FilingPack
from loantape.sources.scratch import materialize
from loantape.sources.tables import empty_table, read_table
from loantape.sources.texts import TextSource, TextTable
from loantape.sources.waves import process_waves

_LISTING_SCHEMA = "file_path string, size_bytes bigint, is_packed boolean"


@dataclass(frozen=True)
class PackedFiles:
    """Landed files stored as tables: a file listing and one text per filing."""

    listing: DataFrame
    texts: TextSource

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "PackedFiles":
        """Load the listing from `landed_files` and the texts from `submissions`."""
        listing_df = read_table(spark, data_dir, "landed_files")
        return cls(listing_df, TextTable(read_table(spark, data_dir, "submissions")))

    @classmethod
    def from_pack(cls, spark: SparkSession, pack_dir: str) -> "PackedFiles":
        """Load the listing and texts from the `FilingPack` in `pack_dir`."""
        pack = FilingPack.open(spark, pack_dir)
        return cls(pack.listing(), pack)


@dataclass(frozen=True)
class RawStore:
    """Landing zone made up of the downloads under `<folder>/raw` and any packed files."""

    folder: Folder
    packed: PackedFiles | None = None

    def listing(self, entries_df: DataFrame) -> DataFrame:
        """List all packed files, plus the existing loose files that the index entries reference.

        Returns one row per path, with columns `file_path`, `size_bytes` and `is_packed`.
        """
        listing_df = empty_table(self.folder.spark, _LISTING_SCHEMA)
        if self.packed:
            packed_df = self.packed.listing.select(
                "file_path", "size_bytes", F.lit(True)
            )
            listing_df = listing_df.union(packed_df)
        if self.folder.has("raw"):
            expected_df = entries_df.select(raw_path().alias("file_path"))
            loose_df = self.folder.existing(
                expected_df.join(listing_df, "file_path", "left_anti")
            )
            listing_df = listing_df.union(
                materialize(loose_df, "loose-files").select("*", F.lit(False))
            )
        return listing_df

    def parsed(
        self, files_df: DataFrame, parse_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply `parse_fn` to the `accession` and `body` of each filing listed in `files_df`.

        Joint filers' copies are identical, so files are deduplicated to one non-empty copy per
        filing. Only those copies are parsed, each in the task that reads it.
        """
        deduplicated_df = materialize(
            files_df.filter(F.col("size_bytes") != 0)
            .groupBy("accession")
            .agg(F.max(F.struct("is_packed", "file_path", "size_bytes")).alias("copy"))
            .select("accession", "copy.*"),
            "copies",
        )
        waves = [empty_table(self.folder.spark, "accession string, body string")]
        if self.packed:
            waves = self.packed.texts.waves(
                deduplicated_df.filter("is_packed").select("accession")
            )
        if self.folder.has("raw"):
            loose_df = self.folder.read(deduplicated_df.filter(~F.col("is_packed")))
            waves[-1] = waves[-1].union(loose_df.select("accession", "body"))
        return process_waves(waves, parse_fn)

"""Storage for the indexes of asset reports, all filings by their filers, and CMBS asset reports."""

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession

from loantape import rules
from loantape.functions.filings import accession_of, index_sort_key
from loantape.session import temporary_settings, run_concurrently
from loantape.sources import filesystem
from loantape.sources.ordered import add_row_number_in_stored_order
from loantape.sources.outputs import (
    IncompleteOutput,
    CommitMarker,
    write_csv,
    write_parquet,
)
from loantape.sources.scratch import materialize, scratch_scope
from loantape.sources.sorted_files import read_in_stored_order, merged
from loantape.sources.tables import empty_table

ASSET_INDEX = "asset_index"
COMPANY_INDEX = "company_index"
CMBS_INDEX = "cmbs_index"

_PUBLISHED_HEADERS = {name: header for name, header, _ in rules.INDEX_FIELDS}
# The Parquet output also has lineage columns, used to break ties and distinguish duplicates.
_COLUMN_TO_HEADER = _PUBLISHED_HEADERS | {
    "source_file": "Source File",
    "line_no": "Line No",
}
_HEADER_TO_COLUMN = {header: name for name, header in _COLUMN_TO_HEADER.items()}
_SORT_COLUMNS = [
    _COLUMN_TO_HEADER[name] for name in ("cik", "date_filed", "source_file", "line_no")
]
_NULLS_LAST_COLUMNS = [_COLUMN_TO_HEADER["date_filed"]]
_COLUMN_TYPES = {"date_filed": "date", "line_no": "bigint"}
_SCHEMA = ", ".join(
    f"`{header}` {_COLUMN_TYPES.get(name, 'string')}"
    for name, header in _COLUMN_TO_HEADER.items()
)

_CLASSIFICATION_TABLE = "deal_verdicts"
_CLASSIFICATION_SCHEMA = """
    cik string, form_type string, company_name string, date_filed date, file_name string,
    available boolean, is_cmbs boolean, retested boolean
"""

# Without this, a cached sort keeps every shuffle partition and writes one file per partition.
_COALESCE_CACHED_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


@dataclass(frozen=True)
class IndexStore:
    """A folder of `<index>.parquet` tables, plus `<index>.csv` copies if `with_csv` is set."""

    spark: SparkSession
    folder: str
    with_csv: bool = True

    def write(self, entries: DataFrame, subset_filters: Mapping[str, Column]) -> None:
        """Sort entries once by filer and index sort key, then write one index per named filter."""
        sorted_df = _sorted(entries)
        with temporary_settings(self.spark, _COALESCE_CACHED_CONF):
            sorted_df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._write_subsets(sorted_df, subset_filters)
        finally:
            sorted_df.unpersist()

    def merge(
        self, name: str, new_entries_df: DataFrame, subset_filters: Mapping[str, Column]
    ) -> None:
        """Like `write`, but merge new entries into an existing index.

        The existing files are already sorted runs, so only the new entries need to be sorted
        before a streaming merge.
        """
        with scratch_scope(self.spark):
            new_run_df = materialize(
                _sorted(new_entries_df).withColumnsRenamed(_COLUMN_TO_HEADER),
                "added-run",
            )
            # Materialize the merge first, because it reads the table it is about to overwrite.
            merged_df = materialize(
                merged(
                    self._scan(name), new_run_df, _SORT_COLUMNS, _NULLS_LAST_COLUMNS
                ),
                "merged",
            )
            self._write_subsets(
                read_in_stored_order(merged_df).withColumnsRenamed(_HEADER_TO_COLUMN),
                subset_filters,
            )

    def _write_subsets(
        self, sorted_df: DataFrame, subset_filters: Mapping[str, Column]
    ) -> None:
        with ExitStack() as stack:
            writers = []
            for name, condition in subset_filters.items():
                table_writers = self._writes(name, sorted_df.filter(condition))
                stack.enter_context(
                    CommitMarker(self.spark, self.folder, name).writing(table_writers)
                )
                writers += table_writers.values()
            run_concurrently(self.spark, *writers)

    def _writes(self, name: str, entries: DataFrame) -> dict[str, Callable[[], object]]:
        """Return a write function for each output format of an index, keyed by table name."""
        output_df = entries.withColumnsRenamed(_COLUMN_TO_HEADER)
        parquet_table = f"{name}.parquet"
        csv_table = f"{name}.csv"
        writers = {
            parquet_table: partial(
                write_parquet, output_df, f"{self.folder}/{parquet_table}"
            )
        }
        # Always refresh a CSV copy left by a previous run so it does not go stale.
        if self.with_csv or filesystem.exists(self.spark, f"{self.folder}/{csv_table}"):
            published_df = output_df.select(*_PUBLISHED_HEADERS.values())
            writers[csv_table] = partial(
                write_csv, published_df, f"{self.folder}/{csv_table}"
            )
        return writers

    def read(self, name: str, numbered: bool = False) -> DataFrame:
        """Read an index. `numbered` adds `entry_no`, the row number per filer in stored order."""
        df = self._scan(name)
        if numbered:
            df = add_row_number_in_stored_order(
                df, [_COLUMN_TO_HEADER["cik"]], "entry_no"
            )
        return df.withColumnsRenamed(_HEADER_TO_COLUMN).withColumn(
            "accession", accession_of("file_name")
        )

    def _scan(self, name: str) -> DataFrame:
        CommitMarker(self.spark, self.folder, name).require(f"{name}.parquet")
        return self.spark.read.schema(_SCHEMA).parquet(f"{self.folder}/{name}.parquet")

    def write_verdicts(self, classifications_df: DataFrame) -> DataFrame:
        """Overwrite the deal classifications and return a DataFrame that reads them back."""
        with CommitMarker(self.spark, self.folder, _CLASSIFICATION_TABLE).writing(
            [f"{_CLASSIFICATION_TABLE}.parquet"]
        ):
            return write_parquet(
                classifications_df, f"{self.folder}/{_CLASSIFICATION_TABLE}.parquet"
            )

    def verdicts(self) -> DataFrame:
        """Return each deal's classification and source filing, or no rows if not committed."""
        try:
            CommitMarker(self.spark, self.folder, _CLASSIFICATION_TABLE).require(
                f"{_CLASSIFICATION_TABLE}.parquet"
            )
        except IncompleteOutput:
            return empty_table(self.spark, _CLASSIFICATION_SCHEMA)
        return self.spark.read.schema(_CLASSIFICATION_SCHEMA).parquet(
            f"{self.folder}/{_CLASSIFICATION_TABLE}.parquet"
        )


def _sorted(entries: DataFrame) -> DataFrame:
    return entries.select(*_COLUMN_TO_HEADER).orderBy("cik", index_sort_key())

"""Job 1: build the asset index and the company index from the quarterly index files."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantape import rules
from loantape.operators import downloads, index
from loantape.operators.eligibility import filter_by_filers
from loantape.sources.archive import LineArchive, WebArchive
from loantape.sources.folders import Folder
from loantape.sources.index_files import read_index_lines
from loantape.sources.index_store import ASSET_INDEX, COMPANY_INDEX, IndexStore
from loantape.sources.outputs import write_parquet
from loantape.sources.scratch import (
    materialize,
    materialize_and_aggregate,
    scratch_scope,
)
from loantape.sources.tables import SCHEMAS, empty_table

log = logging.getLogger(__name__)


def download_index_files(
    archive: WebArchive | LineArchive,
    folder: Folder,
    as_of: date,
    start: date = rules.REPORTING_START,
) -> DataFrame:
    """Download missing index files for completed quarters and return a `success` flag per file.

    Files are written atomically, so rerunning an interrupted job fetches only the missing ones.
    """
    existing_files = folder.listing().withColumnRenamed("file_path", "source_file")
    missing = index.missing_quarters(existing_files, start, as_of, archive.base_url)
    missing = materialize(missing, "missing-quarters")
    requests = missing.select(
        F.col("file_name").alias("file_path"),
        index.quarter_index_path().alias("file_name"),
    )
    return downloads.with_outcomes(missing, archive.copy(requests, folder), "file_name")


def update_indexes(
    archive: WebArchive | LineArchive,
    folder: Folder,
    store: IndexStore,
    as_of: date,
    start: date = rules.REPORTING_START,
) -> DataFrame:
    """Download any missing index files, then build the indexes from the folder.

    Returns the report written to `index_files.parquet`: each file's status (`present`, `fetched`
    or `failed`), size and contribution to the indexes. A failed download does not abort the job.
    """
    spark = store.spark
    with scratch_scope(spark):
        outcomes = download_index_files(archive, folder, as_of, start)
        empty_lines = empty_table(spark, SCHEMAS["index_lines"])
        lines = read_index_lines(spark, folder.root) if folder.has("") else empty_lines
        entries, filers = index.parse_entries_strict(lines)
        _store(filter_by_filers(entries, filers), store)
        company_index = store.read(COMPANY_INDEX)
        report = index.build_file_report(
            folder.listing(), outcomes, lines, entries, company_index
        )
        return write_parquet(report, f"{store.folder}/index_files.parquet")


def _index_filters() -> dict[str, Column]:
    return {COMPANY_INDEX: F.lit(True), ASSET_INDEX: index.is_asset_entry()}


def _store(company_entries: DataFrame, store: IndexStore) -> None:
    # Materialize first because the sort scans its input twice.
    store.write(
        materialize(company_entries.drop("accession"), "company-entries"),
        _index_filters(),
    )


def build_indexes(lines: DataFrame, store: IndexStore) -> None:
    """Write the index of asset reports and the index of all filings by the same filers.

    Raises `InvalidIndexFile` before writing anything if an index file is invalid.
    """
    with scratch_scope(store.spark):
        _store(filter_by_filers(*index.parse_entries_strict(lines)), store)


def append_quarter(lines: DataFrame, quarter: str, store: IndexStore) -> DataFrame:
    """Append one quarter's files (e.g. `2025Q4`) to the stored indexes.

    `lines` must cover the whole index folder, because a filer's first asset report triggers a
    backfill of its older filings. Returns the added entries, flagging those from other quarters as
    `backfilled`. Existing entries are not re-sorted. Appending the same quarter again is a no-op.
    """
    existing = store.read(COMPANY_INDEX)
    known_filers = materialize(existing.select("cik").distinct(), "known-filers")
    entries, filers = index.parse_entries_strict(
        lines.filter(index.file_quarter() == quarter)
    )
    new_filers, new_filer_count = materialize_and_aggregate(
        filers.join(known_filers, "cik", "left_anti"), "new-filers", F.count("*")
    )
    added = filter_by_filers(entries, known_filers.union(new_filers)).join(
        existing.filter(F.col("source_file").startswith(quarter)),
        index.LINE_KEY,
        "left_anti",
    )
    if new_filer_count:
        backfill_entries = index.parse_entries(
            lines.filter(index.file_quarter() != quarter)
        )
        added = added.unionByName(filter_by_filers(backfill_entries, new_filers))
    added, added_count = materialize_and_aggregate(added, "added-entries", F.count("*"))
    log.info("%s adds %d entries and %d filers", quarter, added_count, new_filer_count)
    if added_count:
        store.merge(COMPANY_INDEX, added, _index_filters())
    return added.withColumn("backfilled", index.file_quarter() != quarter)

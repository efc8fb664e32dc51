"""List and read the files in the raw folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantape import rules
from loantape.sources.folders import Folder

# Matches the path of a filer's copy of a filing. Non-matching files are classified as `stray`.
FILING_PATH_PATTERN = rf"^raw/(\d{{{rules.CIK_WIDTH}}})/([^/]+)\.txt\z"


def list_raw_files(folder: Folder) -> DataFrame:
    """List every file under `raw` with its path, size, `cik`, `accession` and `kind`.

    `kind` is `filing`, `empty`, or `stray` if the keys cannot be parsed from the path. No files
    are opened.
    """
    cik, accession = (
        F.nullif(F.regexp_extract("file_path", FILING_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    kind = (
        F.when(cik.isNull(), "stray")
        .when(F.col("size_bytes") == 0, "empty")
        .otherwise("filing")
    )
    return folder.listing("raw").withColumns(
        {"cik": cik, "accession": accession, "kind": kind}
    )


def scan_filings(folder: Folder) -> DataFrame:
    """Return one row per non-empty raw filing, with its full `text` and the keys from its path."""
    files_df = list_raw_files(folder).filter(F.col("kind") == "filing")
    return folder.read(files_df).select(
        "cik", "accession", "file_path", "size_bytes", F.col("body").alias("text")
    )

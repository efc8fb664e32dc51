"""Parse the lines of quarterly index files into entries, one per filer and filing."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loantape import rules
from loantape.functions.filings import (
    accession_of,
    archive_url,
    index_sort_key,
    padded_cik,
)
from loantape.functions.numbers import sum_where
from loantape.functions.text import WHITESPACE_CHARS, stripped
from loantape.functions.values import as_iso_date
from loantape.operators.skew import join_hot_keys
from loantape.sources.scratch import materialize

FIELDS = [name for name, _, _ in rules.INDEX_FIELDS]
FIELD_OFFSETS = tuple(start for _, _, start in rules.INDEX_FIELDS)
LINE_KEY = ["source_file", "line_no"]

_MAX_FILES_IN_ERROR = 20


class InvalidIndexFile(ValueError):
    """Raised when an index file has no header or contains an unparseable date."""


def is_index_file() -> Column:
    """Return whether a line comes from an index file rather than another file in the folder."""
    return F.col("source_file").endswith(rules.INDEX_FILE_SUFFIX)


def file_quarter() -> Column:
    """Return the quarter of a line's source file, such as `2021Q3`."""
    return F.substring("source_file", 1, 6)


def is_asset_entry(forms: Sequence[str] = rules.ASSET_FORMS) -> Column:
    """Return whether an entry is an asset report with both a CIK and a file name. Never null."""
    is_asset_form = F.coalesce(F.col("form_type").isin(*forms), F.lit(False))
    return is_asset_form & F.isnotnull("cik") & F.isnotnull("file_name")


def _unindented_line() -> Column:
    return F.ltrim("line_text", F.lit(WHITESPACE_CHARS))


def find_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's `line_count`, first separator (`rule_line`) and `is_valid` flag.

    A file is valid if a header precedes its first separator, a line of dashes. The result is
    materialized so that the join back to the lines is a broadcast join whenever it is small.
    """

    def first_line_with_prefix(start: str) -> Column:
        return F.min(F.when(_unindented_line().startswith(start), F.col("line_no")))

    header_line = first_line_with_prefix(rules.INDEX_HEADER_PREFIX)
    separator_line = first_line_with_prefix(rules.INDEX_SEPARATOR_PREFIX)
    headers = lines.groupBy("source_file").agg(
        F.count("*").alias("line_count"),
        separator_line.alias("rule_line"),
        F.coalesce(header_line < separator_line, F.lit(False)).alias("is_valid"),
    )
    return materialize(headers, "index-headers")


def _slice_fields(starts: Sequence[int] = FIELD_OFFSETS) -> list[Column]:
    widths = [F.lit(end - start) for start, end in zip(starts, starts[1:])] + [None]
    return [
        stripped(F.substr("line_text", F.lit(start + 1), width)).alias(name)
        for name, start, width in zip(FIELDS, starts, widths)
    ]


def _filter_below_header(
    df: DataFrame, headers: DataFrame, line: str = "line_no"
) -> DataFrame:
    valid_rows = join_hot_keys(df, headers.filter("is_valid"), "source_file")
    return valid_rows.filter(F.col(line) > F.col("rule_line"))


def _extract_raw_entries(
    lines: DataFrame, headers: DataFrame, starts: Sequence[int] = FIELD_OFFSETS
) -> DataFrame:
    """Split each non-blank line below the header of a valid file into five string fields."""
    non_blank = lines.filter(_unindented_line() != "")
    return _filter_below_header(non_blank, headers).select(
        *LINE_KEY, *_slice_fields(starts)
    )


def _has_invalid_date() -> Column:
    return F.isnotnull("date_filed") & as_iso_date(F.col("date_filed")).isNull()


def parse_entries(lines: DataFrame, starts: Sequence[int] = FIELD_OFFSETS) -> DataFrame:
    """Parse all valid index files into entries. Duplicates are kept and invalid dates become null.

    `starts` are the zero-based offsets of the five fields.
    """
    lines = lines.filter(is_index_file())
    return _cast_entries(_extract_raw_entries(lines, find_file_headers(lines), starts))


def parse_entries_strict(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the entries and their asset filers, as `parse_entries` and `get_asset_filers` do.

    Raises `InvalidIndexFile` on a bad header or date. Jobs that persist indexes need this check,
    since a skipped quarter would make incomplete trusts look complete and shift prospectus dates.
    Headers, dates and filers are all found in a single pass.
    """
    lines = lines.filter(is_index_file())
    line_summary = _summarize_lines(lines)
    headers = find_file_headers(line_summary).drop("line_count")
    scan_results = _filter_below_header(line_summary, headers, "last_line").select(
        "misdated_file", "cik"
    )
    scan_results = materialize(scan_results.distinct(), "index-findings")
    _raise_on_invalid_files(
        headers, scan_results.select("misdated_file").dropna().distinct()
    )
    return (
        _cast_entries(_extract_raw_entries(lines, headers)),
        scan_results.select("cik").dropna(),
    )


def _summarize_lines(lines: DataFrame) -> DataFrame:
    """Aggregate a file's lines that validate identically into one row, `line_no` to `last_line`.

    `line_text` is reduced to its header or separator prefix. The first entry's position is not yet
    known, so every line is parsed as an entry to derive `misdated_file` and an asset report's `cik`.
    """
    prefixes = rules.INDEX_HEADER_PREFIX, rules.INDEX_SEPARATOR_PREFIX
    matched_prefix = F.coalesce(
        *(F.when(_unindented_line().startswith(prefix), prefix) for prefix in prefixes)
    )
    grouped = lines.select(*LINE_KEY, "line_text", *_slice_fields()).groupBy(
        "source_file",
        matched_prefix.alias("line_text"),
        F.when(_has_invalid_date(), F.col("source_file")).alias("misdated_file"),
        F.when(is_asset_entry(), padded_cik(F.col("cik"))).alias("cik"),
    )
    line_summary = grouped.agg(
        F.min("line_no").alias("line_no"), F.max("line_no").alias("last_line")
    )
    return materialize(line_summary, "index-outline")


def _cast_entries(raw_entries: DataFrame) -> DataFrame:
    return raw_entries.withColumns(
        {
            "cik": padded_cik(F.col("cik")),
            "date_filed": as_iso_date(F.col("date_filed")),
            "accession": accession_of("file_name"),
        }
    )


def _raise_on_invalid_files(headers: DataFrame, bad_date_files: DataFrame) -> None:
    no_header_files = headers.filter(~F.col("is_valid")).select(
        "source_file", F.lit("no header")
    )
    errors = no_header_files.union(bad_date_files.select("*", F.lit("unreadable date")))
    if first_errors := errors.orderBy("source_file").take(_MAX_FILES_IN_ERROR):
        messages = [f"{file}: {error}" for file, error in first_errors]
        if (total := errors.count()) > len(first_errors):
            messages.append(
                f"{total} faulty files in all, which the query index_file_audit lists"
            )
        raise InvalidIndexFile("; ".join(messages))


def audit_files(lines: DataFrame) -> DataFrame:
    """Count the data quality issues in every file in the folder, without failing on the first."""
    headers = find_file_headers(lines)
    distinct_entries = (
        _extract_raw_entries(lines, headers).groupBy("source_file", *FIELDS).count()
    )
    counts = distinct_entries.groupBy("source_file").agg(
        F.sum("count").alias("entries"),
        sum_where(F.concat(*FIELDS).isNull(), "count").alias("incomplete_entries"),
        sum_where(_has_invalid_date(), "count").alias("bad_dates"),
        F.sum(F.col("count") - 1).alias("repeated_entries"),
    )
    files = headers.select(
        "source_file", is_index_file().alias("is_index"), "line_count", "is_valid"
    )
    return files.join(counts, "source_file", "left").fillna(0)


def build_file_report(
    listing: DataFrame,
    fetches: DataFrame,
    lines: DataFrame,
    entries: DataFrame,
    stored: DataFrame,
) -> DataFrame:
    """Return the status, size and entry counts of each listed or requested index file."""
    status = F.when(F.isnull("success"), "present").when(F.col("success"), "fetched")
    requested = fetches.select(F.col("file_name").alias("source_file"), "success")
    files = (
        listing.toDF("source_file", "byte_count")
        .filter(is_index_file())
        .join(requested, "source_file", "full")
        .withColumn("status", status.otherwise("failed"))
    )
    for counts in (
        lines.groupBy("source_file").agg(F.count("*").alias("line_count")),
        stored.groupBy("source_file").agg(F.count("*").alias("company_entries")),
        entries.groupBy("source_file").agg(
            F.count("*").alias("entries"),
            F.count_if(is_asset_entry()).alias("asset_entries"),
            F.max(F.when(is_asset_entry(), F.col("line_no"))).alias("last_asset_line"),
        ),
    ):
        files = files.join(counts, "source_file", "left")
    count_cols = [
        "line_count",
        "byte_count",
        "entries",
        "asset_entries",
        "company_entries",
    ]
    return files.fillna(0, count_cols).select(
        "source_file", "status", *count_cols, "last_asset_line"
    )


def get_asset_filers(entries: DataFrame) -> DataFrame:
    """Return the distinct filers of asset reports."""
    return entries.filter(is_asset_entry()).select("cik").distinct()


def get_prospectus_dates(
    entries: DataFrame, form: str = rules.PROSPECTUS_FORM
) -> DataFrame:
    """Return the date and accession of each filer's earliest dated final prospectus."""
    return (
        entries.filter((F.col("form_type") == form) & F.isnotnull("date_filed"))
        .groupBy("cik")
        .agg(
            F.min("date_filed").alias("prospectus_date"),
            F.min_by("accession", index_sort_key()).alias("accession"),
            F.count("*").alias("prospectus_entries"),
        )
    )


def get_latest_quarter(lines: DataFrame) -> str:
    """Return the latest quarter that has an index file, or an empty string if there is none."""
    return lines.filter(is_index_file()).agg(F.max(file_quarter())).first()[0] or ""


def build_quarter_calendar(spark: SparkSession, start: date, as_of: date) -> DataFrame:
    """Return the quarters from the one containing `start` to the last that ended before `as_of`."""
    first, current = (day.year * 4 + (day.month - 1) // 3 for day in (start, as_of))
    year = (F.col("id") / 4).cast("int")
    quarter = (F.col("id") % 4 + 1).cast("int")
    return spark.range(first, max(first, current), numPartitions=1).select(
        year.alias("index_year"),
        quarter.alias("quarter_no"),
        F.make_date(year, quarter * 3 - 2, F.lit(1)).alias("quarter_start"),
    )


def quarter_index_path() -> Column:
    """Return the archive path of the index file for a calendar row's quarter."""
    return F.format_string(
        f"full-index/%d/QTR%d/{rules.INDEX_FILE_SUFFIX}", "index_year", "quarter_no"
    )


def missing_quarters(
    files: DataFrame, start: date, as_of: date, base_url: str
) -> DataFrame:
    """Return the completed quarters whose index is not in `files`, with its file name and URL."""
    calendar = build_quarter_calendar(files.sparkSession, start, as_of).withColumns(
        {
            "file_name": F.format_string(
                f"%dQ%d_{rules.INDEX_FILE_SUFFIX}", "index_year", "quarter_no"
            ),
            "file_url": archive_url(base_url, quarter_index_path()),
        }
    )
    downloaded = files.select("source_file").distinct()
    return calendar.join(
        downloaded, F.col("file_name") == F.col("source_file"), "left_anti"
    )

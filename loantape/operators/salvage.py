"""Recover valid loans from filings that failed extraction.

Each filing is split into fragments at its `assets` tags using text matching only, so this also
works on malformed or truncated XML. Each fragment is then parsed as a separate submission.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantape.functions import xml
from loantape.operators import assets, cleaning
from loantape.operators.panels import (
    PANEL_REPORT_COLUMNS,
    OrderedRows,
    get_rows_with_metadata,
)
from loantape.operators.skew import join_hot_keys
from loantape.sources.dictionary import SHEETS, DataDictionary
from loantape.sources.scratch import materialize

SALVAGED = "salvaged"

_FRAGMENT_KEY = ["cik", "entry_no", "fragment_pos"]


def extract_fragments(submissions: DataFrame, dictionary: DataDictionary) -> DataFrame:
    """Run `extract_submissions` per `accession` and `fragment_pos`, which is also the `asset_pos`."""
    exploded_fragments = submissions.select(
        "accession", F.posexplode(xml.extract_asset_fragments(F.col("body")))
    )
    fragment_pos = (F.col("pos") + 1).alias("fragment_pos")
    fragments = exploded_fragments.select(
        "accession", fragment_pos, F.col("col").alias("body")
    )
    sheets_with_position = {
        sheet: F.transform(
            sheet, lambda row: row.withField("asset_pos", F.col("fragment_pos"))
        )
        for sheet in SHEETS
    }
    return assets.extract_submissions(fragments, dictionary).withColumns(
        sheets_with_position
    )


def build_salvaged_tables(
    filings: DataFrame,
    extracts: DataFrame,
    failed_filings: DataFrame,
    fragments: DataFrame,
) -> tuple[dict[str, OrderedRows], DataFrame]:
    """Union the fragments of `failed_filings` with the extracts of valid filings and clean them.

    Returns the loan and property tables, with recovered rows flagged as `salvaged`, and the
    recovered loans that are the latest report for their period, regardless of `is_usual`.
    """

    def union_valid_and_recovered(sheet: str) -> DataFrame:
        valid_rows = get_rows_with_metadata(filings, extracts, sheet).withColumn(
            SALVAGED, F.lit(False)
        )
        recovered_rows = get_rows_with_metadata(
            failed_filings, fragments, sheet
        ).withColumn(SALVAGED, F.lit(True))
        return valid_rows.unionByName(recovered_rows)

    latest_reports = materialize(
        cleaning.get_latest_reports_with_order(
            union_valid_and_recovered("loan"), PANEL_REPORT_COLUMNS
        ),
        "standing-loans",
    )
    loans = latest_reports.filter("is_usual")
    sort_columns = ("first_seen", *PANEL_REPORT_COLUMNS.order)
    properties = cleaning.with_loan_order(
        union_valid_and_recovered("property"), loans, PANEL_REPORT_COLUMNS
    )
    tables = {
        "loan": OrderedRows(loans, sort_columns),
        "prop": OrderedRows(properties, sort_columns),
    }
    return tables, latest_reports.filter(SALVAGED)


def classify_fragments(
    failed_filings: DataFrame,
    fragments: DataFrame,
    latest_reports: DataFrame,
    baseline_loans: DataFrame,
) -> DataFrame:
    """Return one row per failed entry and fragment, with its `outcome`, `loan` and `property`.

    For an invalid fragment, the outcome is its failure `reason`. Otherwise it is `not_kept`,
    `superseded`, `bad_amount`, `replaces` (the baseline panel already has a row for the period) or
    `fills` (the period is missing from the baseline panel). `loan` and `property` may be null.
    """
    covered_periods = baseline_loans.select(
        *PANEL_REPORT_COLUMNS.key, F.lit(True).alias("is_covered")
    )
    report_flags = join_hot_keys(
        latest_reports, covered_periods, PANEL_REPORT_COLUMNS.key, "left"
    ).select("CIK", *PANEL_REPORT_COLUMNS.order, "is_usual", "is_covered")
    outcome = (
        F.when(F.isnull("loan"), F.coalesce("reason", F.lit("not_kept")))
        .when(F.isnull("is_usual"), "superseded")
        .when(~F.col("is_usual"), "bad_amount")
        .when(F.col("is_covered"), "replaces")
        .otherwise("fills")
    )
    return (
        failed_filings.filter(F.col("size_bytes") != 0)
        .join(
            fragments.withColumns({sheet: F.get(sheet, 0) for sheet in SHEETS}),
            "accession",
        )
        .join(
            report_flags.toDF(*_FRAGMENT_KEY, "is_usual", "is_covered"),
            _FRAGMENT_KEY,
            "left",
        )
        .select(
            *_FRAGMENT_KEY,
            "accession",
            outcome.alias("outcome"),
            "reason",
            "detail",
            *SHEETS
        )
    )

"""Build the loan, property and failure tables from eligible filings and their extracts."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantape.operators import cleaning
from loantape.operators.skew import join_hot_keys, last_per_key
from loantape.sources.dictionary import DataDictionary
from loantape.sources.scratch import materialize
from loantape.sources.waves import (
    addressable,
    file_path,
    row_index,
    filter_by_positions,
)

PANEL_REPORT_COLUMNS = cleaning.ReportColumns(
    loan="loanID",
    period=("reportingPeriodBeginningDate", "reportingPeriodEndDate"),
    filing="accessionNumber",
    order=("entry_no", "asset_pos"),
    amount="originalLoanAmount",
)

# Maps each output metadata column to its source column in the eligible filings.
_METADATA_COLUMN_MAP = {
    "CIK": "cik",
    "trustName": "trust_name",
    "prospectusDate": "prospectus_date",
    "formType": "form_type",
    "dateFiled": "date_filed",
    "accessionNumber": "accession",
}

# Persists a DataFrame under a label and returns the persisted copy, like `materialize`.
PersistFn = Callable[[DataFrame, str], DataFrame]


@dataclass(frozen=True)
class OrderedRows:
    """The rows of an output table and the columns to sort them by within a trust."""

    rows: DataFrame
    order: tuple[str, ...]


def loan_id(cik: Column | str, asset_number: Column | str) -> Column:
    """Build a loan ID unique across trusts. Asset numbers are verbatim, so `2` and `02` differ."""
    return F.concat(cik, F.lit("-"), asset_number)


def validate_key_variables(dictionary: DataDictionary) -> None:
    """Raise if the dictionary lacks variables needed to clean the panels or store them by trust."""
    for sheet, required in {
        "loan": {"CIK", *PANEL_REPORT_COLUMNS.key, PANEL_REPORT_COLUMNS.amount},
        "property": {"CIK"},
    }.items():
        if missing := required - set(dictionary.schema(sheet).names):
            raise ValueError(f"The {sheet} sheet lacks {', '.join(sorted(missing))}.")


def get_rows_with_metadata(
    filings: DataFrame, extracts: DataFrame, sheet: str
) -> DataFrame:
    """Return the uncleaned rows of one sheet, each with the metadata of its source index entry."""
    non_empty_filings = filings.filter(F.col("size_bytes") != 0)
    rows = _add_filing_metadata(
        non_empty_filings.join(extracts, "accession"), F.inline(sheet)
    )
    return rows.withColumn("propertyID", F.col("loanID"))


def filing_outcomes(filings: DataFrame, extracts: DataFrame) -> DataFrame:
    """Add the failure `reason` and `detail` to each filing; null if it parsed successfully."""
    return _add_parse_outcome(
        filings, extracts.select("accession", "reason", "detail"), "left"
    )


def get_loans_or_failure(filings: DataFrame, extracts: DataFrame) -> DataFrame:
    """Return each extracted filing's loan rows with metadata, or one row with its failure reason."""
    loans = F.when(F.isnull("reason"), F.col("loan"))
    joined = _add_parse_outcome(filings, extracts, "inner")
    rows = _add_filing_metadata(joined, "reason", "detail", F.inline_outer(loans))
    return rows.filter(F.isnotnull("reason") | F.isnotnull("asset_pos"))


def _add_filing_metadata(filings: DataFrame, *columns: Column | str) -> DataFrame:
    metadata_cols = (
        F.col(column).alias(name) for name, column in _METADATA_COLUMN_MAP.items()
    )
    rows = filings.select(*metadata_cols, "entry_no", *columns)
    return rows.withColumn("loanID", loan_id("CIK", "assetNumber"))


def _add_parse_outcome(filings: DataFrame, extracts: DataFrame, how: str) -> DataFrame:
    is_empty = F.col("size_bytes") == 0
    is_missing = F.isnull("was_read")
    no_text_detail = F.when(is_empty, "the file is empty").when(
        is_missing, "the text is missing"
    )
    outcome_cols = {
        "reason": F.when(no_text_detail.isNull(), F.col("reason")).otherwise(
            "no_asset_block"
        ),
        "detail": F.coalesce(no_text_detail, "detail"),
    }
    joined = filings.join(
        extracts.withColumn("was_read", F.lit(True)), "accession", how
    )
    return joined.withColumns(outcome_cols).drop("was_read")


def clean_tables(
    loans: DataFrame,
    properties: DataFrame | None,
    columns: cleaning.ReportColumns,
    stored: bool = False,
    keep: PersistFn = materialize,
) -> dict[str, OrderedRows]:
    """Clean loans and properties, ordering both by each loan's first report and then by filing.

    For `stored` tables, the checks run on only the columns they need, and the passing rows are then
    selected by file position. `keep` persists the cleaned loans, which both tables depend on.
    """
    loans_to_check = loans
    if stored:
        loans = addressable(loans)
        required_cols = dict.fromkeys(
            [*columns.key, *columns.order, columns.filing, columns.amount]
        )
        loans_to_check = loans.select(*required_cols, file_path(), row_index())
    latest_reports = cleaning.get_latest_reports_with_order(loans_to_check, columns)
    clean_loans = keep(latest_reports.filter("is_usual"), "clean-loans")
    tables = {
        "loan": filter_by_positions(loans, clean_loans) if stored else clean_loans
    }
    if properties is not None:
        align_fn = cleaning.aligned_properties if stored else cleaning.with_loan_order
        tables["prop"] = align_fn(properties, clean_loans, columns)
    if stored:
        first_seen = materialize(
            clean_loans.select(columns.loan, "first_seen").distinct(), "first-seen"
        )
        tables = {
            name: join_hot_keys(df, first_seen, columns.loan)
            for name, df in tables.items()
        }
    sort_cols = ("first_seen", *columns.order)
    return {name: OrderedRows(df, sort_cols) for name, df in tables.items()}


def get_required_sheets(tables: Collection[str]) -> list[str]:
    """Return the sheets that must be extracted to build the given output tables."""
    return (
        ["loan", "property"]
        if "prop" in tables
        else ["loan"] if "loan" in tables else []
    )


def build_panel_tables(
    filings: DataFrame, extracts: DataFrame, keep: PersistFn = materialize
) -> dict[str, OrderedRows]:
    """Build the output tables that the extracted sheets support, for a set of whole trusts.

    Failed filings contribute no rows to cleaning, so an invalid amendment never supersedes an
    earlier report.
    """
    failures = filing_outcomes(filings, extracts).filter(F.isnotnull("reason"))
    loans, properties = (
        (
            get_rows_with_metadata(filings, extracts, sheet)
            if sheet in extracts.columns
            else None
        )
        for sheet in ("loan", "property")
    )
    cleaned = (
        {}
        if loans is None
        else clean_tables(loans, properties, PANEL_REPORT_COLUMNS, keep=keep)
    )
    return cleaned | {"failed": OrderedRows(failures, ("entry_no",))}


def summarize_parsing(outcomes: DataFrame) -> DataFrame:
    """Count the parsed and failed filings per trust."""
    is_parsed = F.isnull("reason")
    return outcomes.groupBy("cik", "trust_name").agg(
        F.count("*").alias("filings"),
        F.count_if(is_parsed).alias("parsed"),
        F.count("reason").alias("failed"),
        F.max(F.when(is_parsed, F.col("date_filed"))).alias("last_parsed"),
    )


def run_summary(
    filings: DataFrame, loans: DataFrame, properties: DataFrame, failures: DataFrame
) -> DataFrame:
    """Return each eligible trust's row count per output table and its latest period's balance."""
    trusts = filings.groupBy("cik", "trust_name").agg(F.count("*").alias("filings"))
    period_balances = (
        loans.groupBy("CIK", F.col("reportingPeriodEndDate").alias("last_period"))
        .agg(F.sum("endingBalanceAmount").alias("last_balance"))
        .filter(F.isnotnull("last_period"))
    )
    for metrics in (
        failures.groupBy("cik").agg(F.count("*").alias("failed_filings")),
        properties.groupBy("CIK").agg(F.count("*").alias("property_rows")),
        loans.groupBy("CIK").agg(
            F.count("*").alias("loan_rows"), F.count_distinct("loanID").alias("loans")
        ),
        last_per_key(period_balances, ["CIK"], ["last_period"]),
    ):
        trusts = trusts.join(metrics.withColumnRenamed("CIK", "cik"), "cik", "left")
    count_cols = ["filings", "failed_filings", "loan_rows", "property_rows", "loans"]
    return trusts.fillna(0, count_cols).select(
        "cik", "trust_name", *count_cols, "last_period", "last_balance"
    )


def summarize_periods(loans: DataFrame) -> DataFrame:
    """Aggregate a loan panel's row counts, loan counts and amounts by trust and period end."""
    group_cols = [
        F.col("CIK").alias("cik"),
        F.col("reportingPeriodEndDate").alias("period_end"),
    ]
    return loans.groupBy(*group_cols).agg(
        F.count("*").alias("loan_rows"),
        F.count_distinct("loanID").alias("loans"),
        F.sum("originalLoanAmount").alias("original_amount"),
        F.sum("endingBalanceAmount").alias("ending_balance"),
    )

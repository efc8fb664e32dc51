"""Queries that clean the stored reports and audit the results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loantape.operators import amendments, cleaning
from loantape.plans.inputs import Inputs
from loantape.sources.tables import read_table

_PERIOD_KEY = ("loan_id", "period_begin", "period_end")
_VALUE_COLUMNS = ("accession", "original_amount", "ending_balance", "payment_status")


def amendment_supersession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest filed report for each loan and period, with its version count."""
    reports = read_table(spark, data_dir, "loan_reports")
    columns = (*_PERIOD_KEY, "report_id", "form_type", "date_filed", *_VALUE_COLUMNS)
    return cleaning.summarize_supersession(reports.select(*columns))


def clean_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loan rows without duplicates, superseded reports or inconsistent original amounts."""
    return Inputs(spark, data_dir).clean_loans


def clean_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the property rows from the same filings as the cleaned loan rows."""
    return Inputs(spark, data_dir).clean_properties


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each trust's stored loan rows that were kept or removed by each quality check."""
    return cleaning.audit_cleaning(read_table(spark, data_dir, "loan_reports"))


def amendment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes made by each refiling of a loan period, with the filing delay."""
    return amendments.find_amendment_changes(
        read_table(spark, data_dir, "loan_reports")
    )


def loan_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range in which each report was the current version for its period."""
    versions = amendments.build_version_history(
        read_table(spark, data_dir, "loan_reports")
    )
    return versions.select(
        "report_id",
        *_PERIOD_KEY,
        "version_no",
        "known_from",
        "known_until",
        *_VALUE_COLUMNS
    )


def loan_panel_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2024, 12, 31)
) -> DataFrame:
    """Return the cleaned loan panel as of the end of `day`, for backtests without look-ahead bias."""
    return amendments.get_panel_as_of(
        read_table(spark, data_dir, "loan_reports").drop("stored_at"), day
    )


def failed_filing_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed filing to the first subsequent amendment that parsed successfully."""
    inputs = Inputs(spark, data_dir)
    return amendments.match_failures_to_amendments(
        inputs.table("failed_reports"), inputs.table("loan_reports")
    )

"""Queries for the filing index and deal classification."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loantape import rules
from loantape.operators import deals, index
from loantape.plans.inputs import Inputs
from loantape.sources.archive import PLACEHOLDER_URL


def index_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all valid quarterly index files into a single cleaned table of entries."""
    return Inputs(spark, data_dir).entries


def index_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each file in the index directory for header validity and invalid or duplicate entries."""
    return index.audit_files(Inputs(spark, data_dir).table("index_lines"))


def missing_quarters(
    spark: SparkSession,
    data_dir: str,
    start: date = rules.REPORTING_START,
    as_of: date = date(2026, 4, 8),
) -> DataFrame:
    """List the quarters completed before `as_of` that have no index file, with download URLs."""
    index_lines = Inputs(spark, data_dir).table("index_lines")
    return index.missing_quarters(index_lines, start, as_of, PLACEHOLDER_URL)


def prospectus_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest final prospectus date for each filer of asset reports."""
    entries = Inputs(spark, data_dir).entries
    return index.get_prospectus_dates(entries).join(
        index.get_asset_filers(entries), "cik", "left_semi"
    )


def auto_name_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which filer names the vehicle keyword filter excludes, to help find false positives."""
    return deals.name_screen(
        Inputs(spark, data_dir).entries.filter(index.is_asset_entry())
    )


def deal_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each screened filer as CMBS, not CMBS or unknown from its latest asset report's text."""
    inputs = Inputs(spark, data_dir)
    screened_entries = deals.drop_vehicle_entries(
        inputs.entries.filter(index.is_asset_entry())
    )
    return deals.classify_deals(screened_entries, inputs.archive)


def classification_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all deals, deals with an available filing, and CMBS deals."""
    return deals.summarize_classification(deal_classification(spark, data_dir))

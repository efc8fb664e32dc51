"""Queries that extract and validate the asset data in submissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loantape.operators import assets, faults, panels, pools, portfolios, profiling
from loantape.operators.property_matching import match_properties
from loantape.plans.inputs import Inputs


def asset_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all assets from well-formed submissions, with single-property loans flagged."""
    return assets.asset_records(Inputs(spark, data_dir).submissions()).drop("tags")


def submission_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each submission's asset data can be extracted, with any failure reason."""
    inputs = Inputs(spark, data_dir)
    return assets.validate_submissions(inputs.submissions(), inputs.dictionary).select(
        "accession", "block_chars", F.isnull("reason").alias("is_valid"), "reason"
    )


def submission_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every error in the failed submissions, with its asset, tag and value, or its line."""
    inputs = Inputs(spark, data_dir)
    return faults.submission_faults(inputs.submissions(), inputs.dictionary)


def _extract_sheet(inputs: Inputs, sheet: str) -> DataFrame:
    extracts = assets.extract_submissions(
        inputs.submissions(), inputs.dictionary, [sheet]
    )
    return assets.explode_sheet(extracts, sheet)


def loan_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract single-property loans from valid submissions, cast to the data dictionary's types."""
    return _extract_sheet(Inputs(spark, data_dir), "loan")


def property_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first property of each `loan_extract` loan, cast to the data dictionary's types."""
    return _extract_sheet(Inputs(spark, data_dir), "property")


def dictionary_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each declared variable is absent, empty, unreadable or readable."""
    inputs = Inputs(spark, data_dir)
    return profiling.profile_dictionary_conformance(
        inputs.submissions(), inputs.dictionary
    )


def undeclared_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reported tags that extraction drops because they are not in the data dictionary."""
    inputs = Inputs(spark, data_dir)
    return profiling.find_undeclared_tags(
        inputs.submissions("sender_cik", "accepted_at"), inputs.dictionary
    )


def single_property_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of reported loans kept by the single-property filter, by sender and year."""
    inputs = Inputs(spark, data_dir)
    submissions = inputs.submissions("sender_cik", "accepted_at")
    return profiling.compute_single_property_coverage(submissions, inputs.dictionary)


def trust_parse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parsed and failed filings for each eligible trust."""
    inputs = Inputs(spark, data_dir)
    validation_results = inputs.parse_eligible(assets.submission_verdicts)
    return panels.summarize_parsing(
        panels.filing_outcomes(inputs.eligible_files, validation_results)
    )


def preliminary_pool_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans removed, added or resized between each trust's preliminary and final pool."""
    inputs = Inputs(spark, data_dir)
    return pools.find_pool_changes(
        inputs.cmbs_entries, inputs.eligible_trusts, inputs.texts, inputs.dictionary
    )


def folded_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per loan and valid eligible filing, regardless of property layout."""
    return Inputs(spark, data_dir).folded_loans.select(
        *("cik", "entry_no", "accession", "loan_id", "layout", "asset_pos", "is_kept"),
        *("stated_count", "listed_count"),
    )


def portfolio_property_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all listings of multi-property loans, with property numbers stable across filings."""
    listings = match_properties(
        portfolios.filter_portfolio_loans(Inputs(spark, data_dir).folded_loans)
    )
    invalid_value_count = F.size("bad_values").cast("bigint")
    return listings.withColumn("bad_numbers", invalid_value_count).drop("bad_values")


def multi_property_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per multi-property loan and period, with its properties and their stable IDs."""
    loans = portfolios.filter_portfolio_loans(Inputs(spark, data_dir).folded_loans)
    return portfolios.build_portfolio_panel(loans, match_properties(loans))


def portfolio_property_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per property and period for multi-property loans, with the allocated balance."""
    return portfolios.allocate_portfolio_balances(multi_property_panel(spark, data_dir))

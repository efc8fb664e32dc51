"""Queries on the download status, filers and extraction eligibility of CMBS filings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loantape.operators import cofiling, downloads, eligibility
from loantape.plans.inputs import Inputs

ENTRY_COLUMNS = (
    "cik",
    "entry_no",
    "form_type",
    "company_name",
    "date_filed",
    "file_name",
)


def raw_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each expected or existing raw file as landed, empty, missing or unlisted."""
    inputs = Inputs(spark, data_dir)
    return downloads.audit_raw_folder(inputs.cmbs_entries, inputs.table("landed_files"))


def _get_pending_filings(inputs: Inputs) -> DataFrame:
    landed_files = inputs.table("landed_files")
    return downloads.pending_filings(
        inputs.cmbs_entries, landed_files, inputs.archive.base_url
    )


def pending_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CMBS entries that are not yet downloaded, with their URLs and output paths."""
    return _get_pending_filings(Inputs(spark, data_dir)).select(
        "cik",
        "form_type",
        "company_name",
        "date_filed",
        "file_name",
        "output_path",
        "file_url",
    )


def fetch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a dry-run download of the pending filings from the archive."""
    inputs = Inputs(spark, data_dir)
    responses = inputs.archive.inspect(_get_pending_filings(inputs), markers=())
    return downloads.fetch_summary(
        responses.withColumn("success", F.isnotnull("has_marker"))
    )


def joint_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filers of each joint CMBS filing. Such filings are downloaded once per filer."""
    return cofiling.joint_filings(Inputs(spark, data_dir).cmbs_entries)


def cofiling_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair of CMBS co-filers and the number of filings they share."""
    return cofiling.build_cofiling_edges(Inputs(spark, data_dir).circles)


def depositor_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each joint filer's co-filers, flagging filers with more than one as depositors."""
    inputs = Inputs(spark, data_dir)
    return (
        eligibility.get_latest_filer_names(inputs.cmbs_entries)
        .join(cofiling.partner_counts(inputs.circles), "cik")
        .withColumn("is_depositor", F.col("num_edges") > 1)
    )


def doubtful_depositors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filers excluded as depositors that may be trusts, and the filings dropped with them."""
    inputs = Inputs(spark, data_dir)
    filer_names = eligibility.get_latest_filer_names(inputs.cmbs_entries)
    return filer_names.join(cofiling.find_suspect_depositors(inputs.circles), "cik")


def filer_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group trusts, depositors and sponsors into families connected by joint filings."""
    inputs = Inputs(spark, data_dir)
    return cofiling.group_filer_families(inputs.deals.filter("is_cmbs"), inputs.circles)


def download_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each trust's asset reports that has been downloaded."""
    return Inputs(spark, data_dir).completeness


def eligible_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filings to extract: those of fully downloaded trusts, after the final prospectus."""
    filings = Inputs(spark, data_dir).numbered_filings
    return filings.select(
        *ENTRY_COLUMNS, "accession", "file_path", "prospectus_date", "trust_name"
    )


def excluded_filers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filers excluded as non-CMBS, as depositors or for an incomplete download."""
    inputs = Inputs(spark, data_dir)
    excluded_cmbs_filers = eligibility.find_excluded_cmbs_filers(
        inputs.cmbs_entries, inputs.depositors, inputs.completeness
    )
    return eligibility.add_reason_totals(
        eligibility.excluded_deals(inputs.deals).unionByName(excluded_cmbs_filers)
    )


def selection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries, filers and filings remaining after each selection rule."""
    inputs = Inputs(spark, data_dir)
    complete_trusts = inputs.completeness.filter("is_complete")
    return eligibility.build_selection_funnel(
        {
            "index": inputs.entries,
            "asset_forms": inputs.asset_entries,
            "name_screen": inputs.screened_entries,
            "cmbs": inputs.cmbs_entries,
            "trusts": inputs.trust_entries,
            "complete": eligibility.filter_by_filers(
                inputs.cmbs_entries, complete_trusts
            ),
            "eligible": inputs.eligible_filings,
        }
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filing count, trust count and date range of the final dataset."""
    return eligibility.summarize_dataset(Inputs(spark, data_dir).eligible_filings)

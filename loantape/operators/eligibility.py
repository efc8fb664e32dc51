"""Select the CMBS filings eligible for extraction and report why the rest are excluded.

A filing is eligible if its filer is not a depositor, all of that filer's reports are downloaded,
and it was filed after the final prospectus. Pools reported before the prospectus are preliminary.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantape.functions.filings import index_sort_key, raw_path
from loantape.operators.deals import is_excluded_deal
from loantape.operators.skew import join_hot_keys
from loantape.sources.scratch import materialize


def get_latest_filer_names(entries: DataFrame) -> DataFrame:
    """Return the company name from each filer's latest entry, even if it is null."""
    return entries.groupBy("cik").agg(
        F.max_by("company_name", index_sort_key()).alias("company_name")
    )


def filter_by_filers(df: DataFrame, filers: DataFrame) -> DataFrame:
    """Keep only the rows that belong to the given filers."""
    return join_hot_keys(df, filers, "cik", "left_semi")


def drop_depositors(df: DataFrame, depositors: DataFrame) -> DataFrame:
    """Drop all rows that belong to depositors."""
    return join_hot_keys(df, depositors, "cik", "left_anti")


def compute_download_completeness(
    entries: DataFrame, listing: DataFrame, depositors: DataFrame
) -> DataFrame:
    """Count each trust's entries that have a file in the trust's folder, including empty files."""
    downloaded = listing.select("file_path", F.lit(True).alias("has_landed"))
    counts = (
        entries.select("cik", raw_path().alias("file_path"))
        .join(downloaded, "file_path", "left")
        .groupBy("cik")
        .agg(F.count("*").alias("filings"), F.count("has_landed").alias("landed"))
    )
    # Drop depositors after the aggregation, when each has only one row.
    return counts.join(depositors, "cik", "left_anti").withColumns(
        {
            "landed_share": F.col("landed") / F.col("filings"),
            "is_complete": F.col("landed") == F.col("filings"),
        }
    )


def eligible_trusts(
    entries: DataFrame, completeness: DataFrame, prospectuses: DataFrame
) -> DataFrame:
    """Return fully downloaded trusts that filed after their prospectus, with their latest name."""
    latest_filings = (
        entries.filter(F.isnotnull("date_filed"))
        .groupBy("cik")
        .agg(
            F.max("date_filed").alias("last_filed"),
            F.max_by("company_name", index_sort_key()).alias("trust_name"),
        )
    )
    trusts = (
        latest_filings.join(completeness.filter("is_complete"), "cik", "left_semi")
        .join(prospectuses, "cik")
        .filter(F.col("last_filed") > F.col("prospectus_date"))
    )
    return materialize(
        trusts.select("cik", "prospectus_date", "trust_name"), "eligible-trusts"
    )


def eligible_filings(entries: DataFrame, trusts: DataFrame) -> DataFrame:
    """Return the eligible trusts' entries that were filed strictly after the prospectus."""
    filings = join_hot_keys(entries.withColumn("file_path", raw_path()), trusts, "cik")
    return filings.filter(F.col("date_filed") > F.col("prospectus_date"))


def excluded_deals(deals: DataFrame) -> DataFrame:
    """Return the filers excluded because they are not confirmed to be CMBS."""
    reason = F.lit("not_cmbs").alias("reason")
    label = F.col("company_name").alias("label")
    return deals.filter(is_excluded_deal()).select("cik", reason, "company_name", label)


def find_excluded_cmbs_filers(
    entries: DataFrame, depositors: DataFrame, completeness: DataFrame
) -> DataFrame:
    """Return the CMBS filers excluded as depositors or because of an incomplete download."""
    incomplete = completeness.filter(~F.col("is_complete")).select(
        "cik", F.lit("incomplete")
    )
    label = F.concat("company_name", F.lit(" (CIK "), "cik", F.lit(")"))
    return (
        depositors.select("cik", F.lit("depositor").alias("reason"))
        .union(incomplete)
        .join(get_latest_filer_names(entries), "cik")
        .withColumn("label", label)
    )


def add_reason_totals(excluded: DataFrame) -> DataFrame:
    """Add `reason_total`, the number of filers excluded for the same reason."""
    excluded = materialize(excluded, "excluded-filers")
    totals = excluded.groupBy("reason").agg(F.count("*").alias("reason_total"))
    # Safe to broadcast: there are only three reasons.
    return excluded.join(F.broadcast(totals), "reason").select(
        *excluded.columns, "reason_total"
    )


def build_selection_funnel(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Count the entries, filers and filings of each named stage, numbered in the given order."""
    stage_dfs = []
    for stage_no, (name, entries) in enumerate(stages.items(), start=1):
        stage_cols = [F.lit(stage_no).alias("stage_no"), F.lit(name).alias("stage")]
        stage_dfs.append(
            entries.select(*stage_cols, F.lit(1).alias("entry"), "cik", "accession")
        )
        # A null placeholder row keeps an empty stage in the result without affecting the counts.
        stage_dfs.append(
            entries.sparkSession.range(1, numPartitions=1).select(*stage_cols)
        )
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), stage_dfs
    )
    return combined.groupBy("stage_no", "stage").agg(
        F.count("entry").alias("entries"),
        F.count_distinct("cik").alias("filers"),
        F.count_distinct("accession").alias("filings"),
    )


def summarize_dataset(filings: DataFrame) -> DataFrame:
    """Return one row with the final dataset's filing count, trust count and filing date range."""
    return filings.agg(
        F.count("*").alias("filings"),
        F.count_distinct("cik").alias("trusts"),
        F.min("date_filed").alias("first_filed"),
        F.max("date_filed").alias("last_filed"),
    )

"""Distinguish commercial mortgage (CMBS) deals from other asset-backed deals.

Filers are screened by name first, because that is cheap. Each remaining filer is classified from
the text of its latest filing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantape import rules
from loantape.functions.filings import (
    accession_of,
    has_vehicle_keyword,
    index_sort_key,
    vehicle_keyword,
)
from loantape.operators.skew import join_hot_keys
from loantape.sources.archive import Archive
from loantape.sources.scratch import materialize

_DEAL_FIELDS = ("form_type", "company_name", "date_filed", "file_name")


def drop_vehicle_entries(
    entries: DataFrame, keywords: Sequence[str] = rules.VEHICLE_KEYWORDS
) -> DataFrame:
    """Drop entries whose company name contains a vehicle keyword. Null names are kept."""
    return entries.filter(~has_vehicle_keyword("company_name", keywords))


def name_screen(
    entries: DataFrame, keywords: Sequence[str] = rules.VEHICLE_KEYWORDS
) -> DataFrame:
    """Return each filer's names, any matching vehicle keyword, and whether the filer is dropped."""
    names = (
        entries.groupBy("cik", "company_name")
        .agg(F.count("*").alias("entries"))
        .withColumn("keyword", vehicle_keyword("company_name", keywords))
        .withColumn("is_auto", F.isnotnull("keyword"))
    )
    retained_count = F.sum(F.when(~F.col("is_auto"), F.col("entries")))
    filers = names.groupBy("cik").agg(retained_count.isNull().alias("filer_dropped"))
    return join_hot_keys(names, filers, "cik")


def newest_filings(entries: DataFrame) -> DataFrame:
    """Return the last non-null value of each field per filer, in index order."""
    sort_key = index_sort_key()
    return entries.groupBy("cik").agg(
        *(
            F.max_by(name, F.when(F.isnotnull(name), sort_key)).alias(name)
            for name in _DEAL_FIELDS
        )
    )


def classify_deals(
    entries: DataFrame, archive: Archive, markers: Sequence[str] = rules.CMBS_MARKERS
) -> DataFrame:
    """Classify each filer. `is_cmbs` is null if the archive cannot serve its latest filing."""
    return _select_classifications(
        _check_cmbs_markers(newest_filings(entries), archive, markers)
    )


def reclassify_deals(
    entries: DataFrame,
    previous_deals: DataFrame,
    archive: Archive,
    markers: Sequence[str] = rules.CMBS_MARKERS,
) -> DataFrame:
    """Like `classify_deals`, but fetch only filings not already classified in `previous_deals`.

    Deals that are new, have a newer filing or were previously unavailable are flagged `retested`.
    """
    previous_results = previous_deals.select("cik", "file_name", "is_cmbs")
    latest = newest_filings(entries).join(
        previous_results, ["cik", "file_name"], "left"
    )
    flagged = materialize(
        latest.withColumn("retested", F.isnull("is_cmbs")), "newest-filings"
    )
    unchanged = flagged.filter(~F.col("retested"))
    retested = _check_cmbs_markers(
        flagged.filter("retested").drop("is_cmbs"), archive, markers
    )
    return _select_classifications(unchanged, "retested").union(
        _select_classifications(retested, "retested")
    )


def _check_cmbs_markers(
    deals: DataFrame, archive: Archive, markers: Sequence[str]
) -> DataFrame:
    requests = deals.withColumn("accession", accession_of("file_name"))
    return archive.inspect(requests, markers).withColumnRenamed("has_marker", "is_cmbs")


def _select_classifications(deals: DataFrame, *extra_columns: str) -> DataFrame:
    available = F.isnotnull("is_cmbs").alias("available")
    return deals.select("cik", *_DEAL_FIELDS, available, "is_cmbs", *extra_columns)


def outcome() -> Column:
    """Return the classification: `cmbs`, `not_cmbs`, or `unavailable` if the request failed."""
    label = F.when(F.col("is_cmbs"), "cmbs").otherwise("not_cmbs")
    return F.when(F.col("available"), label).otherwise("unavailable")


def is_excluded_deal() -> Column:
    """Return true unless the deal is confirmed to be CMBS."""
    return ~F.col("is_cmbs").eqNullSafe(True)


def cmbs_entries(entries: DataFrame, deals: DataFrame) -> DataFrame:
    """Return the entries of filers classified as CMBS."""
    return join_hot_keys(entries, deals.filter("is_cmbs"), "cik", "left_semi")


def summarize_classification(deals: DataFrame) -> DataFrame:
    """Return one row with the total, available, CMBS and excluded deal counts."""
    return deals.agg(
        F.count("*").alias("deals"),
        F.count_if("available").alias("available_deals"),
        F.count_if("is_cmbs").alias("cmbs_deals"),
        F.count_if(is_excluded_deal()).alias("excluded_deals"),
    )

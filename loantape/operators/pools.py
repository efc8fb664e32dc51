"""Detect changes in a trust's loan pool between its preliminary and final offerings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantape.functions.filings import index_sort_key
from loantape.operators.assets import extract_submissions
from loantape.operators.changes import row_changes
from loantape.operators.skew import first_per_key, join_hot_keys, last_per_key
from loantape.sources.dictionary import DataDictionary
from loantape.sources.scratch import materialize, materialize_and_aggregate
from loantape.sources.texts import TextSource
from loantape.sources.waves import process_waves

_POOL_KEY = ["cik", "is_final"]
_CHANGE_LABELS = {"insert": "added", "delete": "removed", "update": "resized"}


def find_pool_changes(
    entries: DataFrame, trusts: DataFrame, texts: TextSource, dictionary: DataDictionary
) -> DataFrame:
    """Compare each trust's last valid filing up to its prospectus with the first one after it.

    Returns one row per single-property loan that was removed, added or resized.
    """
    pools = _get_nearest_valid_filings(
        _get_candidate_filings(entries, trusts), texts, dictionary
    )
    comparable_trusts = pools.groupBy("cik").count().filter(F.col("count") == 2)
    loans = pools.join(comparable_trusts, "cik", "left_semi").select(
        *_POOL_KEY, F.inline("loan")
    )
    amounts = last_per_key(loans, [*_POOL_KEY, "assetNumber"], ["asset_pos"]).select(
        *_POOL_KEY,
        F.col("assetNumber").alias("asset_number"),
        F.col("originalLoanAmount").alias("amount"),
    )
    preliminary, final = (
        amounts.filter(F.col("is_final") == is_final).drop("is_final")
        for is_final in (False, True)
    )
    return (
        row_changes(preliminary, final, ["cik", "asset_number"])
        .replace(_CHANGE_LABELS, subset="change_type")
        .withColumn("preliminary_amount", F.col("old.amount"))
        .withColumn("final_amount", F.col("new.amount"))
        .drop("old", "new")
    )


def _get_candidate_filings(entries: DataFrame, trusts: DataFrame) -> DataFrame:
    """Return the trusts' dated filings, flagged `is_final` if filed after the prospectus."""
    is_final = F.col("date_filed") > F.col("prospectus_date")
    dated_filings = join_hot_keys(
        entries.filter(F.isnotnull("date_filed")), trusts, "cik"
    )
    candidates = dated_filings.withColumns(
        {"is_final": is_final, "order": index_sort_key()}
    )
    return materialize(
        candidates.select(*_POOL_KEY, "order", "accession"), "pool-candidates"
    )


def _get_nearest_filings(filings: DataFrame) -> DataFrame:
    """Return each trust's last preliminary filing and first final filing."""
    sort_cols = F.when(F.col("is_final"), F.col("order")).asc(), F.desc("order")
    return first_per_key(filings, _POOL_KEY, sort_cols)


def _get_nearest_valid_filings(
    candidates: DataFrame, texts: TextSource, dictionary: DataDictionary
) -> DataFrame:
    """Return the loans of each trust's nearest valid filings before and after its prospectus.

    The nearest filing is almost always valid, so it is parsed first. The other candidates for the
    same trust and pool are parsed only if it fails.
    """

    def with_loans(filings: DataFrame) -> DataFrame:
        filings = materialize(filings, "pool-filings")
        batches = texts.waves(filings.select("accession").distinct())
        extracts = process_waves(
            batches, lambda batch: extract_submissions(batch, dictionary, ["loan"])
        )
        return filings.join(extracts, "accession", "left")

    is_failed = F.isnull("loan")
    nearest = with_loans(_get_nearest_filings(candidates))
    nearest, failure_count = materialize_and_aggregate(
        nearest, "nearest-filings", F.count_if(is_failed)
    )
    if not failure_count:
        return nearest
    fallbacks = with_loans(
        join_hot_keys(candidates, nearest.filter(is_failed), _POOL_KEY, "left_semi")
    )
    valid_filings = nearest.unionByName(fallbacks).filter(~is_failed)
    return materialize(_get_nearest_filings(valid_filings), "nearest-sound-filings")

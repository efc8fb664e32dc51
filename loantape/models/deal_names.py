"""Classify filers as CMBS or non-CMBS by name alone, to catch what the keyword filter misses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantape import rules
from loantape.functions.filings import index_sort_key
from loantape.functions.numbers import logistic
from loantape.functions.text import words
from loantape.models.folds import assign_fold
from loantape.sources.archive import Archive
from loantape.sources.scratch import materialize

# Sentinel term added to every name, so its counts equal the two class sizes.
_PRIOR_TERM = ""
# Pseudo-count that smooths each term's odds toward the base rate.
_SMOOTHING = 2.0


def labeled_names(entries: DataFrame, archive: Archive) -> DataFrame:
    """Return each filer's latest name, labeled `is_cmbs` from the text of its latest filing."""
    sort_key = index_sort_key()
    filers = entries.groupBy("cik").agg(
        F.max_by("company_name", F.when(F.isnotnull("company_name"), sort_key)).alias(
            "company_name"
        ),
        *(F.max_by(name, sort_key).alias(name) for name in ("file_name", "accession")),
    )
    labeled = archive.inspect(
        filers.filter(F.isnotnull("company_name")), rules.CMBS_MARKERS
    )
    return labeled.select(
        "cik", "company_name", F.col("has_marker").alias("is_cmbs")
    ).dropna()


def _extract_terms(name_col: str) -> Column:
    """Tokenize a name into its words and its series pattern, such as `9-a9` for `2021-C14`."""
    pattern = F.regexp_replace(F.regexp_replace(name_col, r"\p{L}+", "a"), r"\d+", "9")
    series_term = F.concat(F.lit("#"), F.regexp_extract(pattern, r"9\S*", 0))
    return F.array_union(words(name_col), F.array(series_term, F.lit(_PRIOR_TERM)))


def classify_names(names: DataFrame, num_folds: int = 10) -> DataFrame:
    """Add `cmbs_probability`, the out-of-fold prediction of a naive Bayes model.

    The model consists only of counts, so all folds are trained in one aggregation. Each term stores
    an array of out-of-fold counts, and each name looks up the entry that excludes its own fold.
    """
    names = materialize(
        names.withColumn("fold", assign_fold("cik", num_folds)), "labeled-names"
    )
    name_terms = names.withColumn("term", F.explode(_extract_terms("company_name")))

    def count_out_of_fold(condition: Column) -> Column:
        return F.array(
            *(
                F.count_if(condition & (F.col("fold") != fold))
                for fold in range(num_folds)
            )
        )

    term_counts = name_terms.groupBy("term").agg(
        count_out_of_fold(F.col("is_cmbs")).alias("cmbs"),
        count_out_of_fold(~F.col("is_cmbs")).alias("other"),
    )
    term_counts = materialize(term_counts, "name-terms")
    class_counts = (
        term_counts.filter(F.col("term") == _PRIOR_TERM)
        .select(F.struct("cmbs", "other"))
        .scalar()
    )
    cmbs_total, other_total = (
        F.get(class_counts[label], "fold") + 1 for label in ("cmbs", "other")
    )
    base_rate = cmbs_total / (cmbs_total + other_total)
    smoothed_cmbs = F.get("cmbs", "fold") + _SMOOTHING * base_rate
    smoothed_other = F.get("other", "fold") + _SMOOTHING * (1 - base_rate)
    odds = smoothed_cmbs / smoothed_other
    prior = F.log(cmbs_total / other_total)
    filer_columns = names.drop("fold").columns
    # The words in a name are correlated, so dampen their summed evidence.
    log_odds = F.first("prior") + F.sum("evidence") / F.sqrt(F.count("*"))
    return (
        name_terms.join(term_counts, "term")
        .select(
            *filer_columns,
            prior.alias("prior"),
            (F.log(odds) - prior).alias("evidence"),
        )
        .groupBy(*filer_columns)
        .agg(logistic(log_odds).alias("cmbs_probability"))
    )

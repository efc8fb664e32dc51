"""Amendment history of loan reports: change tracking, versioning and point-in-time queries."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loantape import rules
from loantape.operators.cleaning import DEFAULT_REPORT_COLUMNS, clean_loans
from loantape.operators.skew import last_per_key, add_previous_value
from loantape.sources.scratch import materialize

COMPARED_FIELDS = (
    "ending_balance",
    "interest_rate",
    "maturity_date",
    "original_amount",
    "payment_status",
)


def _filter_refiled_periods(reports: DataFrame) -> DataFrame:
    """Drop the periods reported only once (nearly all of them) with a semi join on the key hash."""
    key_hash = F.xxhash64(*DEFAULT_REPORT_COLUMNS.key)
    periods = reports.groupBy(key_hash.alias("period")).agg(
        (F.min("report_id") != F.max("report_id")).alias("is_refiled")
    )
    refiled = materialize(periods.filter("is_refiled"), "refiled-periods")
    return reports.join(refiled, key_hash == F.col("period"), "left_semi")


def find_amendment_changes(reports: DataFrame) -> DataFrame:
    """Return one row per filing of a loan period that differs from the previous filing."""
    versions = last_per_key(
        _filter_refiled_periods(reports),
        [*DEFAULT_REPORT_COLUMNS.key, "accession"],
        DEFAULT_REPORT_COLUMNS.order,
    )
    # Bucket each day's reports into ranges of 65,536 ids to limit skew from a heavily refiled period.
    bucket = F.struct("date_filed", F.shiftright("report_id", 16))
    tracked_values = F.struct("accession", "date_filed", *COMPARED_FIELDS)
    changed_fields = [
        F.when(~F.equal_null(name, f"previous.{name}"), name)
        for name in COMPARED_FIELDS
    ]
    return (
        add_previous_value(
            versions,
            DEFAULT_REPORT_COLUMNS.key,
            bucket,
            DEFAULT_REPORT_COLUMNS.order,
            tracked_values,
        )
        .filter(F.isnotnull("previous"))
        .select(
            "report_id",
            *DEFAULT_REPORT_COLUMNS.key,
            "form_type",
            "accession",
            F.col("previous.accession").alias("previous_accession"),
            F.datediff("date_filed", "previous.date_filed").alias("days_later"),
            F.concat_ws(",", *changed_fields).alias("changed_fields"),
            (F.col("ending_balance") - F.col("previous.ending_balance")).alias(
                "balance_change"
            ),
        )
        .filter(F.col("changed_fields") != "")
    )


def build_version_history(reports: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from each day's latest report of a loan period.

    Each version is valid from `known_from` up to `known_until`.
    """
    daily_latest = last_per_key(
        reports, [*DEFAULT_REPORT_COLUMNS.key, "date_filed"], ["report_id"]
    )
    version_window = Window.partitionBy(*DEFAULT_REPORT_COLUMNS.key).orderBy(
        "date_filed"
    )
    return daily_latest.withColumns(
        {
            "version_no": F.row_number().over(version_window),
            "known_from": F.col("date_filed"),
            "known_until": F.lead("date_filed").over(version_window),
        }
    )


def get_panel_as_of(reports: DataFrame, day: date | Column) -> DataFrame:
    """Return the cleaned loans as of the end of `day`, ignoring later filings."""
    return clean_loans(reports.filter(F.col("date_filed") <= day))


def match_failures_to_amendments(failures: DataFrame, reports: DataFrame) -> DataFrame:
    """Match each failed filing to its trust's next successfully parsed amendment, if any.

    This is an as-of join. Failures and amendments are unioned into one timeline per trust with at
    most three rows per day, which avoids a row explosion for a trust with many of both.
    """
    failed_filings = failures.groupBy("cik", "accession").agg(
        F.min("date_filed").alias("failed_on")
    )
    # Keep two amendments per day, in case the first is the failed filing itself.
    day_window = Window.partitionBy("cik", "day").orderBy("amendment")
    amendments = (
        reports.filter(F.col("form_type") == rules.AMENDMENT_FORM)
        .select(
            "cik",
            F.col("date_filed").alias("day"),
            F.col("accession").alias("amendment"),
        )
        .distinct()
        .withColumn("place", F.row_number().over(day_window))
        .filter(F.col("place") <= 2)
    )
    failure_days = failed_filings.select(
        "cik", F.col("failed_on").alias("day"), F.lit(0).alias("place")
    )
    timeline = amendments.unionByName(failure_days.distinct(), allowMissingColumns=True)

    reverse_window = Window.partitionBy("cik").orderBy(F.desc("day"), F.desc("place"))
    current_amendment = F.when(F.col("place") > 0, F.struct("day", "amendment"))
    next_amendment = F.lag("next").over(reverse_window)
    next_if_different = F.when(
        next_amendment["amendment"] != F.col("amendment"), next_amendment
    )
    candidates = (
        timeline.withColumn(
            "next", F.last(current_amendment, ignorenulls=True).over(reverse_window)
        )
        .withColumn("at_change", next_if_different)
        .withColumn(
            "next_other", F.last("at_change", ignorenulls=True).over(reverse_window)
        )
        .filter(F.col("place") == 0)
        .select("cik", F.col("day").alias("failed_on"), "next", "next_other")
    )
    is_self_match = F.col("next.amendment") == F.col("accession")
    matched_amendment = F.when(is_self_match, F.col("next_other")).otherwise(
        F.col("next")
    )
    return failed_filings.join(candidates, ["cik", "failed_on"]).select(
        "cik",
        "accession",
        "failed_on",
        matched_amendment["amendment"].alias("amendment_accession"),
        matched_amendment["day"].alias("amended_on"),
        F.datediff(matched_amendment["day"], "failed_on").alias("days_to_amendment"),
    )

"""Data quality checks that turn raw loan reports into a time series.

First, reports are deduplicated to the latest one per loan and period. Then each loan keeps only the
rows that match its modal original amount. The order matters: a superseded row does not count toward
the mode, and is not restored when its amendment is rejected.

Deduplication shuffles by loan and period, and reduces duplicates before the shuffle. It leaves one
row per loan and reporting period, so the per-loan window partitions that follow stay small
regardless of the number of filings.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loantape import rules
from loantape.functions.numbers import amount_bucket, finite_or_null
from loantape.operators.skew import join_hot_keys, last_per_key
from loantape.sources.waves import semi_join_by_position


@dataclass(frozen=True)
class ReportColumns:
    """The column names used to clean a table of loan reports."""

    loan: str = "loan_id"
    period: tuple[str, str] = ("period_begin", "period_end")
    filing: str = "accession"
    order: tuple[str, ...] = ("date_filed", "report_id")
    amount: str = "original_amount"

    @property
    def key(self) -> list[str]:
        """The deduplication key shared by a report and its amendments."""
        return [self.loan, *self.period]


DEFAULT_REPORT_COLUMNS = ReportColumns()


def get_latest_reports(
    reports: DataFrame, columns: ReportColumns = DEFAULT_REPORT_COLUMNS
) -> DataFrame:
    """Return the latest report per loan and period, of any form type. Null dates compare equal."""
    return last_per_key(reports, columns.key, columns.order)


def has_modal_amount(
    columns: ReportColumns = DEFAULT_REPORT_COLUMNS, step: int = rules.AMOUNT_STEP
) -> Column:
    """Check whether a deduplicated report has its loan's modal amount (the smallest on ties)."""
    bucket = amount_bucket(columns.amount, step)
    modal_bucket = F.mode(bucket, deterministic=True).over(
        Window.partitionBy(columns.loan)
    )
    return F.coalesce(bucket == modal_bucket, F.lit(False))


def clean_loans(
    reports: DataFrame,
    columns: ReportColumns = DEFAULT_REPORT_COLUMNS,
    step: int = rules.AMOUNT_STEP,
) -> DataFrame:
    """Return the latest reports that have a consistent original amount, with values unchanged."""
    latest = get_latest_reports(reports, columns)
    flagged = latest.withColumn("_usual", has_modal_amount(columns, step))
    return flagged.filter("_usual").drop("_usual")


def aligned_properties(
    properties: DataFrame,
    loans: DataFrame,
    columns: ReportColumns = DEFAULT_REPORT_COLUMNS,
) -> DataFrame:
    """Return the property rows that match a row in `loans` on loan and filing."""
    return semi_join_by_position(properties, loans, [columns.loan, columns.filing])


def get_latest_reports_with_order(
    reports: DataFrame, columns: ReportColumns = DEFAULT_REPORT_COLUMNS
) -> DataFrame:
    """Return the latest reports with `is_usual` (has the modal amount) and `first_seen`.

    `first_seen` is the sort key of the loan's first report, even if that report was superseded.
    """
    sort_key = F.struct(*columns.order)
    periods = reports.groupBy(*columns.key).agg(
        F.max_by(F.struct("*"), sort_key).alias("standing"),
        F.min(sort_key).alias("first_seen"),
    )
    loan_first_seen = F.min("first_seen").over(Window.partitionBy(columns.loan))
    return periods.select("standing.*", "first_seen").withColumns(
        {"first_seen": loan_first_seen, "is_usual": has_modal_amount(columns)}
    )


def with_loan_order(
    properties: DataFrame,
    loans: DataFrame,
    columns: ReportColumns = DEFAULT_REPORT_COLUMNS,
) -> DataFrame:
    """Return the same rows as `aligned_properties`, with each loan's `first_seen` added."""
    join_key = [columns.loan, columns.filing]
    return join_hot_keys(
        properties, loans.select(*join_key, "first_seen").distinct(), join_key
    )


def summarize_supersession(reports: DataFrame) -> DataFrame:
    """Return the latest reports with each period's number of `versions` and `first_filed` date."""
    report = F.struct(
        *(name for name in reports.columns if name not in DEFAULT_REPORT_COLUMNS.key)
    )
    return (
        reports.groupBy(*DEFAULT_REPORT_COLUMNS.key)
        .agg(
            F.max_by(report, F.struct(*DEFAULT_REPORT_COLUMNS.order)).alias("standing"),
            F.count_distinct("report_id").alias("versions"),
            F.min("date_filed").alias("first_filed"),
        )
        .select(*DEFAULT_REPORT_COLUMNS.key, "standing.*", "versions", "first_filed")
    )


def audit_cleaning(reports: DataFrame) -> DataFrame:
    """Count, per trust, the rows each check removes and the loans that lose all their rows."""
    # Attribute each row to its own trust, even if another trust reports the same loan.
    periods = reports.groupBy(*DEFAULT_REPORT_COLUMNS.key, "cik").agg(
        F.count("*").alias("rows"),
        F.count_distinct("report_id").alias("reports"),
        F.max(
            F.struct(
                *DEFAULT_REPORT_COLUMNS.order,
                finite_or_null(DEFAULT_REPORT_COLUMNS.amount).alias("amount")
            )
        ).alias("last"),
    )
    is_latest = F.col("last") == F.max("last").over(
        Window.partitionBy(*DEFAULT_REPORT_COLUMNS.key)
    )
    loan_stats = (
        periods.repartition("loan_id")
        .withColumn("stands", is_latest)
        .withColumn(
            DEFAULT_REPORT_COLUMNS.amount, F.when(F.col("stands"), F.col("last.amount"))
        )
        .withColumn("is_kept", has_modal_amount())
        .withColumn(
            "is_lost", ~F.bool_or("is_kept").over(Window.partitionBy("loan_id"))
        )
        .groupBy("loan_id", "cik", "is_lost")
        .agg(
            F.sum("rows").alias("input_rows"),
            (F.sum("rows") - F.sum("reports")).alias("exact_repeats"),
            (F.sum("reports") - F.count_if("stands")).alias("superseded"),
            (F.count_if("stands") - F.count(DEFAULT_REPORT_COLUMNS.amount)).alias(
                "no_amount"
            ),
            (F.count(DEFAULT_REPORT_COLUMNS.amount) - F.count_if("is_kept")).alias(
                "inconsistent_amount"
            ),
            F.count_if("is_kept").alias("kept"),
        )
    )
    count_columns = loan_stats.drop("loan_id", "cik", "is_lost").columns
    return loan_stats.groupBy("cik").agg(
        *(F.sum(name).alias(name) for name in count_columns),
        F.count_if("is_lost").alias("loans_lost")
    )

"""Build the monthly loan panel used by the analytics, and check its completeness.

The panel has at most one row per loan and calendar month, so per-loan windows are always small.
The cleaning step leaves rows partitioned by loan, so these windows need no additional shuffle.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loantape import rules
from loantape.functions.dates import month_number
from loantape.functions.numbers import finite_or_null, positive, weighted_mean
from loantape.operators.skew import join_hot_keys, last_per_key

_AMOUNT_COLUMNS = (
    "original_amount",
    "interest_rate",
    "scheduled_payment",
    "prepaid_principal",
    "ending_balance",
    "realized_loss",
)


def loan_history_window() -> WindowSpec:
    """Return a window partitioned by loan and ordered by report month."""
    return Window.partitionBy("loan_id").orderBy("report_month")


def adjacent_month_value(column: Column | str, months: int) -> Column:
    """Return the loan's value in the previous (-1) or next (1) calendar month, or null if absent."""
    month, value = (
        F.lead(c, months).over(loan_history_window()) for c in ("report_month", column)
    )
    return F.when(month == F.add_months("report_month", months), value)


def is_in_default() -> Column:
    """Return whether a row is reported as 90 or more days delinquent. Never null."""
    return F.col("payment_status").eqNullSafe(rules.DEFAULT_STATUS)


def filter_outstanding_loans(months: DataFrame) -> DataFrame:
    """Keep rows with a positive ending balance."""
    return months.filter(F.col("ending_balance") > 0)


def loan_months(loans: DataFrame) -> DataFrame:
    """Return the last filed row per cleaned loan and period-end month, without filling gaps."""
    dated_loans = loans.filter(F.isnotnull("period_end")).withColumn(
        "report_month", F.trunc("period_end", "month")
    )
    is_delinquent = (
        F.col("payment_status").isin(*rules.DELINQUENT_STATUSES).eqNullSafe(True)
    )
    return last_per_key(
        dated_loans, ["loan_id", "report_month"], ["date_filed", "report_id"]
    ).select(
        *(
            "loan_id",
            "report_month",
            "cik",
            "report_id",
            "origination_date",
            "maturity_date",
        ),
        *(finite_or_null(name).alias(name) for name in _AMOUNT_COLUMNS),
        "payment_status",
        is_delinquent.alias("is_delinquent"),
        *("servicer_name", "modification_codes"),
    )


def with_properties(months: DataFrame, properties: DataFrame) -> DataFrame:
    """Left join the property type, state, valuation, occupancy and NOI on `report_id`."""
    attributes = properties.select(
        "report_id",
        "property_type",
        F.upper("state_code").alias("state_code"),
        *(
            finite_or_null(name).alias(name)
            for name in ("valuation", "occupancy", "noi")
        ),
    )
    return months.join(
        attributes.dropDuplicates(["report_id"]), "report_id", "left"
    ).select(*months.columns, *attributes.columns[1:])


def find_reporting_gaps(months: DataFrame) -> DataFrame:
    """Return each run of missing months per loan, flagging gaps with no reports from its trust."""
    next_loan_month = F.lead("report_month").over(loan_history_window())
    gaps = (
        months.select(
            "loan_id", "cik", "report_month", next_loan_month.alias("resumed")
        )
        .withColumn(
            "months_missing", month_number("resumed") - month_number("report_month") - 1
        )
        .filter(F.col("months_missing") > 0)
    )
    next_trust_month = F.lead("report_month").over(
        Window.partitionBy("cik").orderBy("report_month")
    )
    trust_months = (
        months.select("cik", "report_month")
        .distinct()
        .withColumn("heard", next_trust_month)
    )
    return join_hot_keys(gaps, trust_months, ["cik", "report_month"]).select(
        "loan_id",
        F.add_months("report_month", 1).alias("gap_start"),
        F.add_months("resumed", -1).alias("gap_end"),
        "months_missing",
        "cik",
        (F.isnull("heard") | (F.col("heard") >= F.col("resumed"))).alias(
            "trust_silent"
        ),
    )


def compute_trust_period_totals(loans: DataFrame) -> DataFrame:
    """Compute cleaned loan counts, amounts and balance-weighted rate per trust and period end."""
    return loans.groupBy("cik", "period_end").agg(
        F.count("*").alias("loan_rows"),
        F.count_distinct("loan_id").alias("loans"),
        F.sum(finite_or_null("original_amount")).alias("original_amount"),
        F.sum(finite_or_null("ending_balance")).alias("ending_balance"),
        weighted_mean(
            finite_or_null("interest_rate"), positive("ending_balance")
        ).alias("weighted_rate"),
    )

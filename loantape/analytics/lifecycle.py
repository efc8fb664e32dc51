"""Loan lifecycle analytics: default, prepayment, modification and loss."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loantape.analytics.monthly import (
    is_in_default,
    loan_history_window,
    adjacent_month_value,
    with_properties,
)
from loantape.functions.dates import month_number
from loantape.functions.numbers import positive, sum_where
from loantape.operators.medians import exact_median
from loantape.operators.skew import join_hot_keys
from loantape.sources.scratch import materialize


def loan_histories(months: DataFrame) -> DataFrame:
    """Return one row per loan with its observation period, first default and outcome."""
    month = F.col("report_month")
    month_with_balance = F.when(F.isnotnull("ending_balance"), month)
    last_balance = F.max_by("ending_balance", month_with_balance)
    outcome = (
        F.when(~last_balance.eqNullSafe(0), "open")
        .when(F.max("realized_loss") > 0, "loss")
        .when(F.max_by("prepaid_principal", month_with_balance) > 0, "prepaid")
        .otherwise("repaid")
    )
    return months.groupBy("loan_id").agg(
        F.max_by("cik", month).alias("cik"),
        F.min(month).alias("first_month"),
        F.max(month).alias("last_month"),
        F.count("*").alias("months_seen"),
        F.count_if("is_delinquent").alias("delinquent_months"),
        F.min(F.when(is_in_default(), month)).alias("first_default"),
        last_balance.alias("last_balance"),
        F.coalesce(F.sum("realized_loss"), F.lit(0.0)).alias("total_loss"),
        outcome.alias("outcome"),
    )


def compute_vintage_default_curves(months: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier survival curves by origination year and loan age in months.

    A loan is at risk only at the ages at which it is reported, up to its first default. This
    accounts for left truncation (late entry) and right censoring (early exit).
    """
    prior_window = loan_history_window().rowsBetween(Window.unboundedPreceding, -1)
    age = month_number("report_month") - month_number("origination_date")
    life_table = (
        months.withColumn(
            "earlier_defaults", F.count_if(is_in_default()).over(prior_window)
        )
        .filter((F.col("earlier_defaults") == 0) & (age >= 0))
        .groupBy(F.year("origination_date").alias("vintage"), age.alias("age_months"))
        .agg(
            F.count("*").alias("at_risk"),
            F.count_if(is_in_default()).alias("new_defaults"),
        )
    )
    monthly_survival = 1 - F.col("new_defaults") / F.col("at_risk")
    survival = F.product(monthly_survival).over(
        Window.partitionBy("vintage").orderBy("age_months")
    )
    return life_table.withColumns(
        {"survival": survival, "cumulative_default": 1 - survival}
    )


def compute_prepayment_speeds(months: DataFrame) -> DataFrame:
    """Compute monthly and annualized prepayment rates on opening balance, by origination year."""
    return (
        months.withColumn("opening", adjacent_month_value("ending_balance", -1))
        .filter(F.col("opening") > 0)
        .groupBy(F.year("origination_date").alias("vintage"), "report_month")
        .agg(
            F.count("*").alias("loans"),
            F.sum("opening").alias("opening_balance"),
            sum_where(F.col("prepaid_principal") > 0, "prepaid_principal").alias(
                "prepaid"
            ),
        )
        .withColumn(
            "monthly_rate",
            F.least(F.col("prepaid") / F.col("opening_balance"), F.lit(1.0)),
        )
        .withColumn("annual_rate", 1 - F.pow(1 - F.col("monthly_rate"), 12))
    )


def compute_modification_outcomes(
    months: DataFrame, follow_up_months: int = 12
) -> DataFrame:
    """Summarize each loan's performance in the calendar months after its first modification."""
    month = F.col("report_month")
    first_modified_month = F.min(F.when(F.col("modification_codes") != "", month))
    follow_up_rows = months.withColumns(
        {
            "modified_month": first_modified_month.over(loan_history_window()),
            "status_before": F.lag("payment_status").over(loan_history_window()),
        }
    ).filter(month <= F.add_months("modified_month", follow_up_months))
    is_post_mod = month > F.col("modified_month")
    return follow_up_rows.groupBy("loan_id", "modified_month").agg(
        F.min_by("modification_codes", month).alias("modification_codes"),
        F.min_by("ending_balance", month).alias("balance"),
        F.min_by("status_before", month).alias("status_before"),
        F.count_if(is_post_mod).alias("months_followed"),
        F.count_if(is_post_mod & F.col("is_delinquent")).alias("delinquent_months"),
        F.min(F.when(is_post_mod & is_in_default(), month)).alias("default_month"),
    )


def compute_loss_severity(months: DataFrame, properties: DataFrame) -> DataFrame:
    """Compute liquidation losses as a share of the last known balance, by property type and year."""
    prior_window = loan_history_window().rowsBetween(Window.unboundedPreceding, -1)
    exposure = F.last(positive("ending_balance"), ignorenulls=True).over(prior_window)
    group_cols = ["property_type", "loss_year"]
    liquidations = (
        months.withColumns({"exposure": exposure, "loss_year": F.year("report_month")})
        .filter((F.col("realized_loss") > 0) & F.isnotnull("exposure"))
        .select("report_id", "loss_year", "realized_loss", "exposure")
        .withColumn("ratio", F.col("realized_loss") / F.col("exposure"))
    )
    liquidations = materialize(
        with_properties(liquidations, properties), "liquidations"
    )
    totals = liquidations.groupBy(*group_cols).agg(
        F.count("*").alias("liquidations"),
        F.sum("realized_loss").alias("loss"),
        F.sum("exposure").alias("exposure"),
        (F.sum("realized_loss") / F.sum("exposure")).alias("severity"),
    )
    medians = exact_median(liquidations, group_cols, "ratio", "median_severity")
    return join_hot_keys(totals, medians, group_cols)

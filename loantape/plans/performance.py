"""Loan performance queries on the cleaned panel."""

from pyspark.sql import DataFrame, SparkSession

from loantape.analytics import (
    delinquency,
    exposure,
    lifecycle,
    monthly,
    servicing,
    yields,
)
from loantape.plans.inputs import Inputs


def loan_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned loans joined to their properties, one row per loan and month."""
    return Inputs(spark, data_dir).property_months


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each loan's history caused by failed, missing or removed reports."""
    return monthly.find_reporting_gaps(Inputs(spark, data_dir).loan_months)


def trust_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned single-property loans and their amounts by trust and period."""
    return monthly.compute_trust_period_totals(Inputs(spark, data_dir).clean_loans)


def loan_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each loan in one row: observation period, default date and final outcome."""
    return lifecycle.loan_histories(Inputs(spark, data_dir).loan_months)


def delinquency_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balance-weighted monthly and trailing 12-month delinquency rates by property type."""
    return delinquency.compute_delinquency_rates(
        Inputs(spark, data_dir).property_months
    )


def delinquency_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-to-month roll rates between payment states, by property type."""
    inputs = Inputs(spark, data_dir)
    return delinquency.compute_roll_rates(
        inputs.loan_months, inputs.table("property_reports")
    )


def delinquency_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each loan's periods of continuous delinquency and their outcomes."""
    return delinquency.find_delinquency_spells(Inputs(spark, data_dir).loan_months)


def lifetime_loss_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-year and lifetime loss probabilities for each payment state."""
    return delinquency.compute_lifetime_loss_probabilities(
        delinquency_transitions(spark, data_dir)
    )


def vintage_default_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative default rates by loan age for each origination year."""
    return lifecycle.compute_vintage_default_curves(Inputs(spark, data_dir).loan_months)


def prepayment_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly principal prepayment speeds by origination year."""
    return lifecycle.compute_prepayment_speeds(Inputs(spark, data_dir).loan_months)


def modification_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each modified loan defaults within a year of its first modification."""
    return lifecycle.compute_modification_outcomes(Inputs(spark, data_dir).loan_months)


def loss_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute liquidation losses as a share of balance, by property type and year."""
    inputs = Inputs(spark, data_dir)
    return lifecycle.compute_loss_severity(
        inputs.loan_months, inputs.table("property_reports")
    )


def realized_loan_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly return that each loan earned, after missed payments and losses."""
    return yields.compute_realized_yields(Inputs(spark, data_dir).loan_months)


def workout_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the usage of each repurchase, liquidation, workout and modification code by year."""
    return servicing.count_workout_code_usage(Inputs(spark, data_dir).clean_loans)


def servicer_tenures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's servicers with the start and end of their tenures."""
    return servicing.compute_servicer_tenures(Inputs(spark, data_dir).loan_months)


def maturity_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the outstanding balance by maturity year and property type."""
    inputs = Inputs(spark, data_dir)
    return exposure.build_maturity_schedule(
        inputs.loan_months, inputs.table("property_reports")
    )


def exposure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly exposure by state and property type, with all subtotals."""
    return exposure.build_exposure_cube(Inputs(spark, data_dir).property_months)


def trust_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trust's monthly concentration in its largest loans."""
    return exposure.compute_trust_concentration(Inputs(spark, data_dir).loan_months)


def balance_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each trust's monthly opening and closing balances, with the unexplained residual."""
    return exposure.compute_balance_rollforward(Inputs(spark, data_dir).loan_months)


def loan_credit_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly debt service coverage, loan-to-value and debt yield per outstanding loan."""
    months_with_ratios = exposure.with_credit_ratios(
        Inputs(spark, data_dir).property_months
    )
    return monthly.filter_outstanding_loans(months_with_ratios).select(
        *("loan_id", "report_month", "known_noi", "known_valuation"),
        *("debt_coverage", "loan_to_value", "debt_yield"),
    )


def approx_leverage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate loan-to-value quantiles by property type and year."""
    return exposure.compute_leverage_quantiles(Inputs(spark, data_dir).property_months)

"""Predict the probability that a performing loan becomes 90 days delinquent within a year."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantape import rules
from loantape.analytics.exposure import with_credit_ratios
from loantape.analytics.monthly import (
    is_in_default,
    loan_history_window,
    filter_outstanding_loans,
)
from loantape.functions.dates import month_number
from loantape.functions.numbers import clamp, logistic
from loantape.models.features import normalize_occupancy, one_hot_property_type
from loantape.sources.scratch import materialize

HORIZON_MONTHS = 12

# (min, max, fill value) per feature. Clamping keeps reporting errors from distorting the fit, and
# nulls are imputed with the value of a typical loan.
_FEATURE_SPECS = {
    "debt_coverage": (0.0, 3.0, 1.9),
    "coverage_shortfall": (0.0, 1.0, 0.0),
    "loan_to_value": (0.2, 1.5, 0.6),
    "debt_yield": (0.0, 0.25, 0.11),
    "known_occupancy": (0.2, 1.0, 0.9),
    "income_trend": (0.0, 1.5, 1.0),
    "interest_rate": (0.0, 0.12, 0.045),
    "late_this_year": (0.0, 1.0, 0.0),
    "ever_late": (0.0, 1.0, 0.0),
    "in_grace_period": (0.0, 1.0, 0.0),
    "is_modified": (0.0, 1.0, 0.0),
}


def default_cases(loan_months: DataFrame) -> DataFrame:
    """Return performing loan months with point-in-time `inputs` and a future `defaulted` label."""
    history_window = loan_history_window()
    horizon_window = history_window.rowsBetween(1, HORIZON_MONTHS)
    next_default = F.min(F.when(is_in_default(), F.col("month_no"))).over(
        horizon_window
    )
    last_delinquency = F.max(F.when(F.col("is_delinquent"), F.col("month_no"))).over(
        history_window
    )
    first_noi = F.first(F.when(F.col("noi") > 0, F.col("noi")), ignorenulls=True).over(
        history_window
    )
    with_month_no = loan_months.withColumn("month_no", month_number("report_month"))
    history = with_credit_ratios(with_month_no).withColumns(
        {
            "coverage_shortfall": 1.5 - F.col("debt_coverage"),
            "known_occupancy": F.last(normalize_occupancy(), ignorenulls=True).over(
                history_window
            ),
            "income_trend": F.col("known_noi") / first_noi,
            "late_this_year": F.col("month_no") - last_delinquency <= 12,
            "ever_late": last_delinquency.isNotNull(),
            "in_grace_period": F.col("payment_status") == "B",
            "is_modified": F.col("modification_codes") != "",
            "defaulted": (
                next_default - F.col("month_no") <= HORIZON_MONTHS
            ).eqNullSafe(True),
        }
    )
    features = [
        F.coalesce(clamp(F.col(name).cast("double"), low, high), F.lit(fill_value))
        for name, (low, high, fill_value) in _FEATURE_SPECS.items()
    ]
    return (
        filter_outstanding_loans(history)
        .filter(F.col("payment_status").isin(*rules.PERFORMING_STATUSES))
        .withColumn("inputs", F.array(*features, *one_hot_property_type()))
        .select("loan_id", "report_month", "defaulted", "inputs")
    )


def predict_defaults(loan_months: DataFrame, year: int) -> DataFrame:
    """Score one year's loan months with a logistic regression trained without look-ahead bias.

    The training data ends a full year earlier, so every label it uses was known on 1 January.
    """
    is_training = F.col("report_month") < date(year - 1, 1, 1)
    is_scored = F.year("report_month") == year
    cases = materialize(
        default_cases(loan_months).filter(is_training | is_scored), "default-cases"
    )
    probability = _fit_default_model(cases.filter(is_training))
    return (
        cases.filter(is_scored)
        .withColumn("default_probability", probability)
        .drop("inputs")
    )


def _fit_default_model(training: DataFrame) -> Column:
    """Fit the model and return it as a column expression over `inputs`."""
    num_rows, num_defaults = training.agg(F.count("*"), F.count_if("defaulted")).first()
    if num_defaults in (0, num_rows):
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        return F.lit((num_defaults + 1) / (num_rows + 2))
    examples = training.select(
        array_to_vector("inputs").alias("features"),
        F.col("defaulted").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.002, maxIter=40, tol=1e-5).fit(examples)
    weights = model.coefficients.toArray().tolist()
    terms = (F.get("inputs", index) * weight for index, weight in enumerate(weights))
    return logistic(sum(terms, F.lit(model.intercept)))

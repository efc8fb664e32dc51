"""Estimate property values, to validate appraisals and impute missing ones."""

import math
from functools import partial, reduce

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantape.analytics.properties import get_first_reports
from loantape.functions.numbers import clamp, positive
from loantape.models.features import normalize_occupancy
from loantape.models.folds import assign_fold
from loantape.session import run_concurrently
from loantape.sources.scratch import materialize

# Log of the value-to-NOI multiple: its plausible range, and the fallback when there are no labels.
_LOG_MULTIPLE_BOUNDS = (math.log(5), math.log(40))
_DEFAULT_LOG_MULTIPLE = math.log(15)


def _add_features(properties: DataFrame) -> DataFrame:
    """Add hashed `features`: type, state, and deviations from typical size, age, occupancy, margin."""
    age = F.year("date_filed") - F.col("year_built").cast("double")
    deviations = {
        "size": clamp(F.log(positive("square_feet") / 100_000), -4.0, 4.0),
        "age": clamp(age, 0.0, 120.0) / 40 - 1,
        "vacancy": 0.9 - normalize_occupancy(),
        "thin_margin": clamp(
            -F.log(F.col("noi") / positive("revenue") / 0.25), 0.0, 1.5
        ),
    }
    inputs = {name: F.coalesce(value, F.lit(0.0)) for name, value in deviations.items()}
    inputs |= {"kind": F.upper("property_type"), "state": F.upper("state_code")}
    hasher = FeatureHasher(
        numFeatures=512, inputCols=list(inputs), outputCol="features"
    )
    return hasher.transform(properties.withColumns(inputs))


def predict_valuations(properties: DataFrame, num_folds: int = 3) -> DataFrame:
    """Predict an out-of-fold valuation for each property whose first report has a positive NOI.

    Appraisers capitalize income, so the ridge regression's target is log(valuation / NOI).
    """
    income_producing = get_first_reports(properties).filter(positive("noi").isNotNull())
    cases = _add_features(income_producing).select(
        "property_id",
        "noi",
        "features",
        positive("valuation").alias("valuation"),
        clamp(F.log(positive("valuation") / F.col("noi")), *_LOG_MULTIPLE_BOUNDS).alias(
            "label"
        ),
        assign_fold("property_id", num_folds).alias("fold"),
    )
    cases = materialize(cases, "valuation-cases")
    scored_folds = run_concurrently(
        cases.sparkSession,
        *(partial(_score_fold, cases, fold) for fold in range(num_folds)),
    )
    predicted = F.col("noi") * F.exp(clamp(F.col("prediction"), *_LOG_MULTIPLE_BOUNDS))
    return reduce(DataFrame.union, scored_folds).select(
        "property_id", "valuation", predicted.alias("predicted_valuation")
    )


def _score_fold(cases: DataFrame, fold: int) -> DataFrame:
    held_out = cases.filter(F.col("fold") == fold)
    training = cases.filter((F.col("fold") != fold) & F.isnotnull("label"))
    if not training.isEmpty():
        return (
            LinearRegression(solver="normal", regParam=0.005)
            .fit(training)
            .transform(held_out)
        )
    # No other fold has labels, so fall back to the leave-one-out mean within this fold.
    label_sum, label_count = held_out.agg(F.sum("label"), F.count("label")).first()
    leave_one_out_mean = F.try_divide(
        (label_sum or 0.0) - F.coalesce("label", F.lit(0.0)),
        label_count - F.isnotnull("label").cast("int"),
    )
    return held_out.withColumn(
        "prediction", F.coalesce(leave_one_out_mean, F.lit(_DEFAULT_LOG_MULTIPLE))
    )

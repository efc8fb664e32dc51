"""Test the models for held-out accuracy and data leakage."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from loantape.models import anomalies, deal_names, default_risk, segments, valuation
from loantape.plans import predictions
from loantape.plans.inputs import Inputs
from loantape.plans.sql import load_statement
from loantape.sources.scratch import materialize
from tests.builders import make_df, make_report
from tests.support import assert_same_rows, connect, collect_sorted


@pytest.fixture(scope="module")
def large(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def small(spark, data_root):
    return Inputs(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="module")
def months(small):
    return materialize(small.property_months, "months")


def area_under_curve(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def override_where(df, condition, **values):
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


@pytest.mark.parametrize(
    ("query", "low", "high"),
    [
        (predictions.default_risk_model, 0, 1),
        (predictions.deal_name_classifier, 0, 1),
        (predictions.valuation_model, 1, 10**6),
        (predictions.property_segments, 0, 7),
    ],
)
def test_predictions_stay_in_range_with_nulls_and_outliers(
    spark, awkward_dir, query, low, high
):
    predicted = [row[-1] for row in query(spark, str(awkward_dir)).collect()]
    assert predicted and all(low <= value <= high for value in predicted)


@pytest.mark.parametrize(
    ("query", "cases"),
    [
        (predictions.default_risk_model, "default_risk_cases"),
        (predictions.deal_name_classifier, "labeled_deal_names"),
        (predictions.valuation_model, "first_valuations"),
        (predictions.property_segments, "property_profiles"),
    ],
)
def test_examples_and_labels_match_sql(spark, awkward_dir, query, cases):
    result_df = query(spark, str(awkward_dir))
    expected = connect(awkward_dir).sql(load_statement(cases)).to_arrow_table()
    assert_same_rows(result_df.drop(result_df.columns[-1]).toArrow(), expected)


def test_default_risk_out_of_time_auc_and_calibration(spark, large):
    scored_pdf = predictions.default_risk_model(spark, large).toPandas()
    assert scored_pdf.default_probability.between(0, 1).all()
    assert (
        area_under_curve(scored_pdf.defaulted, scored_pdf.default_probability) >= 0.75
    )
    assert scored_pdf.default_probability.mean() == pytest.approx(
        scored_pdf.defaulted.mean(), rel=0.3
    )


def test_default_risk_does_not_leak_future_months(months):
    cutoff = date(2024, 7, 1)
    delinquent_df = override_where(
        months,
        F.col("report_month") >= cutoff,
        payment_status="3",
        is_delinquent=True,
        noi=-1.0,
    )
    before, after = (
        default_risk.predict_defaults(df, 2024)
        .where(F.col("report_month") < cutoff)
        .orderBy("loan_id", "report_month")
        .toPandas()
        for df in (months, delinquent_df)
    )
    assert after.defaulted.mean() > 0.9 > before.defaulted.mean()
    assert list(after.default_probability) == pytest.approx(
        list(before.default_probability)
    )


def test_name_classifier_identifies_cmbs_filers(spark, large):
    filers_pdf = predictions.deal_name_classifier(spark, large).toPandas()
    assert filers_pdf.cik.is_unique and filers_pdf.cmbs_probability.between(0, 1).all()
    assert area_under_curve(filers_pdf.is_cmbs, filers_pdf.cmbs_probability) >= 0.92


def test_name_score_ignores_own_label_and_letter_case(spark):
    other_rows = [
        (str(n), "Mortgage Trust" if n % 2 else "Auto Trust", bool(n % 2))
        for n in range(40)
    ]

    def score_name(name, label):
        rows = [*other_rows, ("me", name, label)]
        names_df = make_df(
            spark, "cik string, company_name string, is_cmbs boolean", rows
        )
        return (
            deal_names.classify_names(names_df)
            .where("cik = 'me'")
            .first()
            .cmbs_probability
        )

    probability = score_name("Rare Mortgage 1-C", True)
    assert 0.7 < probability == pytest.approx(score_name("RARE MORTGAGE 1-c", False))


def test_valuations_are_close_to_held_out_appraisals(spark, large):
    scored_pdf = predictions.valuation_model(spark, large).toPandas()
    assert scored_pdf.property_id.is_unique and scored_pdf.valuation.isna().any()
    assert (scored_pdf.predicted_valuation > 0).all()
    assert (
        scored_pdf.predicted_valuation / scored_pdf.valuation - 1
    ).abs().median() <= 0.08


def test_valuation_does_not_leak_own_appraisal(small):
    properties_df = small.table("property_reports")
    before = valuation.predict_valuations(properties_df).where("valuation > 0").first()
    is_target = F.col("property_id") == before.property_id
    after = valuation.predict_valuations(
        override_where(properties_df, is_target, valuation=1.0)
    ).where(is_target)
    assert after.first()[1:] == pytest.approx((1.0, before.predicted_valuation))


@pytest.mark.parametrize("labels", [1, 5])
def test_valuation_model_trains_on_few_labels(spark, labels):
    reports = [
        make_report(str(n), noi=100.0, valuation=900.0 * (n < labels))
        for n in range(12)
    ]
    scored_df = valuation.predict_valuations(
        make_df(spark, "property_reports", reports)
    )
    predicted = [
        row.predicted_valuation
        for row in scored_df.where("valuation IS NULL").collect()
    ]
    assert predicted == pytest.approx([900] * (12 - labels))


def test_segments_explain_most_variance(spark, large):
    segments_pdf = predictions.property_segments(spark, large).toPandas()
    features = segments_pdf[list(segments.FEATURE_COLUMNS)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(segments_pdf.segment).transform("mean")
    assert set(segments_pdf.segment) == set(range(8))
    assert (residuals**2).to_numpy().mean() <= 0.35


@pytest.mark.parametrize("profiles", [1, 4])
def test_all_segments_are_used_even_with_fewer_distinct_profiles(spark, profiles):
    metrics = {"revenue": 5.0, "expenses": 2.0, "occupancy": 1.0}
    reports = [
        make_report(str(n), square_feet=10 ** (1 + n % profiles), **metrics)
        for n in range(120)
    ]
    properties_df = make_df(spark, "property_reports", reports)
    result_df = segments.segment_properties(segments.property_profiles(properties_df))
    profile_counts_df = result_df.groupBy("segment").agg(F.count_distinct("log_size"))
    assert collect_sorted(profile_counts_df) == [(segment, 1) for segment in range(8)]


def test_flags_injected_errors_but_not_level_shifts(months):
    # Inject synthetic errors into a loan that has no existing anomalies.
    baseline_df = anomalies.rank_anomalies(months)
    complete_df = months.where(F.year("report_month") == 2022).dropna(
        subset=["valuation", "occupancy"]
    )
    counts_df = (
        complete_df.join(baseline_df, "loan_id", "left_anti").groupBy("loan_id").count()
    )
    is_target_loan = (
        F.col("loan_id")
        == counts_df.where("count = 12").agg(F.min("loan_id")).first()[0]
    )
    month = F.col("report_month")
    is_june_or_july = month.between(date(2022, 6, 1), date(2022, 7, 1))
    injected_df = months
    for condition, values in (
        (month == date(2022, 2, 1), {"ending_balance": F.col("ending_balance") * 1.5}),
        (month == date(2022, 4, 1), {"payment_status": "?"}),
        (is_june_or_july, {"occupancy": F.col("occupancy") * 100}),
        (month >= date(2022, 10, 1), {"valuation": F.col("valuation") * 0.7}),
    ):
        injected_df = override_where(injected_df, is_target_loan & condition, **values)

    anomalies_df = anomalies.rank_anomalies(injected_df)
    assert collect_sorted(anomalies_df.where(is_target_loan), "field", "check") == [
        ("ending_balance", "spike"),
        *[("occupancy", "peers")] * 2,
        ("payment_status", "status"),
    ]
    ranks, scores = zip(*collect_sorted(anomalies_df, "rank", "score"))
    assert ranks == tuple(range(1, len(ranks) + 1)) and list(scores) == sorted(
        scores, reverse=True
    )
    assert len(ranks) < 0.05 * months.count()

"""Tests that compare sketches, approximate matching and numerical solvers with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from loantape.analytics import delinquency, monthly, similarity, yields
from loantape.analytics.properties import get_latest_reports
from loantape.plans.collateral import approx_distinct_buildings, similar_properties
from loantape.plans.performance import approx_leverage_quantiles
from loantape.plans.sql import load_statement
from loantape.sources.tables import read_table
from tests.builders import make_df, make_report
from tests.support import connect, collect_sorted


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_root, awkward_dir):
    return str(data_root / "sf0.1" if request.param == "sample" else awkward_dir)


def get_exact_results(data_dir, statement_name, num_key_columns):
    rows = connect(data_dir).sql(load_statement(statement_name)).fetchall()
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows}


def test_approx_building_counts_are_within_tolerance(spark, folder):
    expected = get_exact_results(folder, "exact_distinct_buildings", 3)
    for *key, row_count, estimate in approx_distinct_buildings(spark, folder).collect():
        expected_row_count, exact_count = expected.pop(tuple(key))
        assert row_count == expected_row_count and estimate == pytest.approx(
            exact_count, rel=0.03, abs=1
        )
    assert not expected


def test_approx_leverage_quantiles_are_observed_ratios_within_rank_tolerance(
    spark, folder
):
    expected = get_exact_results(folder, "sorted_leverage_ratios", 2)
    for property_type, year, observations, *estimates in approx_leverage_quantiles(
        spark, folder
    ).collect():
        (ratios,) = expected.pop((property_type, year))
        assert observations == len(ratios) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(ratios, estimate) + 1
            max_rank = bisect_right(ratios, estimate)
            tolerance = 0.001 * observations + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * observations
                <= max_rank + tolerance
            )
    assert not expected


def test_similar_pairs_have_no_false_positives_and_high_recall(spark, folder):
    expected = {
        (*pair, *rest)
        for pair, rest in get_exact_results(folder, "all_similar_properties", 2).items()
    }
    actual = collect_sorted(similar_properties(spark, folder))
    assert (
        set(actual) <= expected
        and len(set(actual)) == len(actual) >= 0.97 * len(expected) > 0
    )
    assert all(score < 1 for *_, score in expected - set(actual))


def test_duplicates_within_one_trust_are_not_paired(spark):
    property_fields = {
        "property_name": "Elm Plaza",
        "street_address": "1 Elm St",
        "state_code": "ny",
    }
    reports = [make_report(f"p{i}", **property_fields) for i in range(30_000)]
    properties_df = make_df(
        spark,
        "property_reports",
        [*reports, make_report("a", cik="other", **property_fields)],
    )
    pair_counts_df = (
        similarity.find_similar_properties(properties_df)
        .groupBy("property_id", "similarity")
        .count()
    )
    assert collect_sorted(pair_counts_df) == [("a", 1.0, 30_000)]


def test_text_shared_by_many_trusts_does_not_skew_partitions(spark):
    property_fields = {
        "property_name": "Defeased",
        "street_address": "Various",
        "state_code": "NY",
    }
    reports = [make_report(f"p{i}", cik=str(i), **property_fields) for i in range(1200)]
    pairs_df = similarity.find_similar_properties(
        make_df(spark, "property_reports", reports)
    )
    partition_ids_df = pairs_df.select(F.spark_partition_id().alias("task"))
    partition_sizes = [
        count for _, count in partition_ids_df.groupBy("task").count().collect()
    ]
    assert (
        sum(partition_sizes) == 1200 * 1199 // 2
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_similar_pairs_are_independent_of_unrelated_properties(spark, data_root):
    properties_df = get_latest_reports(
        read_table(spark, str(data_root / "sf0.1"), "property_reports")
    )
    # Using only two LSH bands misses many pairs, which exposes any dependence on unrelated rows.
    all_pairs, subset_pairs = (
        collect_sorted(similarity.find_similar_properties(df, bands=2, hashes=30))
        for df in (properties_df, properties_df.filter("upper(state_code) < 'G'"))
    )
    fuzzy_matches = {row for row in all_pairs if row[2] < 1}
    state_by_property = dict(collect_sorted(properties_df, "property_id", "state_code"))
    assert fuzzy_matches and subset_pairs == [
        row for row in all_pairs if state_by_property[row[0]].upper() < "G"
    ]


def test_yield_solver_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(yields, "_MAX_NEWTON_STEPS", 1)
    reports = [make_report("a", month, scheduled_payment=50.0) for month in range(1, 9)]
    with pytest.raises(Exception, match="The yield of a did not settle"):
        yields.compute_realized_yields(
            monthly.loan_months(make_df(spark, "loan_reports", reports))
        ).collect()


def test_realized_yields_match_known_values(spark):
    def make_closed_loan(loan_id, months, **final_values):
        return make_report(loan_id, 1), make_report(
            loan_id, 1 + months, ending_balance=0.0, **final_values
        )

    reports = [
        *make_closed_loan("five percent", 12, scheduled_payment=50.0),
        *make_closed_loan("half lost", 24, realized_loss=750.0),
        *make_closed_loan("all lost", 3, realized_loss=2000.0),
        *make_closed_loan(
            "missed payment", 12, scheduled_payment=50.0, payment_status="1"
        ),
        *make_closed_loan("windfall", 1, scheduled_payment=999_000.0),
        make_report("seen once"),
    ]
    yields_df = yields.compute_realized_yields(
        monthly.loan_months(make_df(spark, "loan_reports", reports))
    )
    expected = {
        "five percent": 1.05,
        "half lost": 0.5,
        "missed payment": 1.0,
        "windfall": 1e36,
    }
    factors = dict(collect_sorted(yields_df, "loan_id", "yearly_factor"))
    assert factors.pop("all lost") is None and factors == pytest.approx(
        expected, rel=1e-12
    )


def test_loss_probabilities_handle_sink_states_and_closed_cycles(spark):
    transitions = [
        *(
            ("current", "current", 0.9),
            ("current", "loss", 0.02),
            ("current", "paid", 0.03),
        ),
        *(("current", "late30", 0.04), ("current", "late90", 0.01)),
        *(("late30", "late60", 1.0), ("late60", "late30", 1.0)),
    ]
    schema = (
        "from_state string, to_state string, move_share double, property_type string"
    )
    current_row, *cycle_rows = collect_sorted(
        delinquency.compute_lifetime_loss_probabilities(
            make_df(spark, schema, transitions)
        )
    )
    assert current_row[2:] == pytest.approx((0.2 * (1 - 0.9**12), 0.2, 0.3), rel=1e-12)
    assert cycle_rows == [(None, "late30", 0, 0, 0), (None, "late60", 0, 0, 0)]

"""Tests for data quality checks and report version history, with hand-computed results."""

import math
from datetime import date
from functools import partial

import pytest

from loantape.operators import amendments, cleaning
from loantape.plans import cleaning as queries
from loantape.sources.tables import read_table
from tests.builders import make_df, make_report
from tests.support import collect_sorted


def run_clean_loans(spark, *reports):
    return cleaning.clean_loans(make_df(spark, "loan_reports", reports))


def test_keeps_latest_report_per_period_and_retains_loans_omitted_from_amendments(
    spark,
):
    reports = [
        make_report("a", filed=2),
        make_report("a", filed=2),
        make_report("a", filed=1),
        make_report("b"),
    ]
    expected = [(reports[1]["report_id"],), (reports[3]["report_id"],)]
    assert (
        collect_sorted(run_clean_loans(spark, *reports, *reports), "report_id")
        == expected
    )


def test_amendment_with_inconsistent_amount_drops_its_period(spark):
    monthly_reports = [make_report(month=month) for month in (1, 2, 3)]
    loans_df = run_clean_loans(
        spark, *monthly_reports, make_report(month=2, filed=2, original_amount=9000.0)
    )
    assert collect_sorted(loans_df, "accession") == [("1-1",), ("3-1",)]


def test_modal_amount_breaks_ties_by_smallest_and_ignores_nulls(spark):
    amounts = [1000051.0, 1000049.0, None, None]
    reports = [
        make_report(month=month, original_amount=amount)
        for month, amount in enumerate(amounts, start=1)
    ]
    loans_df = run_clean_loans(
        spark, *reports, make_report("never", original_amount=None)
    )
    assert collect_sorted(loans_df, "loan_id", "original_amount") == [("a", 1000049.0)]


def test_duplicate_asset_keeps_one_loan_row_and_both_property_rows(spark):
    reports = [make_report(filed=1), make_report(filed=2), make_report(filed=2)]
    loans_df = run_clean_loans(spark, *reports)
    properties_df = cleaning.aligned_properties(
        make_df(spark, "property_reports", reports), loans_df
    )
    assert (loans_df.count(), properties_df.count()) == (1, 2)


def test_cleaning_is_idempotent_and_independent_of_partitioning(spark, awkward_dir):
    reports_df = read_table(spark, str(awkward_dir), "loan_reports")
    recleaned_df = cleaning.clean_loans(cleaning.clean_loans(reports_df.repartition(7)))
    assert collect_sorted(recleaned_df, "report_id") == collect_sorted(
        cleaning.clean_loans(reports_df), "report_id"
    )


def test_failed_filing_is_not_matched_as_its_own_amendment(spark):
    filings = [("x", 1), ("x", 2), ("x", 3), ("y", 3), ("z", 3)]
    reports = [
        make_report(filed=day, accession=accession, form_type="ABS-EE/A")
        for accession, day in filings
    ]
    failures = [
        make_report(filed=day, accession=accession)
        for accession, day in [("x", 1), ("v", 2), ("w", 4)]
    ]
    matches_df = amendments.match_failures_to_amendments(
        make_df(spark, "failed_reports", failures),
        make_df(spark, "loan_reports", reports),
    )
    assert collect_sorted(
        matches_df, "accession", "amendment_accession", "amended_on"
    ) == [
        ("v", "x", date(2025, 1, 2)),
        ("w", None, None),
        ("x", "y", date(2025, 1, 3)),
    ]


def test_audit_assigns_each_row_to_exactly_one_category(answer):
    reports = [
        make_report("a", 1, filed=1),
        *[make_report("a", 1, filed=2)] * 3,
        *(make_report("a", month) for month in (2, 3, 4)),
        *(make_report("a", month, original_amount=9000.0) for month in (5, 6, 7)),
        make_report("b", original_amount=math.nan),
    ]
    assert answer(queries.cleaning_audit, reports) == [
        ("0000000001", 11, 2, 1, 1, 3, 4, 1)
    ]


def test_amendment_changes_compares_consecutive_versions(answer):
    reports = [
        make_report(filed=1),
        make_report(filed=3, interest_rate=0.5),
        *(
            make_report(filed=day, ending_balance=900.0, payment_status="1")
            for day in (3, 4)
        ),
        make_report(filed=9, ending_balance=None, payment_status="1"),
    ]
    columns = (
        "accession",
        "previous_accession",
        "days_later",
        "changed_fields",
        "balance_change",
    )
    assert answer(queries.amendment_changes, reports, *columns) == [
        ("1-3", "1-1", 2, "ending_balance,payment_status", -100),
        ("1-9", "1-4", 5, "ending_balance", None),
    ]


def test_version_is_valid_from_filing_date_until_next_version(answer):
    days_and_balances = [(5, 3.0), (1, 1.0), (1, 2.0)]
    reports = [
        make_report(filed=day, ending_balance=balance)
        for day, balance in days_and_balances
    ]
    columns = ("version_no", "known_from", "known_until", "ending_balance")
    assert answer(queries.loan_version_history, reports, *columns) == [
        (1, date(2025, 1, 1), date(2025, 1, 5), 2),
        (2, date(2025, 1, 5), None, 3),
    ]


@pytest.mark.parametrize(
    ("day", "standing"), [(1, ["1-1"]), (2, ["1-2"]), (3, ["2-1", "3-3"])]
)
def test_point_in_time_panel_ignores_later_amendments_and_amounts(
    answer, day, standing
):
    reports = [make_report(month=1, filed=filed) for filed in (1, 2)]
    reports += [
        make_report(month=m, filed=filed, original_amount=2e3)
        for m, filed in [(2, 1), (3, 3)]
    ]
    query = partial(queries.loan_panel_as_of, day=date(2025, 1, day))
    assert answer(query, reports, "accession") == [
        (accession,) for accession in standing
    ]

"""Tests for the monthly panel analyses, using synthetic histories and hand-computed results."""

import math
from datetime import date

from loantape.plans import collateral, performance
from tests.builders import make_report

TRUST_CIK = "0000000001"


def month(number: int) -> date:
    return date(2021 + (number - 1) // 12, (number - 1) % 12 + 1, 1)


def make_loan_history(loan: str, statuses: str, **values) -> list[dict]:
    """Build one monthly report per payment status, starting in January 2021. A dot skips a month."""
    return [
        make_report(loan, number, payment_status=status, **values)
        for number, status in enumerate(statuses, start=1)
        if status != "."
    ]


def make_report_with_balance(
    loan: str, number: int, balance: float | None, **values
) -> dict:
    return make_report(loan, number, ending_balance=balance, **values)


def test_loan_months_keeps_latest_filed_report_and_its_property(answer):
    reports = [
        make_report_with_balance("a", 1, 1, filed=2, period_end=date(2021, 1, 10)),
        make_report_with_balance(
            "a",
            1,
            2,
            filed=2,
            period_end=date(2021, 1, 5),
            state_code="ny",
            noi=math.nan,
        ),
        make_report_with_balance("a", 1, 3, filed=1, state_code="CA", noi=5),
        make_report_with_balance("a", None, 4, filed=9),
    ]
    columns = ("report_month", "ending_balance", "state_code", "noi")
    assert answer(performance.loan_months, reports, *columns) == [
        (month(1), 2, "NY", None)
    ]


def test_reporting_gap_is_flagged_only_if_its_trust_has_no_reports_during_the_gap(
    answer,
):
    reports = (
        make_loan_history("a", "0..0.0")
        + make_loan_history("b", "..0")
        + make_loan_history("c", "....0", cik="other")
    )
    assert answer(performance.reporting_gaps, reports) == [
        ("a", month(2), month(3), 2, TRUST_CIK, False),
        ("a", month(5), month(5), 1, TRUST_CIK, True),
    ]


def test_negative_balances_count_in_totals_but_not_in_weighted_rate(answer):
    terms = {"a": (300, 0.04), "b": (100, 0.08), "c": (-50, 0.5), "d": (600, None)}
    reports = [
        make_report_with_balance(loan, 1, balance, interest_rate=rate)
        for loan, (balance, rate) in terms.items()
    ]
    reports.append(make_report_with_balance("a", 1, math.nan, period_begin=None))
    assert answer(performance.trust_period_totals, reports) == [
        (TRUST_CIK, date(2021, 1, 28), 5, 4, 5000, 950, 0.05)
    ]


def test_loan_outcome_uses_first_matching_rule(answer):
    reports = [
        *make_loan_history("lost", "133"),
        make_report_with_balance("lost", 4, 0, realized_loss=40, prepaid_principal=5),
        make_report_with_balance("open", 1, 9, realized_loss=7),
        *(
            make_report_with_balance("prepaid", 2, 0, prepaid_principal=900),
            make_report_with_balance("prepaid", 3, None, cik="new"),
        ),
        *(
            make_report_with_balance("repaid", 1, 9, prepaid_principal=5),
            make_report_with_balance("repaid", 2, 0),
        ),
    ]
    assert answer(performance.loan_histories, reports) == [
        ("lost", TRUST_CIK, month(1), month(4), 4, 3, month(2), 0, 40, "loss"),
        ("open", TRUST_CIK, month(1), month(1), 1, 0, None, 9, 7, "open"),
        ("prepaid", "new", month(2), month(3), 2, 0, None, 0, 0, "prepaid"),
        ("repaid", TRUST_CIK, month(1), month(2), 2, 0, None, 0, 0, "repaid"),
    ]


def test_trailing_delinquency_rate_spans_twelve_calendar_months(answer):
    reports = [
        make_report_with_balance("a", 1, 100, payment_status="1"),
        make_report_with_balance("a", 12, 300),
        make_report_with_balance("a", 13, 100, payment_status="B"),
        make_report_with_balance("closed", 1, 0, payment_status="3"),
    ]
    assert answer(performance.delinquency_rates, reports) == [
        (None, month(1), 1, 1, 100, 1, 1),
        (None, month(12), 1, 0, 300, 0, 0.25),
        (None, month(13), 1, 0, 100, 0, 0),
    ]


def test_transition_requires_known_states_in_consecutive_months(answer):
    reports = [
        *make_loan_history("a", "0B1.3X0", property_type="OF"),
        *make_loan_history("b", "3.0", property_type="RT"),
        make_report_with_balance("b", 2, 0, realized_loss=5, property_type="OF"),
    ]
    assert answer(performance.delinquency_transitions, reports) == [
        ("OF", "current", "current", 1, 0.5),
        ("OF", "current", "late30", 1, 0.5),
        ("RT", "late90", "loss", 1, 1),
    ]


def test_delinquency_spell_is_cured_only_if_next_month_is_current(answer):
    reports = [
        *make_loan_history("a", "121B3.01X..0"),
        make_report_with_balance("a", 11, 0, payment_status="2"),
    ]
    assert answer(
        performance.delinquency_spells, [*reports, *make_loan_history("b", "1.1")]
    ) == [
        ("a", month(1), month(3), 3, "2", 1000, "cured"),
        ("a", month(5), month(5), 1, "3", 1000, "unknown"),
        ("a", month(8), month(8), 1, "1", 1000, "unknown"),
        ("a", month(11), month(11), 1, "2", 0, "closed"),
        ("b", month(1), month(1), 1, "1", 1000, "unknown"),
        ("b", month(3), month(3), 1, "1", 1000, "unknown"),
    ]


def test_loan_is_at_risk_while_observed_until_first_default(answer):
    statuses_by_loan = {"a": "033", "b": "000", "c": ".03", "d": "00"}
    reports = make_loan_history(
        "defaults before it exists", "300", origination_date=date(2021, 2, 1)
    )
    for loan, statuses in statuses_by_loan.items():
        reports += make_loan_history(
            loan, statuses, origination_date=date(2020, 12, 31)
        )
    assert answer(performance.vintage_default_curves, reports) == [
        (2020, 1, 3, 0, 1, 0),
        (2020, 2, 4, 1, 0.75, 0.25),
        (2020, 3, 2, 1, 0.375, 0.625),
    ]


def test_prepayment_speed_uses_previous_month_balance(answer):
    reports = [
        *(
            make_report_with_balance("a", 1, 600),
            make_report("a", 2, prepaid_principal=500),
        ),
        *(
            make_report_with_balance("b", 1, 400),
            make_report("b", 2, prepaid_principal=-5),
        ),
        *(
            make_report_with_balance("gap", 1, 70),
            make_report("gap", 3, prepaid_principal=50),
        ),
        *(
            make_report_with_balance("over", 3, 10),
            make_report("over", 4, prepaid_principal=99),
        ),
    ]
    assert answer(performance.prepayment_speeds, reports) == [
        (None, month(2), 2, 1000, 500, 0.5, 1 - 0.5**12),
        (None, month(4), 1, 10, 99, 1, 1),
    ]


def test_first_modification_is_tracked_for_exactly_twelve_months(answer):
    reports = [
        make_report("a", 1, payment_status="2", modification_codes=""),
        make_report_with_balance(
            "a", 3, 700, payment_status="3", modification_codes="98"
        ),
        make_report("a", 4, payment_status="1", modification_codes="1"),
        *(make_report("a", number, payment_status="3") for number in (15, 16)),
        make_report("b", 1, modification_codes="2"),
    ]
    assert answer(performance.modification_outcomes, reports) == [
        ("a", month(3), "98", 700, "2", 2, 2, month(15)),
        ("b", month(1), "2", 1000, None, 0, 0, None),
    ]


def test_loss_severity_uses_last_positive_balance_before_the_loss(answer):
    reports = [
        *(
            make_report_with_balance("a", number, balance)
            for number, balance in enumerate([900, 400, 0], start=1)
        ),
        make_report_with_balance("a", 13, 0, realized_loss=200),
        *(
            make_report_with_balance("b", 1, 100),
            make_report_with_balance("b", 14, 50, realized_loss=150),
        ),
        make_report_with_balance("never seen before", 13, 5, realized_loss=9),
    ]
    assert answer(performance.loss_severity, reports) == [
        (None, 2022, 2, 350, 500, 0.7, 1)
    ]


def test_workout_codes_are_deduplicated_per_report_and_compared_as_strings(answer):
    reports = [
        make_report("a", 1, workout_codes="1, 01,,1"),
        make_report("a", 2, workout_codes="1"),
        make_report("b", 1, workout_codes="1", cik="other"),
        make_report("a", 13, modification_codes="1"),
    ]
    assert answer(performance.workout_code_usage, reports) == [
        ("modification_codes", "1", 2022, 1, 1, 1),
        ("workout_codes", "01", 2021, 1, 1, 1),
        ("workout_codes", "1", 2021, 3, 2, 2),
    ]


def test_servicer_tenures_handle_gaps_name_variants_and_returning_servicers(answer):
    servicer_by_month = {
        1: "Oak Bank",
        2: " oak  bank ",
        3: " ",
        5: "OAK BANK",
        6: "Ash",
        8: "Oak Bank",
    }
    reports = [
        make_report("a", number, servicer_name=name)
        for number, name in servicer_by_month.items()
    ]
    assert answer(performance.servicer_tenures, reports) == [
        ("a", month(1), month(6), "OAK BANK", None, 3),
        ("a", month(6), month(8), "ASH", "OAK BANK", 1),
        ("a", month(8), None, "OAK BANK", "ASH", 1),
    ]


def test_maturity_schedule_accumulates_latest_balances_by_year_with_nulls_last(answer):
    def make_maturity_report(loan, number, balance, year, rate=None):
        maturity_date = year and date(year, 1, 1)
        return make_report_with_balance(
            loan, number, balance, maturity_date=maturity_date, interest_rate=rate
        )

    reports = [
        *(
            make_maturity_report("a", 1, 999, 2029),
            make_maturity_report("a", 2, 100, 2030, 0.02),
            make_maturity_report("b", 1, 300, 2030, 0.06),
        ),
        *(
            make_maturity_report("c", 1, 100, None),
            make_maturity_report("d", 1, 500, 2031),
        ),
        *(
            make_maturity_report("repaid", 1, 700, 2029),
            make_maturity_report("repaid", 2, 0, 2029),
        ),
    ]
    assert answer(performance.maturity_schedule, reports) == [
        (None, None, 1, 100, None, 1),
        (None, 2030, 2, 400, 0.05, 0.4),
        (None, 2031, 1, 500, None, 0.9),
    ]


def test_exposure_cube_grain_distinguishes_subtotals_from_null_dimensions(answer):
    reports = [
        make_report_with_balance(
            "a", 1, 100, state_code="NY", property_type="OF", payment_status="1"
        ),
        make_report_with_balance("b", 1, 200, state_code="ny", cik="other"),
        make_report_with_balance("c", 1, 400, property_type="OF"),
        make_report_with_balance("repaid", 1, 0, state_code="CA"),
    ]
    assert answer(performance.exposure_cube, reports) == [
        (month(1), "state", None, None, 1, 1, 400, 0),
        (month(1), "state", "NY", None, 2, 2, 300, 100),
        (month(1), "state_type", None, "OF", 1, 1, 400, 0),
        (month(1), "state_type", "NY", None, 1, 1, 200, 0),
        (month(1), "state_type", "NY", "OF", 1, 1, 100, 100),
        (month(1), "total", None, None, 3, 2, 700, 100),
        (month(1), "type", None, None, 1, 1, 200, 0),
        (month(1), "type", None, "OF", 2, 1, 500, 100),
    ]


def test_concentration_uses_exactly_ten_loans_and_breaks_ties_by_lowest_id(answer):
    reports = [make_report_with_balance(loan, 1, 400) for loan in "bB"] + [
        make_report_with_balance(str(n), 1, 100) for n in range(12)
    ]
    assert answer(performance.trust_concentration, reports) == [
        (TRUST_CIK, month(1), 14, 2000, "B", 0.8, 2 * 0.2**2 + 12 * 0.05**2)
    ]


def test_rollforward_reconciles_every_balance_change(answer):
    reports = [
        make_report_with_balance("a", 1, 1000, prepaid_principal=7),
        make_report_with_balance("a", 2, 850, prepaid_principal=100),
        make_report_with_balance("a", 3, 0, realized_loss=800),
        *(
            make_report_with_balance("b", 1, 500),
            make_report_with_balance("b", 2, None),
            make_report_with_balance("b", 3, 520),
            make_report_with_balance("c", 2, 300),
        ),
    ]
    assert answer(performance.balance_rollforward, reports) == [
        (TRUST_CIK, month(1), 2, 0, 1500, 0, 0, 0, 0, 1500),
        (TRUST_CIK, month(2), 2, 1000, 300, 50, 100, 0, 0, 1150),
        (TRUST_CIK, month(3), 2, 1350, 0, 50, 0, 800, 20, 520),
    ]


def test_credit_ratios_forward_fill_financials_without_lookahead(answer):
    reports = [
        make_report("a", 1, valuation=0, scheduled_payment=10),
        make_report_with_balance("a", 2, 0, noi=240, valuation=2000),
        make_report("a", 3, valuation=-1, scheduled_payment=10),
        make_report("a", 4, noi=-100, scheduled_payment=0),
    ]
    assert answer(performance.loan_credit_ratios, reports) == [
        ("a", month(1), None, None, None, None, None),
        ("a", month(3), 240, 2000, 2, 0.5, 0.24),
        ("a", month(4), -100, 2000, None, 0.5, -0.1),
    ]


def test_noi_growth_compares_latest_statements_of_consecutive_calendar_years(answer):
    statements = [
        *(
            ("a", 2019, 12, 100),
            ("a", 2020, 12, 150),
            ("a", 2020, 6, 999),
            ("a", 2022, 12, 70),
        ),
        *(("b", 2019, 12, 200), ("b", 2020, 12, 5), ("b", 2020, 12, -100)),
        *(("c", 2019, 12, -5), ("c", 2020, 12, 10)),
    ]
    reports = [
        make_report(loan, number, financials_end=date(year, end_month, 30), noi=noi)
        for number, (loan, year, end_month, noi) in enumerate(statements, start=1)
    ]
    assert answer(collateral.noi_growth, reports) == [
        ("a", 2019, None, 100, None, None, None),
        ("a", 2020, None, 150, 100, 1.5, 0.5),
        ("a", 2022, None, 70, None, None, None),
        ("b", 2019, None, 200, None, None, None),
        ("b", 2020, None, -100, 200, -0.5, 0.5),
        ("c", 2019, None, -5, None, None, None),
        ("c", 2020, None, 10, -5, None, 0.5),
    ]


def test_building_debt_is_summed_over_transitive_name_and_address_matches(answer):
    def make_collateral_report(
        loan, balance, name, address, zip_code="01001", number=1, **values
    ):
        property_fields = {
            "property_name": name,
            "street_address": address,
            "zip_code": zip_code,
        }
        return make_report_with_balance(
            loan, number, balance, **property_fields, **values
        )

    reports = [
        *(
            make_collateral_report(
                "a", 300, None, "1 Elm St.", number=n, valuation=1000
            )
            for n in (1, 2)
        ),
        make_collateral_report(
            "b", 500, "Tower", "1 ELM ST", "01001-77", valuation=2000, cik="other"
        ),
        make_collateral_report("c", 200, "tower", ""),
        make_collateral_report("d", 900, "Tower", "1 Elm St.", "02002"),
    ]
    assert answer(collateral.shared_collateral_groups, reports) == [
        *((loan, "a", 3, 2) for loan in "abc"),
        ("d", "d", 1, 1),
    ]
    assert answer(collateral.building_leverage, reports) == [
        ("a", month(1), 3, 2, 1000, 2000, 0.25, 0.5)
    ]

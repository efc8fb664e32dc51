"""Test migration, recovery and repair of stored panels. All filings and errors are synthetic."""

from dataclasses import replace
from datetime import date

import pytest
from loantape.plans import runs
from tests.builders import (
    make_asset,
    body,
    dictionary,
    make_df,
    make_report,
    site,
    write_files,
    write_tables,
)
from tests.support import collect_sorted

LOAN_KEY_FIELDS = """
    CIK accessionNumber loanID reportingPeriodBeginningDate:datetime reportingPeriodEndDate:datetime
    originalLoanAmount:float
"""
PROPERTY_KEY_FIELDS = "CIK accessionNumber loanID propertyName"
OLD_DICTIONARY = dictionary(
    loan=f"{LOAN_KEY_FIELDS} fee:float", property=f"{PROPERTY_KEY_FIELDS} area:int"
)
NEW_DICTIONARY = dictionary(
    loan=f"balance:float {LOAN_KEY_FIELDS} lender",
    property=f"area:float {PROPERTY_KEY_FIELDS}",
)

FILINGS_SCHEMA = """
    cik string, entry_no bigint, accession string, file_path string, size_bytes bigint,
    is_packed boolean
"""
HISTORY = {
    "first": body(make_asset(fee=1, balance=10, lender="Elm", inner=site(area=5))),
    "amendment": body(make_asset(balance="n/a")),
    "odd fee": body(make_asset(month=2, fee="$1", balance=20)),
    "odd area": body(make_asset(month=3, inner=site(area=2.5))),
    "broken": body("<assets>"),
}


def test_dictionary_diff_compares_names_and_types():
    assert NEW_DICTIONARY.changes_since(OLD_DICTIONARY) == [
        ("loan", "fee", "dropped"),
        ("loan", "balance", "added"),
        ("loan", "lender", "added"),
        ("property", "area", "retyped"),
    ]


def test_repaired_panel_and_log_match_hand_computed_values(spark, tmp_path):
    reports = [
        make_report(
            month=1,
            ending_balance=-1.0,
            payment_status="b",
            valuation=0.0,
            occupancy=95.0,
        ),
        make_report(
            month=2, ending_balance=2000.0, valuation=7.0, occupancy=101.0, noi=-3.0
        ),
        make_report(
            month=4,
            ending_balance=2001.0,
            payment_status="3",
            occupancy=1.0,
            cik="moved",
        ),
        make_report(month=6, ending_balance=0.0, valuation=8.0, occupancy=0.0, noi=4.0),
        make_report(
            month=7, ending_balance=None, valuation=8.0, occupancy=0.0, noi=4.0
        ),
    ]
    write_tables(tmp_path, loan_reports=reports, property_reports=reports)
    panel_df = runs.panel_repair(spark, str(tmp_path), str(tmp_path))
    default_cik = "0000000001"
    all_fields = "ending_balance,payment_status,valuation,occupancy,noi"
    assert [row[2:] for row in collect_sorted(panel_df)] == [
        (
            default_cik,
            True,
            None,
            None,
            None,
            0.95,
            None,
            all_fields.removesuffix(",noi"),
        ),
        (default_cik, True, 2000, "0", 7, 0.95, -3, "occupancy"),
        (default_cik, False, 1500, "0", 7, 0.95, -3, all_fields),
        ("moved", True, 1000, "3", 7, 1, -3, "ending_balance,valuation,noi"),
        ("moved", False, 500, "3", 7, 1, -3, all_fields),
        (default_cik, True, 0, "0", 8, 0, 4, ""),
        (default_cik, True, 0, "0", 8, 0, 4, "ending_balance"),
    ]
    log_df = spark.read.parquet(str(tmp_path / "repaired/repair_log.parquet"))
    assert log_df.count() == 19
    assert {
        ("a", date(2021, 1, 1), "occupancy", "95.0", "0.95", "rescaled"),
        ("a", date(2021, 1, 1), "payment_status", "b", None, "cleared"),
        ("a", date(2021, 4, 1), "ending_balance", "2001.0", "1000.0", "interpolated"),
        ("a", date(2021, 7, 1), "ending_balance", None, "0.0", "carried_forward"),
    } < set(collect_sorted(log_df))

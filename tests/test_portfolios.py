"""Test portfolio (multi-property) loans. The filings built in this module are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from loantape.operators import folding, portfolios
from loantape.operators.panels import PANEL_REPORT_COLUMNS
from loantape.operators.property_matching import match_properties
from loantape.plans.inputs import Inputs
from loantape.plans.runs import pool_reconciliation
from loantape.plans.sql import complete
from loantape.sources.scratch import materialize
from tests import plain_portfolios as plain
from tests.builders import make_asset, body, dictionary, make_df, site
from tests.support import connect, collect_sorted

NORTH = site("North", propertyAddress="1 Elm St.", valuationAmount=300)
SOUTH = site("South", propertyAddress="2 Oak St.", valuationAmount=100)
WEST = site("West")
NORTH_AND_SOUTH = NORTH + SOUTH

# Filing bodies for each trust, in filing order.
HISTORIES = {
    "layouts": [
        body(
            *[make_asset("1", 100, inner=NORTH_AND_SOUTH)] * 2,
            *(
                make_asset("2.1", 200, inner=NORTH),
                *[make_asset("2.2", 200, inner=SOUTH)] * 2,
            ),
            make_asset("3", 300, inner=site("Various")),
            *(
                make_asset("3-001", None, inner=NORTH),
                make_asset("3-002", 1, inner=SOUTH),
            ),
            make_asset("4"),
            make_asset("5", 500, inner=site("Various"), NumberProperties=5),
            *(
                make_asset("2019-1", 300, inner=NORTH),
                make_asset("2019-2", 7000, inner=SOUTH),
            ),
        )
    ],
    "changes": [
        body(make_asset("1", inner=NORTH_AND_SOUTH)),
        body(
            make_asset("1.1", month=2, inner=SOUTH),
            make_asset("1.2", month=2, inner=site("NORTH")),
        ),
        body(
            make_asset(
                "1",
                month=3,
                inner=site("North", propertyAddress="1 Elm Street") + SOUTH,
            )
        ),
        body(
            make_asset(
                "1",
                month=4,
                inner=site("Aurora", propertyAddress="1 elm street") + WEST,
            )
        ),
        body(
            make_asset("1", month=5, inner=site("Defeased") + site("Twin") * 2 + WEST)
        ),
        body(make_asset("1", month=6, inner=WEST)),
    ],
    "amended": [
        *(
            body(make_asset("1", month=month, inner=NORTH_AND_SOUTH))
            for month in (1, 1, 2)
        ),
        body(make_asset("1", month=2, inner=NORTH_AND_SOUTH)).replace("</assets>", ""),
        body(make_asset("1", 9000, 3, NORTH_AND_SOUTH)),
    ],
    "shares": [
        body(
            make_asset("1", inner=NORTH_AND_SOUTH, endingBalanceAmount=80),
            make_asset(
                "2",
                inner=NORTH + site("West", valuationAmount="9,000"),
                endingBalanceAmount=80,
            ),
        )
    ],
}


@pytest.fixture(scope="module")
def panel(spark):
    """Return a function that filters the portfolio panel to one trust in `HISTORIES`."""
    rows = [
        {"cik": cik, "entry_no": entry_no, "accession": str(entry_no), "body": text}
        for cik, texts in HISTORIES.items()
        for entry_no, text in enumerate(texts, start=1)
    ]
    records_df = folding.read_assets(
        make_df(spark, "portfolio_filings", rows), dictionary()
    )
    consolidated_df = materialize(
        folding.consolidate_loans(materialize(records_df, "records")), "folded"
    )
    loans_df = portfolios.filter_portfolio_loans(consolidated_df)
    panel_df = materialize(
        portfolios.build_portfolio_panel(loans_df, match_properties(loans_df)), "panel"
    )
    return lambda cik: panel_df.filter(F.col("cik") == cik)


def test_every_layout_yields_one_row_per_loan_with_its_properties(panel):
    columns = ("loan_id", "layout", "originalLoanAmount", "is_kept", "stated_count")
    assert collect_sorted(panel("layouts"), *columns, "properties.propertyName") == [
        ("layouts-1", "nested", 100, False, 2, ["North", "South"]),
        ("layouts-2", "parts", 200, False, 1, ["North", "South"]),
        ("layouts-2019-1", "separate", 300, False, 1, ["North"]),
        ("layouts-2019-2", "separate", 7000, False, 1, ["South"]),
        ("layouts-3", "parent", 300, True, 1, ["North", "South"]),
        ("layouts-5", "nested", 500, False, 5, ["Various"]),
    ]


def test_property_numbers_are_stable_when_name_or_address_matches(panel):
    columns = (
        "entry_no",
        "properties.property_no",
        "properties_added",
        "properties_released",
    )
    assert collect_sorted(panel("changes"), *columns) == [
        (1, [1, 2], None, None),
        (2, [2, 1], 0, 0),
        (3, [1, 2], 0, 0),
        (4, [1, 3], 1, 1),
        (5, [None, None, None, 3], 0, 1),
        (6, [3], 0, 0),
    ]


def test_applies_standard_cleaning_rules(panel):
    assert collect_sorted(panel("amended"), "accession") == [("2",), ("3",)]


def test_allocates_balance_by_valuation_or_evenly_and_records_reason(panel):
    allocations_df = portfolios.allocate_portfolio_balances(panel("shares"))
    assert collect_sorted(
        allocations_df, "allocated_balance", "allocation_basis", "bad_values.bad_value"
    ) == [
        (20, "valuation", []),
        (40, "even", []),
        (40, "even", ["9,000"]),
        (60, "valuation", []),
    ]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def inputs(request, spark, data_root, awkward_dir):
    return Inputs(
        spark, str(data_root / "sf0.01" if request.param == "sample" else awkward_dir)
    )


@pytest.fixture(scope="module")
def filings(inputs):
    """Return the assets of each valid filing, parsed without Spark."""
    connection = connect(inputs.data_dir)
    valid_filings_sql = """
        SELECT cik, entry_no, body FROM {} JOIN submissions USING (accession) WHERE reason IS NULL
    """
    rows = connection.sql(
        complete(valid_filings_sql.format("filing_outcomes"))
    ).fetchall()
    connection.sql("""
        CREATE OR REPLACE VIEW submissions AS
        SELECT cik, entry_no, entry_no::VARCHAR AS accession, body FROM portfolio_filings
    """)
    rows += connection.sql(
        complete(valid_filings_sql.format("submission_validation"))
    ).fetchall()
    return {
        (cik, entry_no): plain.parse_numbered_assets(text)
        for cik, entry_no, text in rows
    }


def test_loan_consolidation_matches_reference_implementation(inputs, filings):
    columns = ("layout", "asset_pos", "stated_count", "listed_count")
    expected = sorted(
        (*r.filing, r.loan_id, r.layout, r.head.position, r.head.count, len(r.sites))
        for r in plain.folded(filings)
    )
    assert (
        collect_sorted(inputs.folded_loans, "cik", "entry_no", "loan_id", *columns)
        == expected
    )
    assert len({row[3] for row in expected}) == 5


def test_property_matching_agrees_with_reference_and_allocations_sum_to_balance(
    inputs, filings
):
    loans_df = portfolios.filter_portfolio_loans(inputs.folded_loans)
    listings_df = materialize(match_properties(loans_df), "listings")
    histories = plain.get_portfolio_histories(plain.folded(filings))
    expected = sorted(
        row for history in histories for row in plain.assign_property_numbers(history)
    )
    assert (
        collect_sorted(
            listings_df, "cik", "entry_no", "loan_id", "listing_pos", "property_no"
        )
        == expected
    )

    panel_df = materialize(
        portfolios.build_portfolio_panel(loans_df, listings_df), "panel"
    )
    key_columns = ["loan_id", *PANEL_REPORT_COLUMNS.period]
    grouped_allocations = portfolios.allocate_portfolio_balances(panel_df).groupBy(
        *key_columns
    )
    totals_df = grouped_allocations.agg(F.round(F.sum("allocated_balance"), 2))
    assert collect_sorted(totals_df) == collect_sorted(
        panel_df, *key_columns, "endingBalanceAmount"
    )


def test_every_report_is_in_a_panel_or_has_an_exclusion_reason(
    spark, inputs, filings, tmp_path
):
    classified_reports = list(plain.classify_reports(filings))
    totals = pool_reconciliation(spark, inputs.data_dir, str(tmp_path)).collect()
    actual_counts = {
        (r.cik, r.period_end, name): r[name]
        for r in totals
        for name in portfolios.REPORT_CLASSES
    }
    assert Counter(actual_counts) == Counter(
        (r.filing[0], r.head.period[1], name) for r, name in classified_reports
    )
    assert sum(row.reports for row in totals) == len(classified_reports)
    excluded_df = spark.read.parquet(str(tmp_path / "pools/unplaced_reports.parquet"))
    assert collect_sorted(
        excluded_df, "cik", "entry_no", "loan_id", "reason"
    ) == sorted(
        (*r.filing, r.loan_id, name)
        for r, name in classified_reports
        if name not in portfolios.PANEL_CLASSES
    )

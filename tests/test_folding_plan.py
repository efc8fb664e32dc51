"""Tests for how often loan consolidation shuffles full asset records, using a synthetic filing."""

import re

from loantape.operators import folding, portfolios
from loantape.session import temporary_settings
from loantape.sources.scratch import materialize
from tests.builders import make_asset, body, dictionary, make_df
from tests.support import exchanged_columns, final_plan, collect_sorted


def test_full_records_are_shuffled_only_once_by_loan_family(spark):
    text = body(
        make_asset("1.1"),
        make_asset("1.2"),
        make_asset("2-1", 300),
        make_asset("2-2", 7000),
        make_asset("3"),
    )
    filing = {"cik": "T", "entry_no": 1, "accession": "a", "body": text}
    records_df = folding.read_assets(
        make_df(spark, "portfolio_filings", [filing]), dictionary()
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        consolidated_df = folding.consolidate_loans(materialize(records_df, "records"))
        plan_above_scan = final_plan(consolidated_df).partition("FileScan")[0]
        loans_df = portfolios.filter_portfolio_loans(
            materialize(consolidated_df, "folded")
        )
        assert len(re.findall(r"[-:] Exchange ", plan_above_scan)) == 1
        assert "listings" not in exchanged_columns(loans_df)
    assert collect_sorted(loans_df, "loan_id") == [("T-1",), ("T-2-1",), ("T-2-2",)]

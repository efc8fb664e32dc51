"""Tests for materializing parsed XML without the wrong-case tag masking pass, on synthetic filings."""

from loantape.operators import assets, folding
from loantape.plans.inputs import Inputs
from loantape.session import (
    exact_case,
    in_exact_case,
    is_case_sensitive,
    temporary_settings,
)
from loantape.sources.scratch import materialize
from tests.builders import make_asset, body, dictionary, make_df
from tests.support import final_plan, collect_sorted


def test_wrong_case_tags_are_ignored_without_extra_pass_or_session_changes(spark):
    text = body(
        make_asset(servicerName="Elm", ServicerName="Oak", EndingBalanceAmount="n/a")
    )
    malformed_text = text.replace("</propertyName>", "</propertyname>")
    submissions_df = make_df(
        spark, "accession string, body string", [("a", text), ("b", malformed_text)]
    )
    with temporary_settings(
        spark, {"spark.sql.parquet.compression.codec": "gzip"}
    ), exact_case():
        extracts_df = assets.extract_submissions(submissions_df, dictionary())
        materialized_df = materialize(extracts_df, "extracts")
        assert spark.conf.get("spark.sql.caseSensitive") == "false"
    baseline_df = assets.extract_submissions(
        materialize(submissions_df, "texts"), dictionary()
    )
    assert collect_sorted(materialized_df, "accession", "loan.servicerName") == [
        ("a", ["Elm"]),
        ("b", None),
    ]
    assert collect_sorted(materialized_df) == collect_sorted(
        baseline_df
    ) and not is_case_sensitive(spark)
    assert all(file.endswith(".gz.parquet") for file in materialized_df.inputFiles())
    with exact_case():
        exact_case_df = assets.extract_submissions(
            materialize(submissions_df, "texts"), dictionary()
        )
    assert "RLIKE(block" in final_plan(baseline_df) and "RLIKE(block" not in final_plan(
        exact_case_df
    )


def test_portfolio_assets_are_read_in_exact_case_mode(spark, awkward_dir, monkeypatch):
    def spy_read_assets(*args):
        observed_modes.add(in_exact_case())
        return original_read_assets(*args)

    original_read_assets = folding.read_assets
    observed_modes = set()
    monkeypatch.setattr(folding, "read_assets", spy_read_assets)
    assert not Inputs(
        spark, str(awkward_dir)
    ).asset_records.isEmpty() and observed_modes == {True}

"""Tests for undeclared tag detection, which prunes declared tags first. Filings are synthetic."""

from datetime import UTC, datetime

from pyspark.sql import functions as F

from loantape.functions.xml import prune_child_elements
from loantape.operators import assets, profiling
from tests.builders import make_asset, body, dictionary, make_df, site, tags
from tests.support import collect_sorted

ACCEPTED_AT = datetime(2021, 3, 11, tzinfo=UTC)


def found(spark, *texts, **sheets):
    rows = [(str(number), "T", ACCEPTED_AT, text) for number, text in enumerate(texts)]
    result = profiling.find_undeclared_tags(
        make_df(spark, "submissions", rows), dictionary(**sheets)
    )
    return collect_sorted(result, "sheet", "tag_name", "occurrences")


def test_parser_receives_only_undeclared_tags_and_loan_markers(spark, monkeypatch):
    def asset_records_spy(submissions, *names):
        parsed_bodies.extend(collect_sorted(submissions, "body"))
        return original_asset_records(submissions, *names)

    original_asset_records = assets.asset_records
    parsed_bodies = []
    monkeypatch.setattr(assets, "asset_records", asset_records_spy)
    inner = site(zone="X", propertyCity="Elm-by-Sea") + tags(
        servicerName="Elm &amp; Oak"
    )
    loan = body(
        make_asset(
            maturityDate="2030-01-01", lender="Elm", paymentStatusCode=0, inner=inner
        )
    )
    lease = body(make_asset(vehicleModel="Elm", inner=""))
    assert found(spark, loan, lease, None, "") == [
        ("loan", "lender", 1),
        ("property", "zone", 1),
    ]
    remaining_tags = tags(
        maturityDate="2030-01-01", lender="Elm", property=tags(zone="X")
    )
    assert parsed_bodies == [(body(tags(assets=remaining_tags)),)]


def test_tag_declarations_are_sheet_specific_and_case_sensitive(spark):
    inner = site(servicerName="Elm") + tags(propertyCity="Elm") + site(PropertyZip=1)
    nested = tags(note=site(zone="X")) + "<propertyCity/><property/><propertyCity/>"
    assert found(spark, body(make_asset(inner=inner), make_asset(inner=nested))) == [
        ("loan", "note", 1),
        ("loan", "propertyCity", 3),
        ("property", "PropertyZip", 1),
        ("property", "servicerName", 1),
    ]


def test_malformed_xml_in_declared_tag_still_invalidates_filing(spark):
    malformed_fragments = [
        *(tags(servicerName=text) for text in ("Elm & Oak", "\x01", "]]>", "&elm;")),
        "<servicerName>Elm</paymentStatusCode>",
        f"<!-- {site('Elm--Oak')} -->",
    ]
    assert (
        found(
            spark,
            *(
                body(make_asset(lender=1, inner=xml + site()))
                for xml in malformed_fragments
            ),
        )
        == []
    )
    invalid_tag_body = body(make_asset(inner="<1st>Elm</1st>" + site()))
    assert found(spark, invalid_tag_body, loan="1st") == []


def test_loan_detection_is_independent_of_declared_tags(spark):
    text = body(tags(assets=tags(maturityDate="", property="", lender="Elm")))
    assert found(spark, text, loan="maturityDate property") == [("loan", "lender", 1)]
    assert found(spark, text, loan="", property="") == [
        ("loan", "lender", 1),
        ("loan", "maturityDate", 1),
    ]


def test_pruning_preserves_markup_inside_cdata(spark):
    cdata_note = tags(note=f"<![CDATA[\n{site()}]]>")
    pruned = prune_child_elements(
        F.lit(cdata_note + site()), "property", ["propertyName"]
    )
    assert spark.range(1).select(pruned).first()[0] == cdata_note + tags(property="")


def test_handles_many_child_elements_and_long_values(spark):
    loan_tags = tags(modificationCode=1) * 20_000 + tags(servicerName="a-" * 50_000)
    property_tags = tags(property=tags(zone="X") * 20_000)
    assert found(spark, body(make_asset(inner=loan_tags + property_tags))) == [
        ("property", "zone", 20_000)
    ]


def test_duplicate_submission_counts_as_one_filing(spark):
    submissions = make_df(
        spark,
        "submissions",
        [("a", "T", ACCEPTED_AT, body(make_asset(lender="Elm")))] * 2,
    )
    result = profiling.find_undeclared_tags(submissions, dictionary())
    assert collect_sorted(result, "occurrences", "filings") == [(2, 1)]

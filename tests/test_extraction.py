"""Tests for parsing submission text into typed rows. All inputs, valid or corrupt, are synthetic."""

from random import Random
from xml.etree import ElementTree

import pytest

from loantape.operators import assets, faults, profiling
from loantape.session import temporary_settings
from loantape.sources.dictionary import DataDictionary
from tests import awkward
from tests.builders import make_asset, body, dictionary, make_df, site, tags
from tests.support import collect_sorted


@pytest.fixture(params=["false", "true"])
def either_case_setting(request, spark):
    with temporary_settings(spark, {"spark.sql.caseSensitive": request.param}):
        yield


def submissions(spark, texts):
    return make_df(spark, "accession string, body string", texts.items())


def extract(spark, text, sheet="loan", declared=None):
    extracts_df = assets.extract_submissions(
        submissions(spark, {"a": text}), declared or dictionary()
    )
    return assets.explode_sheet(extracts_df, sheet)


def test_each_error_sets_its_reason_and_rejects_the_whole_filing(
    spark, either_case_setting
):
    valid_asset = make_asset("9")
    cases = {
        "null": (None, "no_asset_block"),
        "cut": (body(valid_asset)[:-30], "no_asset_block"),
        "ampersand": (
            body(valid_asset, make_asset(servicerName="Mill & Yard")),
            "malformed_xml",
        ),
        "closed twice": ("<assetData/></assetData>", "malformed_xml"),
        "empty": (body(), "no_assets"),
        "wrong case": (body("<Assets/>"), "no_assets"),
        "no number": (
            body(valid_asset, make_asset(amount="abc"), make_asset(" ")),
            "missing_asset_number",
        ),
        "count": (
            body(valid_asset, make_asset(NumberProperties="1.0")),
            "bad_property_count",
        ),
        "amount": (body(valid_asset, make_asset(amount="abc")), "bad_numeric"),
        "area": (body(make_asset(inner=site(squareFeetNumber="1.0"))), "bad_numeric"),
        "loan not kept": (
            body(valid_asset, make_asset(amount="abc", NumberProperties=2)),
            None,
        ),
        "bad date": (body(make_asset(amount="NaN", maturityDate="soon")), None),
    }
    submissions_df = submissions(
        spark, {name: text for name, (text, _) in cases.items()}
    )
    rows = {
        row.accession: row
        for row in assets.extract_submissions(submissions_df, dictionary()).collect()
    }
    for name, (_, reason) in cases.items():
        assert (rows[name].reason, rows[name].loan is None) == (
            reason,
            bool(reason),
        ), name
    assert rows["amount"].detail == "unreadable originalLoanAmount 'abc' in asset 2"
    assert "Mill & Yard" in rows["ampersand"].detail


def test_all_submission_errors_are_reported_with_location_and_value(spark):
    properties_xml = site(unitsNumber=" 1.5 ") + site(unitsNumber="not the first")
    text = body(
        make_asset("1", "9,000", inner=properties_xml, NumberProperties=1),
        make_asset(" ", NumberProperties="", NumberPropertiesSecuritization=1),
        make_asset("3", "not kept", NumberPropertiesSecuritization="two"),
    )
    submissions_df = submissions(spark, {"faulty": text, "sound": body(make_asset())})
    errors_df = faults.submission_faults(submissions_df, dictionary())
    assert collect_sorted(
        errors_df, "asset_pos", "sheet", "tag_name", "bad_value", "reason"
    ) == [
        (1, "loan", "originalLoanAmount", "9,000", "bad_numeric"),
        (1, "property", "unitsNumber", "1.5", "bad_numeric"),
        (2, "loan", "NumberProperties", None, "bad_property_count"),
        (2, "loan", "assetNumber", None, "missing_asset_number"),
        (3, "loan", "NumberPropertiesSecuritization", "two", "bad_property_count"),
    ]


def test_malformed_xml_line_number_counts_line_feeds_in_full_submission(spark):
    # The asset block opens on line 3, so each fragment starts on line 4.
    expected_lines = {
        "<a>Mill & Yard</a>": 4,
        "<a>東京\r\n\r🏢\n</b>\n": 6,
        "<a>\n</b\n>": 5,
        "<a>\n&nbsp;</a>": 5,
        "<a>\n<b/>\n": 7,
        "<a\nb=c/>": 5,
        "<!-- never\nclosed": 6,
    }
    submissions_df = submissions(
        spark, {fragment: body(fragment) for fragment in expected_lines}
    )
    errors = faults.submission_faults(submissions_df, dictionary()).collect()
    assert {row.accession: row.body_line for row in errors} == expected_lines
    assert all(f"in line {row.body_line}" in row.detail for row in errors)


def test_keeps_only_single_property_loans(spark):
    text = body(
        make_asset("2"),
        make_asset("02"),
        make_asset("3", NumberProperties=0),
        make_asset("4", inner=site() * 2),
        make_asset("5", inner=site("First") + site("Second"), NumberProperties=1),
        make_asset("6", inner="<property/>", NumberPropertiesSecuritization=" +01 "),
        *(
            make_asset("7-001"),
            make_asset("7.1"),
            make_asset("8", inner=""),
            make_asset("9", amount=None),
            "<assets/>",
        ),
    )
    assert collect_sorted(
        extract(spark, text, "property"), "asset_pos", "assetNumber", "propertyName"
    ) == [
        (1, "2", "Elm Plaza"),
        (2, "02", "Elm Plaza"),
        (5, "5", "First"),
        (6, "6", None),
    ]


def test_codes_are_concatenated_in_document_order(spark):
    def make_asset_with_codes(*codes):
        return make_asset(
            inner=site() + "".join(tags(modificationCode=code) for code in codes)
        )

    loans_df = extract(
        spark,
        body(
            make_asset_with_codes(2, "", 1),
            make_asset_with_codes(98),
            make_asset_with_codes(""),
            make_asset_with_codes(),
        ),
    )
    assert [row.modificationCode for row in loans_df.collect()] == [
        "2,1",
        "98",
        None,
        None,
    ]


def test_tag_matching_is_case_sensitive_and_preserves_cdata(spark, either_case_setting):
    property_xml = site(
        "<![CDATA[<PropertyName> & <b>]]>", largestTenant="Real", LargestTenant="Decoy"
    )
    row = extract(
        spark,
        body(make_asset(inner=property_xml, ORIGINALLOANAMOUNT="bad")),
        "property",
    ).first()
    assert (row.propertyName, row.largestTenant) == ("<PropertyName> & <b>", "Real")


def test_large_submission_is_parsed_without_truncation(spark):
    filler_assets = (make_asset(number, note="x") for number in range(20_000))
    text = body(
        f"<!--{'long ' * 200_000}-->",
        *filler_assets,
        make_asset("last", ServicerName="Decoy"),
    )
    loans = extract(spark, text).select("assetNumber", "servicerName").collect()
    assert (len(loans), tuple(loans[-1])) == (20_001, ("last", None))


def test_dictionary_defines_output_columns_order_and_types(spark, tmp_path):
    path = tmp_path / "dictionary.csv"
    path.write_text(
        "sheet,row_no,variable_name,data_type\n"
        "loan,3,rate.cap,float32\nloan,1,absent,int\nloan,2,grade,letters\nnotes,1,other,int\n"
    )
    text = body(make_asset(**{"rate.cap": "0.5", "grade": "007", "dropped": "x"}))
    loans_df = extract(spark, text, declared=DataDictionary.read(spark, str(path)))
    assert loans_df.dtypes[3:] == [
        ("absent", "bigint"),
        ("grade", "string"),
        ("rate.cap", "float"),
    ]
    assert loans_df.first()[3:] == (None, "007", 0.5)


def test_dictionary_rejects_names_differing_only_in_case():
    with pytest.raises(ValueError, match="differ only in case"):
        dictionary(loan="grade Grade")


def test_conformance_profile_includes_loans_from_failed_submissions(spark):
    amounts = ("1", "NaN", "", "abc", None)
    text = body(*(make_asset(amount=amount, maturityDate="") for amount in amounts))
    data_dictionary = dictionary(loan="CIK originalLoanAmount:float", property="")
    profile_df = profiling.profile_dictionary_conformance(
        submissions(spark, {"a": text}), data_dictionary
    )
    assert collect_sorted(profile_df) == [
        ("loan", "originalLoanAmount", "float", 1, 2, 1, 1)
    ]


def read_with_element_tree(text):
    head, closing_tag, _ = text.partition("</assetData>")
    _, opening_tag, content = head.rpartition("<assetData")
    try:
        root = ElementTree.fromstring(
            opening_tag + content + closing_tag if opening_tag and closing_tag else ""
        )
    except ElementTree.ParseError:
        return

    def get_last_text(parent, tag):
        return next(
            ((e.text or "").strip() for e in reversed(parent.findall(f"{{*}}{tag}"))),
            None,
        )

    for position, element in enumerate(root.findall("{*}assets"), start=1):
        tenants = [
            get_last_text(child, "largestTenant")
            for child in element.findall("{*}property")
        ]
        yield position, get_last_text(element, "servicerName"), tenants or None


def test_parsing_matches_element_tree_on_random_input(spark, either_case_setting):
    rng = Random(5)
    texts = {f"{number:04}": awkward.random_body(rng) for number in range(1500)}
    records_df = assets.asset_records(
        submissions(spark, texts), ["servicerName"], ["largestTenant"]
    )
    expected = [
        (accession, *row)
        for accession, text in texts.items()
        for row in read_with_element_tree(text)
    ]
    columns = (
        "accession",
        "asset_pos",
        "tags.servicerName",
        "tags.property.largestTenant",
    )
    assert collect_sorted(records_df, *columns) == expected

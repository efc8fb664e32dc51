"""Test selection of eligible filings from index lines on a small, hand-checkable synthetic dataset."""

import pytest

from loantape.operators import index
from loantape.plans import extraction, selection
from tests import builders as build
from tests.builders import INDEX_HEADER, make_asset, body, entry
from tests.support import collect_sorted

VALID_BODY = body(make_asset("9"))
ASSET_WITHOUT_AMOUNT = make_asset("4", None, maturityDate="")
PRELIMINARY_BODY = body(
    make_asset("1", 100),
    make_asset("2", 200),
    make_asset("3", 300),
    ASSET_WITHOUT_AMOUNT,
)
FINAL_BODY = body(
    make_asset("1", 100),
    make_asset("02", 200),
    make_asset("3", 300),
    make_asset("3", 301),
    ASSET_WITHOUT_AMOUNT,
)

# Trust 1 is eligible from March 2. Trust 2 is missing a file, and trusts 3, 7 and 8 have no
# prospectus. Trust 4's name matches the vehicle name filter, and trust 5 has no mortgages.
# Trust 6 moves from depositor 90 to 91.
FILINGS = [
    ("a0", (1, 90), "01-15", VALID_BODY),
    ("a1", (1, 90), "03-01", PRELIMINARY_BODY),
    ("a2", (1, 90), "03-02", VALID_BODY.replace("</assets>", "")),
    ("a3", (1, 90), "03-03", FINAL_BODY),
    ("a4", (1, 90), "03-04", VALID_BODY),
    ("b1", (2, 90), "03-05", VALID_BODY),
    ("missing", (2, 90), "03-06", VALID_BODY),
    ("c1", (3, 90), "03-05", VALID_BODY),
    ("d1", (4,), "03-05", VALID_BODY),
    ("e1", (5,), "03-05", body(make_asset(inner=""))),
    ("f1", (6, 90), "03-05", VALID_BODY),
    ("f2", (6, 91), "03-06", VALID_BODY),
    ("g1", (7, 91), "03-05", VALID_BODY),
    ("h1", (8, 91), "03-05", VALID_BODY),
]


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("market")
    landed_files = []
    lines = [entry(cik, f"p{cik}", "2021-03-01", "424B2") for cik in (1, 2)]
    lines.append(entry(50, "annual", "2021-03-01", "10-K"))
    for accession, filers, month_day, text in FILINGS:
        for cik in filers:
            name = "Hartford Trust" if cik == 4 else "Elm Trust"
            lines.append(entry(cik, accession, f"2021-{month_day}", name=name))
            if accession != "missing":
                landed_files.append((f"raw/{cik:010}/{accession}.txt", len(text)))
    build.write_tables(
        data_dir,
        index_lines=build.index_rows({"2021Q1_form.idx": INDEX_HEADER + lines}),
        submissions=[
            {"accession": accession, "body": text} for accession, *_, text in FILINGS
        ],
        landed_files=landed_files,
        data_dictionary=build.dictionary_rows(),
    )
    return str(data_dir)


def test_each_funnel_stage_excludes_expected_filers(spark, market):
    assert collect_sorted(selection.selection_funnel(spark, market)) == [
        (1, "index", 29, 11, 17),
        (2, "asset_forms", 26, 10, 14),
        (3, "name_screen", 25, 9, 13),
        (4, "cmbs", 24, 8, 12),
        (5, "trusts", 10, 5, 10),
        (6, "complete", 8, 4, 8),
        (7, "eligible", 3, 1, 3),
    ]


def test_only_trust_that_changes_depositor_is_flagged_as_suspect(spark, market):
    suspect_df = selection.doubtful_depositors(spark, market)
    columns = ("cik", "num_edges", "hub_edges", "joint_filings")
    assert collect_sorted(suspect_df, *columns) == [("0000000006", 2, 3, 2)]


def test_compares_valid_pools_closest_to_prospectus_date(spark, market):
    assert collect_sorted(
        extraction.preliminary_pool_changes(spark, market).drop("cik")
    ) == [
        ("02", "added", None, 200),
        ("2", "removed", 200, None),
        ("3", "resized", 300, 301),
    ]


def test_audit_counts_all_errors_per_file(spark):
    valid_line = entry(1, "a", "2021-01-05")
    undated_line = entry(2, "b", "")
    lines = [
        valid_line,
        f"{valid_line}\r",
        entry("01", "a", "2021-01-05"),
        " ",
        undated_line,
        undated_line,
    ]
    files = {
        "2021Q1_form.idx": [
            *(f"  {line}" for line in INDEX_HEADER),
            *lines,
            entry(3, "c", "2021-02-30"),
        ],
        "2021Q2_form.idx": [*INDEX_HEADER[::-1], valid_line],
        "2021Q3_FORM.IDX": [*INDEX_HEADER, valid_line],
    }
    audit_df = index.audit_files(
        build.make_df(spark, "index_lines", build.index_rows(files))
    )
    assert collect_sorted(audit_df) == [
        ("2021Q1_form.idx", True, 11, True, 6, 2, 1, 2),
        ("2021Q2_form.idx", True, 5, False, 0, 0, 0, 0),
        ("2021Q3_FORM.IDX", False, 5, True, 1, 0, 0, 0),
    ]


def test_truncated_error_message_reports_invalid_file_count(spark):
    files = {f"{year}Q1_form.idx": ["no header"] for year in range(2000, 2025)}
    with pytest.raises(
        index.InvalidIndexFile, match="25 faulty files in all.*index_file_audit"
    ):
        index.parse_entries_strict(
            build.make_df(spark, "index_lines", build.index_rows(files))
        )

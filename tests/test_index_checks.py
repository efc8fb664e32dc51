"""Test single-pass header validation, date validation and asset filer lookup on synthetic data."""

import pytest

from loantape.operators import index
from loantape.sources.scratch import materialize
from tests.builders import INDEX_HEADER, entry, make_df, index_rows
from tests.support import collect_sorted

FILE = "2021Q1_form.idx"


def test_validation_scans_index_once(spark, monkeypatch):
    def materialize_spy(df, label):
        scans.append(set(lines_df.inputFiles()) <= set(df.inputFiles()))
        return materialize(df, label)

    rows = index_rows({FILE: [*INDEX_HEADER, entry(1, "a", "2021-01-15")]})
    lines_df = materialize(make_df(spark, "index_lines", rows), "lines")
    scans = []
    monkeypatch.setattr(index, "materialize", materialize_spy)
    index.parse_entries_strict(lines_df)
    assert sum(scans) == 1


def test_parses_only_lines_after_first_separator(spark):
    before_header = [
        entry(1, "a", "2021-01-15"),
        entry(2, "b", "2021-01-15"),
        entry(3, "c", "someday"),
    ]
    after_header = [
        None,
        "",
        " \t",
        entry(2, "d", "2021-01-16"),
        "---",
        entry(4, "", "2021-01-17"),
    ]
    rows = index_rows({FILE: [*before_header, *INDEX_HEADER, *after_header]})
    unnumbered_row = (FILE, None, entry(5, "e", "someday"))
    entries_df, filers_df = index.parse_entries_strict(
        make_df(spark, "index_lines", [*rows, *rows, unnumbered_row])
    )
    assert collect_sorted(filers_df) == [("0000000002",)]
    assert (
        collect_sorted(entries_df, "cik")
        == [(None,)] * 2 + [("0000000002",)] * 2 + [("0000000004",)] * 2
    )


def test_rejects_invalid_date_even_if_duplicated_before_header(spark):
    invalid_entry = entry(1, "a", "someday")
    rows = index_rows(
        {
            FILE: [invalid_entry, *INDEX_HEADER, invalid_entry],
            "2021Q2_form.idx": [None, ""],
        }
    )
    with pytest.raises(
        index.InvalidIndexFile, match="Q1.*unreadable date; .*Q2.*no header"
    ):
        index.parse_entries_strict(make_df(spark, "index_lines", rows))

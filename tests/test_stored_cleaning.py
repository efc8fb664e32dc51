"""Tests for cleaning stored reports using only their key columns."""

from loantape.operators import panels
from loantape.operators.cleaning import DEFAULT_REPORT_COLUMNS
from loantape.sources.scratch import materialize
from loantape.sources.tables import read_table
from tests.support import assert_same_rows, exchanged_columns


def test_stored_cleaning_shuffles_only_columns_needed_for_checks(
    spark, awkward_dir, monkeypatch
):
    def materialize_spy(df, label):
        shuffled_columns.update(exchanged_columns(df), df.columns)
        return materialize(df, label)

    table_names = ("loan_reports", "property_reports")
    shuffled_columns = set()
    reports = [
        read_table(spark, str(awkward_dir), name).drop("stored_at")
        for name in table_names
    ]
    expected = panels.clean_tables(*reports, DEFAULT_REPORT_COLUMNS)
    monkeypatch.setattr(panels, "materialize", materialize_spy)
    actual = panels.clean_tables(*reports, DEFAULT_REPORT_COLUMNS, stored=True)
    assert "loan_id" in shuffled_columns and "servicer_name" not in shuffled_columns
    for name, table in expected.items():
        assert_same_rows(
            actual[name].rows.toArrow(), table.rows.drop("is_usual").toArrow()
        )

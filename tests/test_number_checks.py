"""Test batch validation of an element's numeric fields, using synthetic malformed values."""

from itertools import product

from pyspark.sql import functions as F

from loantape.operators import assets
from loantape.sources.dictionary import Variable
from tests.builders import make_df

VARIABLES = [
    Variable("units", "int"),
    Variable("rate", "float"),
    Variable("area", "float32"),
]
SCHEMA = "units string, rate string, area string"


def test_validation_skips_cast_for_simple_numbers(spark, monkeypatch):
    monkeypatch.setattr(
        Variable, "typed", lambda _, text: F.raise_error(text).cast("double")
    )
    tags_df = make_df(spark, SCHEMA, [("12", "-.05", "300"), (None, "", "1.5")])
    invalid_df = tags_df.select(
        assets.find_invalid_numbers(F.struct(*tags_df.columns), VARIABLES)
    )
    assert [row[0] for row in invalid_df.collect()] == [[], []]


def test_batch_validation_matches_per_field_validation(spark):
    raw_values = [
        None,
        "",
        "7",
        "-1.5",
        "+2",
        "1e3",
        ".",
        "-",
        "1,000",
        "1\n",
        "1.2.3",
        "٣",
        "9" * 19,
    ]
    tags_df = make_df(spark, SCHEMA, product(raw_values, repeat=3))
    batch_check = assets.find_invalid_numbers(F.struct(*tags_df.columns), VARIABLES)[
        "tag_name"
    ]
    field_checks = (
        variable.is_unreadable(F.col(variable.name)) for variable in VARIABLES
    )
    for invalid_tags, *invalid_flags in tags_df.select(
        batch_check, *field_checks
    ).collect():
        assert invalid_tags == [
            variable.name
            for variable, is_invalid in zip(VARIABLES, invalid_flags)
            if is_invalid
        ]

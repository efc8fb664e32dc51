"""Tests for column expressions, with hand-computed results."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from loantape.functions import dates, filings, numbers, text, values
from tests.builders import make_df

MARCH_11 = date(2021, 3, 11)

TEXT_CASES = {
    values.as_int: {
        **{"7": 7, "+07": 7, "-3": -3, "9223372036854775807": 2**63 - 1},
        **dict.fromkeys(["1.0", "", "1e3", "9223372036854775808", "١٢", "7\n"]),
    },
    values.as_float: {
        **{"123456789.12": 123456789.12, ".5": 0.5, "5.": 5.0, "-1.5E+2": -150.0},
        **dict.fromkeys(["1,250", "$9", "12d", "NaN", "Infinity", "0x10", ".", ""]),
    },
    values.as_boolean: {"T": True, "true": True, "0": False, "TRUE": None, "Y": None},
    values.as_date: {
        **dict.fromkeys(
            ["03-11-2021", "2021-3-11", "3/11/2021 10:00", "20210311T23:59"], MARCH_11
        ),
        **dict.fromkeys(
            ["02-30-2021", "3-11/2021", "21-03-11", "2021", "0000-01-01", ""]
        ),
        "12-31-9999": date(9999, 12, 31),
    },
    values.as_iso_date: {"2021-03-11": MARCH_11, "2021-3-11": None, "2021-02-29": None},
    values.split_codes: {"01, 1,,1": ["01", "1"], "": [], " 98 ": ["98"]},
    filings.padded_cik: {"101": "0000000101", "123456789012": "123456789012"},
    filings.accession_of: {
        "a/text1.txt": "text1",
        "a.txt.txt": "a.txt",
        "a/b.TXT": "b.TXT",
    },
    filings.vehicle_keyword: {
        "Hartford Plaza": "FORD",
        "ford auto": "AUTO",
        "Elm Trust": None,
    },
    filings.has_cmbs_marker: {"x<propertyName>": True, "<PropertyName>": False},
    text.stripped: {" \t a b\r ": "a b", " \r": None},
    text.canonical_name: {"  Oak   Bank ": "OAK BANK", " ": None},
    text.letters_and_digits: {"Øst-Straße 7½": "øststraße7"},
    text.trigrams: {"aaaab": ["aaa", "aab"], "𝒳東京x": ["𝒳東京", "東京x"], "ab": []},
}


def evaluate_column(spark, data_type, inputs, column):
    return dict(
        make_df(spark, f"x {data_type}", zip(inputs)).select("x", column).collect()
    )


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_function(spark, function):
    expected = TEXT_CASES[function] | {None: None}
    assert evaluate_column(spark, "string", expected, function(F.col("x"))) == expected


def test_has_vehicle_keyword_matches_custom_keywords_literally(spark):
    names = ["Fleet (A) Trust", "Fleet A Trust", "Auto Trust", None]
    matches = evaluate_column(
        spark, "string", names, filings.has_vehicle_keyword("x", ["fleet (a)"])
    )
    assert list(matches.values()) == [True, False, False, False]
    assert not any(
        evaluate_column(
            spark, "string", names, filings.has_vehicle_keyword("x", [])
        ).values()
    )


def test_amount_bucket_rounds_half_to_even(spark):
    expected = {
        250.0: 200,
        350.0: 400,
        1000049.0: 1000000,
        1000051.0: 1000100,
        math.inf: None,
    }
    expected[math.nextafter(250, 251)] = 300
    assert (
        evaluate_column(spark, "double", expected, numbers.amount_bucket("x"))
        == expected
    )


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2021, 3, 11, 0, 30, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    utc_dates = evaluate_column(spark, "timestamp", timestamps, dates.utc_date("x"))
    assert list(utc_dates.values()) == [MARCH_11, date(1969, 12, 31)]

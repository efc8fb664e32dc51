"""Strict parsing of reported strings into typed values. Invalid input returns null.

A plain cast is too lenient for filings: it parses `12d` as a number and `Y` as true. Each
conversion therefore validates the format first.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loantape import rules

_INTEGER_PATTERN = r"^[+-]?\d+\z"
_DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

_YEAR_PATTERN = r"(?<y>(?!0000)\d{4})"
# M-d-yyyy or M/d/yyyy, yyyy-M-d, and yyyyMMdd.
_DATE_PATTERNS = (
    rf"(?<m>\d\d?)(?<gap>[-/])(?<d>\d\d?)\k<gap>{_YEAR_PATTERN}",
    rf"{_YEAR_PATTERN}-(?<m>\d\d?)-(?<d>\d\d?)",
    rf"{_YEAR_PATTERN}(?<m>\d\d)(?<d>\d\d)",
)


def as_string(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.when(text != "", text)


def as_int(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def as_float(text: Column) -> Column:
    """Parse a number with an optional sign, decimal point and exponent as a double."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def are_plain_numbers(
    integer_cols: Sequence[Column], decimal_cols: Sequence[Column]
) -> Column:
    """Check that every XML value is null, empty or a simple numeric literal that is safe to cast.

    Values are concatenated with NUL, which is illegal in XML, so the check needs only two regex
    matches regardless of the number of columns.
    """

    def all_match(cols: Sequence[Column], pattern: str) -> Column:
        return F.concat_ws("\0", *cols).rlike(rf"^(?:(?:{pattern})?+(?:\x00|\z))*+\z")

    return all_match(integer_cols, r"-?\d{1,18}+") & all_match(
        decimal_cols, r"-?\d*+\.\d++|-?\d++"
    )


def as_boolean(text: Column) -> Column:
    """Parse one of the accepted true or false literals as a boolean."""
    is_true = text.isin(*rules.TRUE_VALUES)
    is_false = text.isin(*rules.FALSE_VALUES)
    return F.when(is_true, True).when(is_false, False)


def as_date(text: Column) -> Column:
    """Parse a date in any format that filers use, ignoring a time after `T` or a space."""
    patterns = [rf"(?s)^{date_pattern}(?:[T ].*)?\z" for date_pattern in _DATE_PATTERNS]
    iso_dates = [
        F.when(text.rlike(p), F.regexp_replace(text, p, "${y}-${m}-${d}"))
        for p in patterns
    ]
    return F.coalesce(*iso_dates).try_cast("date")


def as_iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format."""
    return F.when(text.rlike(rf"^{_YEAR_PATTERN}-\d\d-\d\d\z"), text.try_cast("date"))


def join_codes(codes: Column) -> Column:
    """Join an array of codes with commas, preserving order and skipping empty strings."""
    return F.array_join(F.array_remove(codes, ""), ",")


def split_codes(text: Column | str) -> Column:
    """Split a comma-separated list into distinct, trimmed, non-empty codes."""
    codes = F.transform(F.split(text, ","), lambda code: F.trim(code))
    return F.array_distinct(F.array_remove(codes, ""))

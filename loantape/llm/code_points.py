"""Operate on strings as UTF-32 (four bytes per code point) using only built-in functions.

Spark locates a character in a UTF-8 string by scanning from the start. With a fixed-width encoding,
the cost of a length or substring operation does not depend on the length of the string.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def from_string(text: Column | str) -> Column:
    """Encode a string as UTF-32 code points."""
    return F.encode(text, "UTF-32")


def count(encoded: Column | str) -> Column:
    """Return the number of code points."""
    return F.shiftright(F.length(encoded), 2)


def part(encoded: Column | str, start: Column | int, length: Column | int) -> Column:
    """Return up to `length` code points from `start`, a zero-based, non-negative index."""
    return F.substring(encoded, F.lit(4 * start + 1), F.lit(4 * length))

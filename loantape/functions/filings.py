"""Column expressions for index entries: identifiers, paths, sort keys and deal type."""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from loantape import rules


def padded_cik(text: Column) -> Column:
    """Left-pad a CIK with zeros. Unlike a plain `lpad`, this does not truncate longer values."""
    return F.lpad(text, F.greatest(F.length(text), F.lit(rules.CIK_WIDTH)), "0")


def accession_of(file_name: Column | str) -> Column:
    """Extract the accession number: the last path segment without its `.txt` extension."""
    return F.regexp_replace(F.substring_index(file_name, "/", -1), r"\.txt\z", "")


def accession_year(accession: Column | str = "accession") -> Column:
    """Extract the two-digit year from an accession number, or -1 if the format does not match."""
    return F.coalesce(
        F.regexp_extract(accession, r"^\d+-(\d\d)-", 1).try_cast("int"), F.lit(-1)
    )


def raw_path(
    cik: Column | str = "cik", file_name: Column | str = "file_name"
) -> Column:
    """Build the path of a filer's copy of a filing, relative to the raw store root."""
    return F.concat(
        F.lit("raw/"), cik, F.lit("/"), F.substring_index(file_name, "/", -1)
    )


def archive_url(base_url: str, file_name: Column | str = "file_name") -> Column:
    """Build the URL of a file in the archive."""
    return F.concat(F.lit(base_url.rstrip("/") + "/"), file_name)


def index_sort_key() -> Column:
    """Build the sort key for index entries: filing date (nulls last), source file, line number."""
    return F.struct(
        F.isnull("date_filed").alias("undated"), "date_filed", "source_file", "line_no"
    )


def vehicle_keyword(
    name: Column | str, keywords: Sequence[str] = rules.VEHICLE_KEYWORDS
) -> Column:
    """Return the first of `keywords` that is a case-insensitive substring of the name, or null."""
    upper_name = F.upper(name)
    matches = [
        F.when(upper_name.contains(keyword.upper()), keyword) for keyword in keywords
    ]
    return F.coalesce(*matches, F.lit(None).cast("string"))


def has_vehicle_keyword(
    name: Column | str, keywords: Sequence[str] = rules.VEHICLE_KEYWORDS
) -> Column:
    """Check whether `vehicle_keyword` would find a match, using a single regex pass."""
    pattern = "|".join(re.escape(keyword.upper()) for keyword in keywords)
    return F.upper(name).rlike(pattern).eqNullSafe(True) if keywords else F.lit(False)


def has_cmbs_marker(
    body: Column, markers: Sequence[str] = rules.CMBS_MARKERS
) -> Column:
    """Check whether a submission contains a tag specific to commercial mortgage deals."""
    return reduce(or_, (body.contains(marker) for marker in markers), F.lit(False))

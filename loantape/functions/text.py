"""Text normalization for index fields, names and addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_CHARS = " \t\r"

# Hive-style partition directory names: the null placeholder and the characters to escape.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_PATTERN = r"""[\x01-\x1F"#%'*/:=?\[\\\]^{\x7F]"""


def stripped(text: Column) -> Column:
    """Trim spaces, tabs and carriage returns, returning null if the result is empty."""
    # Fixed-width fields are mostly padding, which `trim` removes far faster than `btrim`.
    trimmed = F.btrim(F.trim(text), F.lit(WHITESPACE_CHARS))
    # Unlike `nullif`, this evaluates the text only once when pushed down into a filter or join.
    return F.get(F.array_remove(F.array(trimmed), ""), 0)


def canonical_name(text: Column | str) -> Column:
    """Trim and uppercase a name and collapse repeated spaces, returning null if it is blank."""
    return F.nullif(F.upper(F.regexp_replace(F.trim(text), " {2,}", " ")), F.lit(""))


def letters_and_digits(text: Column | str) -> Column:
    """Lowercase a string and keep only its Unicode letters and decimal digits."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]+", "")


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams of a string, by Unicode code point."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"(?s)(?=(.{3})).")))


def words(text: Column | str) -> Column:
    """Tokenize a string into lowercase alphabetic words, preserving their order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)"))


def decode_uri_path(encoded_path: Column | str) -> Column:
    """Percent-decode all or part of a URI path, treating `+` as a literal rather than a space."""
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def encode_uri_path(path: Column | str) -> Column:
    """Percent-encode a path, preserving slashes. This is the inverse of `decode_uri_path`."""
    escaped = F.replace(F.url_encode(path), F.lit("+"), F.lit("%20"))
    return F.replace(escaped, F.lit("%2F"), F.lit("/"))


def escape_partition_value(value: Column | str) -> Column:
    """Escape a string for use in a Hive-style partition directory name."""

    def escape_char(char: Column) -> Column:
        encoded_char = F.concat(F.lit("%"), F.hex(char))
        return F.when(char.rlike(_PARTITION_ESCAPE_PATTERN), encoded_char).otherwise(
            char
        )

    text = F.col(value) if isinstance(value, str) else value
    escaped = F.array_join(F.transform(F.split(text, ""), escape_char), "")
    partition_value = F.when(text.rlike(_PARTITION_ESCAPE_PATTERN), escaped).otherwise(
        text
    )
    return F.when(F.length(text) > 0, partition_value).otherwise(
        _HIVE_DEFAULT_PARTITION
    )


def unescape_partition_value(escaped: Column) -> Column:
    """Invert `escape_partition_value`. Empty strings round-trip to null."""
    return F.when(escaped != _HIVE_DEFAULT_PARTITION, decode_uri_path(escaped))

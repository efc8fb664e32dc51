"""Column expressions and row helpers shared by all corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantape.operators.skew import first_per_key
from loantape.sources.waves import (
    addressable,
    file_path,
    row_index,
    filter_by_positions,
)

# A word is a run of characters other than ASCII whitespace, consistent with `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MAX_DOC_ID = 2**63 - 1

# Composite key that identifies a document. Neither column is ever null.
DOCUMENT_KEY = ["doc_order", "text_hash"]


def text_or_empty(column_name: str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def doc_id() -> Column:
    """Return the `doc_id` column cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def doc_order() -> Column:
    """Return `doc_id` as a sort key that orders null IDs last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID)).alias(
        "doc_order"
    )


def text_hash() -> Column:
    """Return a hash of the text, used to distinguish rows that share a `doc_id`."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def split_words(text: Column) -> Column:
    """Split text into an array of words, preserving order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often `body` references it."""
    return F.transform(F.array(value), body)[0]


def wrap_row(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest all input columns in a `row` struct to avoid name collisions with temporary columns."""
    return df.select(F.struct("*").alias("row"), *columns)


def unwrap_row(df: DataFrame, *result_columns: str) -> DataFrame:
    """Flatten the `row` struct and append `result_columns`, replacing fields of the same name."""
    original_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in original_columns), *result_columns
    )


def filter_documents_by_keys(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one document for each matching `doc_id` and `text_hash` in `keys_df`.

    The text is never shuffled: keys are resolved to file and row positions, which then filter the
    table scan. Among duplicate rows, the first in storage order is retained.
    """
    keyed_df = addressable(wrap_row(documents, doc_order(), text_hash(), doc_id()))
    positions_df = keyed_df.select(*DOCUMENT_KEY, "doc_id", file_path(), row_index())
    deduped_df = first_per_key(
        positions_df, DOCUMENT_KEY, [F.asc_nulls_last("doc_id"), "_file", "_row"]
    )
    matched_df = deduped_df.join(
        keys_df.select(doc_order(), "text_hash"), DOCUMENT_KEY, "left_semi"
    )
    return unwrap_row(filter_by_positions(keyed_df.select("row"), matched_df))

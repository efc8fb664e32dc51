"""Remove the lines that repeat an earlier line, or nearly do. Built-in functions only."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantape.llm.edit_join import earlier_matches
from loantape.llm.rows import (
    DOCUMENT_KEY,
    MAX_DOC_ID,
    WORD_PATTERN,
    doc_order,
    text_hash,
    unwrap_row,
    text_or_empty,
    wrap_row,
)
from loantape.llm.runtime import store, stored_result
from loantape.operators.barrier import select_with_barrier

Normalizer = Callable[[Column], Column]


def without_numbers(line: Column) -> Column:
    """A normalizer that makes copies of all lines that differ only in dates, counts or prices."""
    return F.regexp_replace(line, r"\d+", "0")


def deduplicate_lines(
    documents: DataFrame,
    max_edits: int = 2,
    normalize: Normalizer | None = None,
    chars_per_edit: int = 0,
) -> DataFrame:
    """Take from `text` each line within `max_edits` of an earlier one, by `doc_id` and then place.

    The shorter of the two must also have `chars_per_edit` characters for each edit. So a long line
    may differ by a whole word, while a very short one goes only if it is an exact copy.

    The earlier line may be in the same document, and may be removed itself. Lines without a word
    always stay. Lines are compared after `normalize`, but stay as they were written. Every row is
    returned, with these columns:

    - `n_lines`: its lines with a word.
    - `n_copies`: those removed as equal to an earlier line.
    - `n_near_copies`: those removed as only close to an earlier line.
    - `near_copies`: for each of these, its `line_no` from 0, one earlier line that it is close to
      as `of_doc_id` and `of_line_no`, and their `distance`.

    A null text becomes the empty one. Rows equal in id and text do not remove each other's lines.
    """
    new_lines = _new_lines(
        documents, max_edits, chars_per_edit, normalize or (lambda line: line)
    )
    rows = wrap_row(documents, doc_order(), text_hash()).join(
        new_lines, DOCUMENT_KEY, "left"
    )
    rows = select_with_barrier(
        rows,
        ["row"],
        lines=F.split(text_or_empty("row.text"), "\n"),
        new=F.coalesce("new", F.array()),
        near=F.sort_array(F.coalesce("near", F.array())),
    )
    blank = F.array_compact(
        F.transform("lines", lambda line, i: F.when(~line.rlike(WORD_PATTERN), i))
    )
    rows = select_with_barrier(rows, rows.columns, blank=blank)
    staying = F.sort_array(F.concat("blank", F.array_except("new", "near.line_no")))
    worded = (F.size("lines") - F.size("blank")).cast("long")
    results = {
        "text": F.concat_ws("\n", F.transform(staying, lambda i: F.col("lines")[i])),
        "n_lines": worded,
        "n_copies": worded - F.size("new"),
        "n_near_copies": F.size("near").cast("long"),
        "near_copies": F.col("near"),
    }
    return unwrap_row(rows.withColumns(results), *results)


@stored_result
def _new_lines(
    documents: DataFrame, max_edits: int, chars_per_edit: int, normalize: Normalizer
) -> DataFrame:
    """Per document, the numbers of its `new` lines, and the `near` copies among these.

    Copies of a line are reduced to its first place before the join sees them.
    """
    lines = documents.select(
        doc_order(), text_hash(), text_or_empty().alias("text")
    ).select(
        *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    distinct = store(
        lines.filter(F.col("line").rlike(WORD_PATTERN))
        .groupBy(normalize(F.col("line")).alias("line"))
        .agg(F.min(F.struct(*DOCUMENT_KEY, "line_no")).alias("place"))
        .orderBy("place")
        .withColumn("line_id", F.monotonically_increasing_id()),
        "lines",
    )
    places = distinct.select("line_id", "place")
    originals = places.toDF("other_line_id", "original")
    matches = earlier_matches(distinct, max_edits, chars_per_edit).join(
        originals, "other_line_id"
    )
    near_copy = F.struct(
        "place.line_no",
        F.nullif("original.doc_order", F.lit(MAX_DOC_ID)).alias("of_doc_id"),
        F.col("original.line_no").alias("of_line_no"),
        "distance",
    )
    return (
        places.join(matches, "line_id", "left")
        .groupBy(*(f"place.{name}" for name in DOCUMENT_KEY))
        .agg(
            F.collect_list("place.line_no").alias("new"),
            F.collect_list(F.when(F.isnotnull("distance"), near_copy)).alias("near"),
        )
    )

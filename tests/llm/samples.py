"""Small test corpora. All texts, including the spam, are synthetic."""

import os
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession

# Extra columns whose names collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "identity",
    "key",
    "size",
    "score",
    "length",
    "lines",
    "words",
    "place",
    "copies",
    "statistics",
    "fingerprint",
    "text_hash",
    "_place",
    "_key",
    "col",
    "a.b",
    "Shard",
    "kept",
    "n_tokens",
    "n_lines",
)
SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    | dict.fromkeys(CONFLICTING_COLUMNS, pa.string())
)

_SYLLABLES = [
    *("an", "ber", "cho", "del", "en", "fu", "gar", "hi", "is", "jo", "ka", "lin"),
    *("mo", "nu", "or", "pé", "qui", "ra", "sto", "tü", "ul", "ve", "wo", "zy"),
]

# Text fragments whose boundaries are common sources of tokenizer bugs.
_EDGE_CASE_FRAGMENTS = [
    *"  \n\t\r\x85\xa0\u2028\x1c'aasStTéÉİΣ東🏢1٢.!-=_<|\x00\u0301\u0338",
    *(
        "'re",
        "'LL",
        " the",
        "ing",
        "aaaaa",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|endof",
    ),
]
EDGE_CASE_TEXTS = st.lists(
    st.text()
    | st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS), max_size=40).map("".join)
)


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def make_prose(seed: int, n_sentences: int = 8) -> str:
    rng = Random(seed)

    def make_sentence() -> str:
        words = (
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(12)
        )
        return " ".join(words).capitalize() + "." + rng.choice("  \n")

    return "".join(make_sentence() for _ in range(n_sentences)).strip()


def make_spam(seed: int) -> str:
    return " ".join(f"{word.upper()}!!$$" for word in make_prose(seed).split())


def table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from (doc_id, text[, source]) rows, adding all conflicting columns."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, "extra")
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) | extra_columns for row in rows], SCHEMA
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(table(rows))


EDGE_CASE_DOCS = [
    (1, make_prose(1)),
    (2, make_prose(1)),
    (3, make_prose(1).encode().upper().decode()),
    (4, make_prose(1).upper()),
    (5, None),
    (6, ""),
    (7, " \t\n\n\x0b\x0c\r"),
    *[(8, make_prose(8))] * 2,
    (9, make_prose(9)),
    (9, make_prose(10)),
    (None, make_prose(8)),
    (None, make_prose(11)),
    (-12, "one two"),
    (2**40, f"{make_prose(9)}\n\n{make_prose(13, 3000)}\n{make_prose(9)}"),
    (14, "ΟΔΟΣ İi ǅ é ́x 東京🏢  \x85\x1c\x00 it's  <|endoftext|> 12345  \n x"),
    (15, "x" * 3000),
]

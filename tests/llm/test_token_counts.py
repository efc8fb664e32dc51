"""Tests for token counting, using the `tokenizers` library as the reference."""

from collections import Counter
from itertools import batched
from random import Random
from string import ascii_lowercase
from time import thread_time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from tokenizers import Tokenizer

from loantape.llm.token_counts import TokenCounter, count_tokens
from tests.llm.samples import EDGE_CASE_DOCS, EDGE_CASE_TEXTS, documents, tokenizer_file

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(str(tokenizer_file(BYTE_TOKENIZER_FILE)))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def count():
    counter = TokenCounter(tokenizer_file(BYTE_TOKENIZER_FILE))
    return lambda texts: counter.count(pa.array(texts, pa.binary())).tolist()


@settings(deadline=None, max_examples=200)
@given(EDGE_CASE_TEXTS)
def test_counts_match_reference_tokenizer(count, library, texts):
    assert count(texts) == list(map(library, texts))


def test_counts_match_reference_tokenizer_across_unicode(count, library):
    code_points = Random(1).sample([*range(0xD800), *range(0xE000, 0x34000)], 20_000)
    texts = [
        "".join(f" th{chr(code_point)}'s" for code_point in batch)
        for batch in batched(code_points, 50)
    ]
    assert count(texts) == list(map(library, texts))


@pytest.mark.parametrize("letters, seconds", [(10_000, 1), (200_000, 15)])
def test_counts_very_long_word_correctly_within_time_limit(
    count, library, letters, seconds
):
    word = "".join(Random(letters).choices(ascii_lowercase, k=letters))
    start = thread_time()
    assert count([word]) == [library(word)] and thread_time() - start < seconds


def test_counts_edge_case_rows_and_preserves_extra_columns(spark, library):
    counts_df = count_tokens(
        documents(spark, EDGE_CASE_DOCS), tokenizer_file(BYTE_TOKENIZER_FILE)
    )
    actual = Counter(
        map(tuple, counts_df.select("doc_id", "n_tokens", "row").collect())
    )
    assert actual == Counter(
        (doc_id, library(text), "extra") for doc_id, text in EDGE_CASE_DOCS
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        TokenCounter(tokenizer_file("word_bpe_49k.json"))

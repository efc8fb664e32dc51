"""Tests for histogram-based packing plans and the lossless round trip from texts to sequences."""

from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loantape.llm import packing, token_ids
from loantape.llm.packing_plan import (
    enumerate_exact_combinations,
    fit_repeat_counts,
    plan_layouts,
)
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    tokenizer_file,
)

WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def fill_rate(histogram, window, **options):
    layouts = plan_layouts(histogram, window, **options)
    packed = Counter()
    for lengths, repeats in layouts:
        assert sum(lengths) <= window and repeats > 0
        packed.update(
            {length: count * repeats for length, count in Counter(lengths).items()}
        )
    assert packed == histogram
    capacity = window * sum(layout.repeats for layout in layouts)
    return sum(length * count for length, count in histogram.items()) / (capacity or 1)


def test_enumerates_each_exact_combination_once():
    sizes = [1, 2, 3, 5, 8, 12]
    expected = [
        c for c in combinations_with_replacement([0, *sizes], 4) if sum(c) == 12
    ]
    assert (
        sorted(map(tuple, enumerate_exact_combinations(np.array(sizes), 12, 4)))
        == expected
    )


@pytest.mark.parametrize("seed", range(4))
def test_repeat_counts_are_a_least_squares_optimum(seed):
    demand = np.append(0, np.random.default_rng(seed).integers(1, 1000, 24)).astype(
        float
    )
    combinations = enumerate_exact_combinations(np.arange(1, 25), 24, 3)
    repeats = fit_repeat_counts(combinations, demand)
    packing_matrix = np.stack(
        [np.bincount(c[c > 0], minlength=25) for c in combinations], axis=1
    )
    neg_gradient = packing_matrix.T @ (demand - packing_matrix @ repeats)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-5
        and abs(neg_gradient[repeats > 0]).max() < 1e-5
    )


@settings(deadline=None, max_examples=60)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 10**12)), st.integers(1, 4))
def test_any_histogram_is_packed_exactly(histogram, depth):
    fill_rate(histogram, 50, depth=depth, classes=16)


@pytest.mark.parametrize("typical", [60, 300, 600])
def test_fill_rate_is_high_even_when_chunks_are_too_short_for_packing_depth(typical):
    lengths = (
        np.random.default_rng(1).lognormal(np.log(typical), 0.8, 100_000).astype(int)
    )
    assert fill_rate(Counter((lengths % 2048 + 1).tolist()), 2048) > 0.99


@pytest.fixture(scope="module", params=[WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def assert_library_ids(request):
    tokenizer_json = tokenizer_file(request.param).read_text(encoding="utf-8")
    encoder = token_ids.worker_encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert isinstance(encoder, token_ids.WordEncoder) == (
        request.param == WORD_TOKENIZER_FILE
    )

    def assert_ids_match(texts):
        for text, ids in zip(
            texts, encoder.ids(pa.array(texts, pa.binary())), strict=True
        ):
            expected = tokenizer.encode(text, add_special_tokens=False).ids
            assert (
                np.frombuffer(ids.as_py(), token_ids.TOKEN_ID_DTYPE).tolist()
                == expected
            ), text

    return assert_ids_match


@settings(deadline=None)
@given(EDGE_CASE_TEXTS)
def test_token_ids_match_reference_tokenizer(assert_library_ids, texts):
    assert_library_ids(texts)


def test_normalization_matches_reference_tokenizer_through_cyrillic(assert_library_ids):
    assert_library_ids(
        [f"{char} Th{char}{char}n a{char}." for char in map(chr, range(0x530))]
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [*EDGE_CASE_DOCS, *((100 + n, make_prose(n, n % 9)) for n in range(150))]
    window = 256
    chunks_df = packing.chunk_documents(
        documents(spark, rows), tokenizer_file(WORD_TOKENIZER_FILE), window, end_id=1
    )
    assigned_df = packing.assign_chunks_to_sequences(chunks_df, window)
    rows_by_id = {
        row.sequence_id: row
        for row in packing.build_sequences(assigned_df, window, 7).collect()
    }
    sequences = {
        n: np.frombuffer(row.ids, "<u4").tolist() for n, row in rows_by_id.items()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_id, row in rows_by_id.items():
        assert sequences[sequence_id][sum(row.lengths) :] == [7] * (
            window - sum(row.lengths)
        )

    tokenizer = Tokenizer.from_file(str(tokenizer_file(WORD_TOKENIZER_FILE)))
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        starts = range(0, len(ids), window)
        expected.update(
            (doc_id, len(ids), start, *ids[start : start + window]) for start in starts
        )
    assert expected == Counter(
        (
            c.doc_id,
            c.doc_tokens,
            c.start,
            *sequences[c.sequence_id][c.offset : c.offset + c.length],
        )
        for c in assigned_df.collect()
    )
    assert sum(sum(row.lengths) for row in rows_by_id.values()) > 0.97 * window * len(
        rows_by_id
    )


def test_rejects_chunk_longer_than_window(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        packing.assign_chunks_to_sequences(
            spark.sql("SELECT 1 doc_id, 0 start, 9 length"), window=8
        )

"""Tests for suffix arrays, anchors and repeated passage removal, against brute force."""

from collections import Counter
from itertools import pairwise
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loantape.llm import ragged
from loantape.llm.anchors import find_anchor_spans
from loantape.llm.spans import merge_spans, remove_spans_from_text
from loantape.llm.suffix_array import (
    build_lcp_array,
    merge_sorted_runs,
    build_suffix_array,
)
from loantape.llm.suffix_dedup import remove_repeated_passages
from tests.llm.brute_force import deduplicate_passages
from tests.llm.samples import EDGE_CASE_DOCS, documents, make_prose

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9]), max_size=60
).map(b"".join)


@settings(deadline=None)
@given(REPETITIVE_BYTES, st.integers(5, 60))
def test_suffix_and_lcp_arrays_match_brute_force(data, depth):
    text = np.frombuffer(data, np.uint8)
    padded = data + bytes(depth)
    suffix_array = build_suffix_array(text, depth)
    prefixes = [padded[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(data))) and prefixes == sorted(
        prefixes
    )
    expected = [len(commonprefix(pair)) for pair in pairwise([b"", *prefixes])]
    assert build_lcp_array(text, suffix_array, depth).tolist() == expected


@settings(deadline=None)
@given(st.lists(st.lists(st.binary(min_size=2, max_size=2)).map(sorted), min_size=1))
def test_merge_sorted_runs_matches_stable_argsort(runs):
    keys = np.array([key for run in runs for key in run], "S2")
    order = merge_sorted_runs(keys, ragged.lengths_to_bounds(list(map(len, runs))))
    assert order.tolist() == np.argsort(keys, kind="stable").tolist()


@pytest.mark.parametrize("window", [8, 9, 21, 50])
def test_equal_windows_have_equal_anchors_regardless_of_offset(window):
    long_text = make_prose(1, 1200).encode()
    texts = [
        b"short",
        long_text,
        b"",
        b"x" * 90,
        long_text[777:],
        long_text[:window],
        b"x" * window,
    ]
    data, bounds = ragged.from_binary(pa.array(texts))
    anchors, covered = {}, []
    for text_index, start, end, anchor in zip(*find_anchor_spans(data, bounds, window)):
        for offset in range(start, end):
            assert (
                anchors.setdefault(data[offset : offset + window].tobytes(), anchor)
                == anchor
            )
            covered.append((text_index, offset - bounds[text_index]))
    assert covered == [
        (n, i) for n, t in enumerate(texts) for i in range(len(t) - window + 1)
    ]


@pytest.mark.parametrize("window, sizes", [(50, ()), (21, (3000, 2))])
def test_passage_removal_matches_brute_force_including_multi_pass_merge(
    spark, window, sizes
):
    rng = Random(window)
    shared_passage = make_prose(30, 3)

    def make_text_with_excerpt(seed: int) -> str:
        start = rng.randrange(60)
        return (
            make_prose(seed, 1)
            + shared_passage[start : start + rng.randrange(200)]
            + make_prose(seed % 7, 1)
        )

    boundary_rows = [
        (20, "#" + "é" * 25),
        (21, "é" * 25 + "#"),
        (22, "é" * 24 + "è"),
        (23, "x" * 49),
    ]
    boundary_rows += [(24, "é" * 26), (25, "é" * 25 + "è")]
    rows = [
        *EDGE_CASE_DOCS,
        *boundary_rows,
        *((1000 - n, make_text_with_excerpt(n)) for n in range(300)),
    ]
    actual = remove_repeated_passages(documents(spark, rows), window, *sizes).collect()
    expected = deduplicate_passages(rows, window)
    assert Counter((row.doc_id, bytes(row.kept), *row.spans) for row in actual) == (
        Counter((doc_id, kept_bytes, *spans) for doc_id, spans, kept_bytes in expected)
    )
    # Document 25 keeps only the second byte of its last character, so its text is empty.
    texts = {row.doc_id: row.text for row in actual if row.text_hash == "extra"}
    assert [texts[doc_id] for doc_id in (1, 5, 21, 25)] == [make_prose(1), "", "#", ""]


def test_removes_whole_character_when_span_overlaps_any_of_its_bytes(spark):
    def remove_spans(starts, ends):
        spans = merge_spans(F.lit(starts), F.lit(ends))
        return remove_spans_from_text(F.lit("a🏢b東é".encode()), spans)

    cases = [
        ([4], [6]),
        ([0], [2]),
        ([2, 4], [3, 5]),
        ([1, 5, 5], [5, 6, 7]),
        ([10], [11]),
    ]
    actual = spark.range(1).select(*(remove_spans(*case) for case in cases)).first()
    assert actual == ("a東é", "b東é", "ab東é", "aé", "a🏢b東")

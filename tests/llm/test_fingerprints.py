"""Test weighted fingerprints and block tables against brute force. All texts are synthetic."""

from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from pyspark.sql import functions as F

from loantape.llm import block_tables
from loantape.llm.block_tables import (
    BlockTables,
    find_near_fingerprint_pairs,
    with_neighbor_stats,
)
from loantape.llm.fingerprints import (
    to_hex,
    fingerprints_of,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.builders import make_df
from tests.llm.brute_force import weighted_fingerprint
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
)
from tests.support import collect_sorted


def make_clustered_fingerprints(seed: int) -> list[int]:
    """Generate fingerprints clustered around a few centers, with duplicates and mixed signs."""
    rng = Random(seed)
    centers = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(3))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), n % 6)) for n in range(900)
    )
    return [
        ((rng.choice(centers) ^ mask) + 2**63) % 2**64 - 2**63 for mask in flip_masks
    ]


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


@settings(deadline=None, max_examples=100)
@given(EDGE_CASE_TEXTS)
def test_batch_fingerprints_match_brute_force(texts):
    actual = fingerprints_of(pa.array(texts, pa.binary())).to_pylist()
    assert [value % 2**64 for value in actual] == list(map(weighted_fingerprint, texts))


def test_fingerprints_edge_case_docs_in_full_and_preserves_columns(spark):
    fingerprinted_df = with_fingerprints(documents(spark, EDGE_CASE_DOCS))
    actual = Counter(
        map(
            tuple,
            fingerprinted_df.select("doc_id", to_hex("fingerprint"), "row").collect(),
        )
    )
    assert actual == Counter(
        (doc_id, f"{weighted_fingerprint(text):016x}", "extra")
        for doc_id, text in EDGE_CASE_DOCS
    )
    assert sorted(fingerprinted_df.columns) == sorted(SCHEMA.names)


def test_similarity_decreases_as_more_text_is_replaced(spark):
    def make_variant(seed: int, n_replaced: int) -> str:
        return " ".join(
            make_prose(seed * 100 + n + 50 * (n < n_replaced), 1) for n in range(30)
        )

    rows = [
        (n, make_variant(seed, 0), make_variant(seed, n))
        for seed in range(40)
        for n in (0, 1, 10, 30)
    ]
    pairs_df = with_fingerprints(
        make_df(spark, "replaced int, a string, b string", rows), x="a", y="b"
    )
    means = dict(
        pairs_df.groupBy("replaced")
        .agg(F.avg(fingerprint_similarity("x", "y")))
        .collect()
    )
    assert (
        means[0] == 1 > means[1] > 0.9 > 0.8 > means[10] > 0.7 > 0.6 > means[30] > 0.45
    )


@pytest.mark.parametrize(
    "tables", [BlockTables(), BlockTables(0, 1), BlockTables(6, 1)]
)
def test_block_tables_find_each_near_pair_once_including_in_tiled_buckets(
    spark, monkeypatch, tables
):
    monkeypatch.setattr(block_tables, "TILE", 16)
    fingerprints = make_clustered_fingerprints(1)
    df = make_df(
        spark, "fingerprint bigint", [(value,) for value in [*fingerprints, None]]
    )
    pairs = combinations(sorted(set(fingerprints)), 2)
    expected = [pair for pair in pairs if distance(*pair) <= tables.radius]
    assert collect_sorted(find_near_fingerprint_pairs(df, tables)) == expected


def test_neighbor_stats_report_neighbor_count_and_min_doc_id(spark):
    rows = [
        *enumerate(make_clustered_fingerprints(2)),
        (None, 0),
        *[(None, 0xF0F0F0F0)] * 2,
    ]
    expected = Counter([(5, None, None, None)])
    for doc_id, fingerprint in rows:
        neighbor_ids = [n for n, other in rows if distance(fingerprint, other) <= 3]
        min_id = min((n for n in neighbor_ids if n is not None), default=None)
        expected[doc_id, fingerprint, len(neighbor_ids) - 1, min_id] += 1
    df = make_df(
        spark, "doc_id bigint, fingerprint bigint, n_near string", [*rows, (5, None)]
    )
    assert Counter(map(tuple, with_neighbor_stats(df).collect())) == expected


def test_empty_input_produces_no_neighbor_stats(spark):
    assert with_neighbor_stats(with_fingerprints(documents(spark, []))).collect() == []

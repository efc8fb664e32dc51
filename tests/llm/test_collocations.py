"""Test quotient filters and phrase ranking against brute force. All texts are synthetic."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loantape.llm import collocations, phrase_counts
from loantape.llm.collocations import find_collocations
from loantape.llm.quotient_filter import ShardedQuotientFilters, KeyCodec, count_keys
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_DOCS, documents
from tests.support import collect_sorted


def corpus(spark, rows):
    """Build a DataFrame from (language, text) rows, adding all conflicting columns."""
    rows_with_ids = ((n % 7, text, lang) for n, (lang, text) in enumerate(rows))
    return documents(spark, rows_with_ids).withColumnRenamed("source", "lang")


def make_random_corpus(seed: int) -> list[tuple]:
    rng = Random(seed)
    fragments = ["a ", "B ", "b\t", "é ", "É ", "new york ", "🏢 x y z "] * 3
    fragments += ".,;:!?\n\r\x0b\x0c-\xa0"
    langs = ["en", "en", "fr", "", None, "und"]
    return [
        (rng.choice(langs), "".join(rng.choices(fragments, k=n % 90)))
        for n in range(300)
    ]


@settings(deadline=None, max_examples=150)
@given(st.integers(2, 6), st.integers(1, 40), st.integers(0, 9), st.integers(0))
def test_merged_filters_preserve_all_phrases_and_counts(
    n_words, id_bits, shard_bits, seed
):
    rng = np.random.default_rng(seed)
    codec = KeyCodec(n_words, id_bits)
    filters = ShardedQuotientFilters(codec, shard_bits)
    shards = defaultdict(list)
    ids = rng.choice(
        [0, 2**id_bits - 1, *rng.integers(2**id_bits, size=2)], (3, n_words, 200)
    )
    for block in ids:
        for shard, data in filters.split(count_keys(codec.encode(block))):
            shards[shard].append(data)
    actual = []
    for shard, shard_filters in shards.items():
        keys, counts = filters.merge(shard, shard_filters)
        actual += zip(map(tuple, codec.decode(keys).T.tolist()), counts.tolist())
    assert sorted(actual) == sorted(
        Counter(map(tuple, np.hstack(ids).T.tolist())).items()
    )


def test_keys_with_same_first_lane_are_counted_separately():
    keys, counts = count_keys(
        np.array([[5, 5, 5, 5, 1], [2, 1, 2, 1, 2]], np.uint64), 2 ** np.arange(5)
    )
    assert (keys.tolist(), counts.tolist()) == ([[1, 5, 5], [2, 1, 2]], [16, 10, 5])


def test_filters_are_smaller_than_raw_keys_and_shard_sequential_ids_evenly():
    codec = KeyCodec(2, 16)
    key_counts = count_keys(codec.encode(np.divmod(np.arange(2**16), 256)))
    sizes = [
        len(data) for _, data in ShardedQuotientFilters(codec, 3).split(key_counts)
    ]
    assert sum(sizes) < 2.6 * 2**16 and max(sizes) < 1.1 * min(sizes)


@pytest.mark.parametrize("min_count, max_words, top", [(5, 4, 40), (1, 5, 100_000)])
def test_ranking_matches_brute_force(spark, min_count, max_words, top):
    rows = [
        *make_random_corpus(1),
        *(("odd", text) for _, text in EDGE_CASE_DOCS),
        ("rare", "said once"),
    ]
    actual = collect_sorted(
        find_collocations(corpus(spark, rows), min_count, max_words, top=top)
    )
    assert actual == brute_force.collocations(rows, min_count, max_words, top) != []


def test_multi_pass_filter_merge_preserves_ranking(spark, monkeypatch):
    monkeypatch.setattr(phrase_counts, "SHARD_WORDS", 300)
    monkeypatch.setattr(phrase_counts, "BITS_PER_PASS", 2)
    actual = collect_sorted(
        find_collocations(
            corpus(spark, make_random_corpus(2)).repartition(20), min_count=3
        )
    )
    assert actual == brute_force.collocations(make_random_corpus(2), 3, 4, 2000)


def test_counts_phrase_across_blocks_and_in_texts_larger_than_a_block(spark):
    repeats = phrase_counts.BLOCK_BYTES // 4
    text = F.repeat(
        F.lit("Ho hum, "), F.when(F.col("id") == 2, repeats).otherwise(repeats // 4)
    )
    df = spark.range(5, numPartitions=1).select(
        text.alias("text"), F.lit("en").alias("lang")
    )
    count = 2 * repeats
    expected = ("en", 1, "ho hum", count, count, count, 2 * count, 1_000_000)
    assert collect_sorted(find_collocations(df)) == [expected]


def test_nested_phrase_threshold_is_inclusive_at_80_percent(spark):
    rows = [("en", "a b c. " * 8 + "a b. " * 2), ("fr", "a b c. " * 8 + "a b. " * 3)]
    assert collect_sorted(find_collocations(corpus(spark, rows), min_count=8)) == [
        ("en", 1, "a b c", 8, 10, 8, 28, 888_888),
        ("fr", 1, "a b", 11, 11, 11, 30, 1_000_000),
        ("fr", 2, "a b c", 8, 11, 8, 30, 842_105),
    ]


def test_scores_are_exact_when_products_exceed_64_bits(spark, monkeypatch):
    def count_phrases_scaled(*args):
        languages, *count_dfs = phrase_counts.count_phrases(*args)
        scaled_dfs = (
            df.withColumn("count", F.col("count") * 2**61) for df in count_dfs
        )
        return phrase_counts.PhraseCounts(languages, *scaled_dfs)

    monkeypatch.setattr(collocations, "count_phrases", count_phrases_scaled)
    result_df = find_collocations(
        corpus(spark, [("en", "a b c. a b c. a b")]), min_count=2
    )
    assert collect_sorted(result_df, "phrase", "score") == [
        ("a b", 1_000_000),
        ("a b c", 800_000),
    ]


def test_texts_without_words_produce_no_phrases(spark):
    assert find_collocations(
        corpus(spark, [(None, None), ("en", " .\n")]), min_count=1
    ).isEmpty()

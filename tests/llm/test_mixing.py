"""Test per-source targets, epochs and weighted sampling in data mixing."""

from collections import Counter
from dataclasses import replace
from itertools import groupby
from math import log
from random import Random

import pytest
from pyspark.sql import functions as F

from loantape.llm.mixing import MixConfig, mix_documents, plan_mix
from loantape.llm.queries import default_mix_config
from tests.llm.samples import EDGE_CASE_DOCS, SCHEMA, documents


def test_shortfall_from_capped_sources_is_redistributed_iteratively(spark):
    # Of 1,800 words, "B" is capped at 20 and "a" at 200. That pushes "é" above its cap of 500.
    doc_counts = {"B": 1, "a": 10, "é": 25, "🏢": 54, None: 30}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [(n, "word " * 10, source) for n, source in enumerate(sources)]
    plan = plan_mix(
        documents(spark, [*rows, (-1, None, "a")]), default_mix_config()
    ).collect()
    expected_targets = {"B": 20, "a": 200, "é": 500, "🏢": 810, None: 270}
    expected_copies = {"B": {2}, "a": {2}, "é": {2}, "🏢": {1, 2}, None: {0, 1}}
    for source, count in doc_counts.items():
        source_rows = [row for row in plan if row.source == source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (10 * count, expected_targets[source])
        }
        assert sum(row.taken for row in source_rows) == expected_targets[source]
        assert {row.copies for row in source_rows} == expected_copies[source]


def test_sampled_word_counts_match_sort_and_prefix_sum(spark):
    rng = Random(1)
    rows = [(n, "w " * rng.randint(0, 300), f"source {n % 9}") for n in range(400)]
    docs_df = documents(spark, rows + rows[:30])
    config = replace(default_mix_config(), scale=1.1)
    hash_by_id = dict(
        docs_df.select("doc_id", F.xxhash64(F.lit(0), "doc_id", "text")).collect()
    )
    plan = plan_mix(docs_df, replace(config, quality=F.col("doc_id") % 4 + 1)).collect()

    def sampling_key(row) -> float:
        return -log(((hash_by_id[row.doc_id] % 2**64 >> 12) + 0.5) / 2**52) / (
            row.doc_id % 4 + 1
        )

    target_deviations = []
    for source in {row.source for row in plan}:
        source_rows = sorted(
            (row for row in plan if row.source == source), key=sampling_key
        )
        epochs, budget = divmod(
            source_rows[0].target, sum(row.size for row in source_rows)
        )
        for _, (*duplicates,) in groupby(source_rows, sampling_key):
            size = len(rows[duplicates[0].doc_id][1].split())
            is_sampled = budget > size * len(duplicates) / 2
            assert {row.taken for row in duplicates} == {(epochs + is_sampled) * size}
            budget -= size * len(duplicates)
        target_deviations.append(
            sum(row.taken for row in source_rows) - source_rows[0].target
        )
    assert min(target_deviations) < 0 < max(target_deviations)


def test_quality_weighted_sampling_follows_exponential_key_distribution(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id doc_id", "'word' text", "'only' source"
    )
    quality = F.array(F.lit(1.0), F.lit(3.0), F.lit(None))[F.col("doc_id") % 3]
    # The key threshold that samples 1/2 of the quality-1 rows samples 7/8 of the quality-3 rows.
    plan_df = plan_mix(docs_df, MixConfig(F.lit(1), quality, scale=(1 / 2 + 7 / 8) / 3))
    sampled_words = dict(plan_df.groupBy(F.col("doc_id") % 3).sum("taken").collect())
    assert sum(sampled_words.values()) == 13_750
    assert sampled_words == pytest.approx({0: 5000, 1: 8750, 2: 0}, rel=0.03)


def test_mixed_rows_match_plan_regardless_of_input_order(spark):
    rows = [
        (*row, [None, "a", "b"][n % 3]) for n, row in enumerate(EDGE_CASE_DOCS * 2)
    ] + [(0, "", "empty")]
    config = replace(default_mix_config(), scale=1.2)
    planned_copies = Counter()
    for row in plan_mix(documents(spark, rows), config).collect():
        planned_copies[row.doc_id, row.source] += row.copies
    mixed_df = mix_documents(documents(spark, rows[::-1]), config)
    assert (
        Counter((row.doc_id, row.source) for row in mixed_df.collect())
        == planned_copies
    )
    assert mixed_df.columns == SCHEMA.names and planned_copies[0, "empty"] == 0

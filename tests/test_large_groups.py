"""Test the skew-safe replacements for windows and self-joins against brute-force results."""

import statistics
from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loantape.operators import cofiling, pairs, skew
from loantape.operators.components import connected_components_by_key
from loantape.operators.medians import exact_median
from loantape.session import temporary_settings
from loantape.sources.ordered import add_row_number
from tests.builders import make_df
from tests.support import collect_sorted


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame with a third of its rows on one key and some null keys and values."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 50 != 1, F.col("id") % 40)
    value = F.nullif(F.xxhash64("id") % 7, F.lit(0))
    return spark.range(6000).select("id", key.alias("key"), value.alias("value"))


def test_row_numbers_match_window_across_many_files(spark, lopsided):
    many_files_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxRecordsPerFile": "300",
    }
    with temporary_settings(spark, many_files_conf):
        numbered_df = add_row_number(lopsided, ["key"], ["value", F.desc("id")], "no")
    expected_col = F.row_number().over(
        Window.partitionBy("key").orderBy("value", F.desc("id"))
    )
    assert len(numbered_df.inputFiles()) >= 20
    assert collect_sorted(numbered_df) == collect_sorted(
        lopsided.withColumn("no", expected_col)
    )


@pytest.mark.parametrize("block_size", [1, 100, 10_000])
def test_previous_values_match_window_lag(lopsided, block_size):
    block = F.floor(F.col("id") / block_size)
    actual_df = skew.add_previous_value(
        lopsided, ["key"], block, ["id"], F.col("value")
    )
    expected_col = F.lag("value").over(Window.partitionBy("key").orderBy("id"))
    assert collect_sorted(actual_df) == collect_sorted(
        lopsided.withColumn("previous", expected_col)
    )


def test_medians_are_exact(spark):
    rng = Random(2)
    groups = {
        size: [rng.gauss(0, 1) for _ in range(size)]
        for size in (1, 2, 3, 5000, 150_000)
    }
    groups |= {
        None: [1.0] * 30_000 + [2.0] * 30_000,
        0: [rng.random() for _ in range(70_001)],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    values_df = make_df(spark, "key int, x double", rows).repartition(5)
    medians = dict(exact_median(values_df, ["key"], "x", "median").collect())
    assert medians == {key: statistics.median(values) for key, values in groups.items()}


def test_connected_components_handle_long_chains_and_large_stars(spark):
    nodes = Random(3).sample(range(3000), 3000)
    chain = nodes[:300]
    star = nodes[300:2990]
    pair = nodes[2990:2992]
    groups = [*zip(chain, chain[1:]), star, pair, pair, nodes[-1:]]
    rows = [(node, key) for key, group in enumerate(groups) for node in group]
    expected = [
        (node, min(c)) for c in (chain, star, pair) for node in c if node != min(c)
    ]
    roots_df = connected_components_by_key(
        make_df(spark, "node int, key int", rows), "node", "key"
    )
    assert collect_sorted(roots_df) == sorted(expected)


@pytest.mark.parametrize("large", [2, 30])
def test_cofiling_graph_of_overlapping_groups_matches_brute_force(
    spark, monkeypatch, large
):
    monkeypatch.setattr(pairs, "TILE_SIZE", 7)
    monkeypatch.setattr(cofiling, "LARGE_CIRCLE", large)
    rng = Random(4)
    filings = [
        rng.sample(range(150), size) for size in [40, 25, 3, 3, 1] + [2] * 50
    ] * 2
    rows = [
        (str(filing_no), cik)
        for filing_no, ciks in enumerate(filings)
        for cik in ciks * 2
    ]
    filer_groups = cofiling.filing_circles(
        make_df(spark, "accession string, cik int", rows)
    )
    edges = Counter(pair for ciks in filings for pair in combinations(sorted(ciks), 2))
    degrees = Counter(cik for pair in edges for cik in pair)
    assert collect_sorted(cofiling.build_cofiling_edges(filer_groups)) == sorted(
        (*k, n) for k, n in edges.items()
    )
    assert collect_sorted(cofiling.partner_counts(filer_groups)) == sorted(
        degrees.items()
    )
    assert collect_sorted(cofiling.depositors(filer_groups)) == sorted(
        (c,) for c in degrees if degrees[c] > 1
    )


def test_counts_partners_of_huge_overlapping_filings_without_enumerating_pairs(spark):
    ids_df = spark.range(1, 200_001)
    entries_df = ids_df.selectExpr("string(id % 2) accession", "string(id div 2) cik")
    degrees_df = cofiling.partner_counts(cofiling.filing_circles(entries_df))
    assert collect_sorted(degrees_df.groupBy("num_edges").count()) == [
        (99_999, 2),
        (100_000, 99_999),
    ]

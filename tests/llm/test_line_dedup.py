"""Test edit distance, the edit-distance join and line deduplication against brute force."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from loantape.llm import crowd_filters, edit_join
from loantape.llm.edit_distance import bounded_edit_distances
from loantape.llm.edit_join import earlier_matches
from loantape.llm.line_dedup import deduplicate_lines, without_numbers
from loantape.sources.scratch import materialize
from tests.builders import make_df
from tests.llm.brute_force import is_within_edit_distance, levenshtein
from tests.llm.samples import documents, make_prose
from tests.support import final_plan, collect_sorted


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    for _ in range(n_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", *"abé🏢"])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def materialize_lines(spark, texts):
    return materialize(
        make_df(spark, "line_id bigint, line string", enumerate(texts)), "lines"
    )


def assert_one_valid_match_per_line(matches_df, close_pairs):
    """Assert that each line with a close earlier line has exactly one valid match.

    `close_pairs` lists every (earlier ID, later ID, distance) within the threshold.
    """
    matches = collect_sorted(matches_df, "line_id", "other_line_id", "distance")
    assert [match[0] for match in matches] == sorted(
        {later for _, later, _ in close_pairs}
    )
    assert {(earlier, later, n) for later, earlier, n in matches} <= set(close_pairs)


@pytest.mark.parametrize("limit", [0, 1, 2, 5, 16, 30])
def test_banded_edit_distance_matches_full_levenshtein(spark, limit):
    rng = Random(limit)
    sizes = [0, 1, 3, 9, 31, 32, 33, 64, 70, 140]
    texts = [
        "".join(rng.choices("ab🏢\ufeff\0", k=rng.choice(sizes))) for _ in range(150)
    ]
    rows = [
        (text, apply_random_edits(rng, text, rng.randint(0, 2 * limit + 3)), max_edits)
        for text in texts
        for max_edits in (limit, limit, limit, limit // 2)
    ]
    pairs_df = make_df(spark, "line string, text string, allowed int", rows)
    lines_df = pairs_df.groupBy("line").agg(
        F.collect_list(F.struct("text", "allowed")).alias("others")
    )
    distances = bounded_edit_distances(F.col("line"), F.col("others"), limit)
    for line, candidates, actual in lines_df.select("*", distances).collect():
        exact_distances = (
            (levenshtein(line, text), max_edits) for text, max_edits in candidates
        )
        assert actual == [
            n if n <= max_edits else None for n, max_edits in exact_distances
        ], line


def test_sketch_filter_has_no_false_negatives_and_few_false_positives(spark):
    rng = Random(7)
    texts = [make_prose(n, 1)[: rng.choice([0, 1, 2, 5, 80])] for n in range(500)]
    pairs = [(text, apply_random_edits(rng, text, 2)) for text in texts]
    pairs += [
        (make_prose(n)[:5] + t, t + make_prose(n)[-5:])
        for n, t in enumerate(texts, 500)
    ]
    sketches_df = crowd_filters.sketches(
        materialize_lines(spark, [text for pair in pairs for text in pair])
    )
    pairs_df = sketches_df.groupBy(F.expr("line_id div 2 AS n")).agg(
        F.collect_list("sketch").alias("s")
    )
    is_candidate = crowd_filters.may_be_within_distance(F.col("s")[0], F.col("s")[1], 2)
    candidate_counts = dict(
        pairs_df.groupBy(F.col("n") < 500).agg(F.count_if(is_candidate)).collect()
    )
    assert candidate_counts[True] == 500 and candidate_counts[False] < 25


@pytest.mark.parametrize("limit", [1, 3])
def test_join_matches_brute_force_with_skewed_segments(spark, limit):
    rng = Random(limit)
    base_lines = [
        "",
        "ab",
        "abab🏢ba",
        *["a stock opening, an end"] * 16,
        make_prose(1, 1)[:30],
    ]
    texts = sorted(
        {apply_random_edits(rng, base, n % 5) for base in base_lines for n in range(14)}
    )
    rng.shuffle(texts)
    distances = (
        (i, j, levenshtein(a, b))
        for (i, a), (j, b) in combinations(enumerate(texts), 2)
    )
    matches_df = earlier_matches(materialize_lines(spark, texts), limit)
    assert_one_valid_match_per_line(
        matches_df, [pair for pair in distances if pair[2] <= limit]
    )


def test_join_matches_brute_force_with_length_scaled_edit_budget(spark):
    # Synthetic lines at the length-class boundaries, with edit counts around the threshold.
    rng = Random(3)
    sizes = [5, 11, 12, 24, 37, 48, 59, 85, 120, 191, 194, 224, 257]
    base_lines = [make_prose(size)[:size] for size in [*sizes, *[48, 59] * 8]]
    texts = {
        apply_random_edits(rng, s, len(s) // 12 + delta)
        for s in base_lines
        for delta in (-3, -2, 0, 1, 2, 3)
    }
    for base in base_lines:
        for n in (0, min(len(base) // 12, 16), min(len(base) // 12, 16) + 1):
            texts |= {"🏢" * n + base, base + "é" * n, base[n:]}
    texts = sorted(texts)
    rng.shuffle(texts)
    close_pairs = [
        (i, j, levenshtein(a, b))
        for (i, a), (j, b) in combinations(enumerate(texts), 2)
        if is_within_edit_distance(a, b, min(len(a) // 12, len(b) // 12, 16))
    ]
    matches_df = earlier_matches(materialize_lines(spark, texts), 16, chars_per_edit=12)
    assert_one_valid_match_per_line(matches_df, close_pairs)


def test_short_line_matches_longer_line_that_is_not_first_to_probe_its_segment(spark):
    lines_df = materialize_lines(spark, ["abcQRSTU", "abcdeXfg", "abcdefg"])
    assert collect_sorted(earlier_matches(lines_df, 1)) == [(2, 1, 1)]


def test_probe_generation_shuffles_windows_once(spark, monkeypatch):
    def spy_store(df, label):
        if label == "segments":
            plans.append(final_plan(df))
        return original_store(df, label)

    original_store, plans = edit_join.store, []
    monkeypatch.setattr(edit_join, "store", spy_store)
    lines_df = materialize_lines(
        spark, ["a stock opening, an end", "a stock opening, an énd"]
    )
    assert collect_sorted(earlier_matches(lines_df, 2)) == [(1, 0, 1)]
    (plan,) = plans
    assert "ReusedExchange" in plan and plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("size", [8, 50])
def test_probes_and_postings_are_independent_of_slice_size(spark, monkeypatch, size):
    rng = Random(size)
    texts = sorted(
        {apply_random_edits(rng, make_prose(n % 9)[:90], n % 7) for n in range(120)}
    )
    lines_df = materialize_lines(spark, texts)
    budget = edit_join._EditBudget(8, 0)
    expected = [
        collect_sorted(df)
        for df in edit_join._build_probes_and_postings(lines_df, budget)
    ]
    monkeypatch.setattr(edit_join, "SLICE", size)
    assert (
        all(expected)
        and [
            collect_sorted(df)
            for df in edit_join._build_probes_and_postings(lines_df, budget)
        ]
        == expected
    )


def test_candidate_count_scales_roughly_linearly_with_line_variants(spark, monkeypatch):
    def make_variants(seed: int, count: int) -> list[str]:
        rng = Random(seed)
        words = make_prose(seed, 3).split()
        positions = (rng.randrange(len(words)) for _ in range(count - 1))
        variants = (
            [*words[:n], f"{rng.getrandbits(32):x}", *words[n + 1 :]] for n in positions
        )
        return list(map(" ".join, [words, *variants]))

    def spy_verify(pairs_df, *args):
        candidate_counts.update(
            dict(pairs_df.groupBy(F.col("line_id") < 5000).count().collect())
        )
        return original_verify(pairs_df, *args)

    original_verify = edit_join._verified
    candidate_counts = Counter()
    monkeypatch.setattr(edit_join, "_verified", spy_verify)
    lines_df = materialize_lines(
        spark, make_variants(1, 5000) + make_variants(2, 20_000)
    )
    assert earlier_matches(lines_df, 16, chars_per_edit=12).count() == 25_000 - 2
    assert candidate_counts[False] < 6 * candidate_counts[True] < 6 * 4 * 5000


def test_lines_sharing_many_segments_are_paired_once_across_passes(spark, monkeypatch):
    def spy_further_candidates(*args):
        pairs_df = materialize(original_further_candidates(*args), "pairs")
        pairs_by_pass.append(collect_sorted(pairs_df, "line_id", "other_line_id"))
        return pairs_df

    # Synthetic variants of one line; most pairs are just above the edit distance threshold.
    rng = Random(5)
    texts = sorted({apply_random_edits(rng, make_prose(5)[:60], 4) for _ in range(60)})
    rng.shuffle(texts)
    original_further_candidates = edit_join._further_candidates
    pairs_by_pass = []
    monkeypatch.setattr(edit_join, "_further_candidates", spy_further_candidates)
    monkeypatch.setattr(edit_join, "GROWTH", 6)
    matches_df = earlier_matches(materialize_lines(spark, texts), 5)
    distances = (
        (i, j, levenshtein(a, b))
        for (i, a), (j, b) in combinations(enumerate(texts), 2)
    )
    assert_one_valid_match_per_line(
        matches_df, [pair for pair in distances if pair[2] <= 5]
    )
    assert len(pairs_by_pass) > 1 and all(pairs_by_pass)
    assert set(Counter(pair for pairs in pairs_by_pass for pair in pairs).values()) == {
        1
    }


def test_adjacent_windows_are_shuffled_as_one_row(spark, monkeypatch):
    def spy_distribute(*args):
        df = original_distribute(*args)
        row_counts.append(df.count())
        return df

    original_distribute = edit_join._dealt
    row_counts = []
    monkeypatch.setattr(edit_join, "_dealt", spy_distribute)
    lines_df = materialize_lines(
        spark, [make_prose(n, 100)[: 100 + 10 * n] for n in range(200)]
    )
    edit_join._build_probes_and_postings(lines_df, edit_join._EditBudget(2, 0))
    assert row_counts == [200]


def test_removes_near_duplicates_of_any_earlier_line(spark):
    long_line = make_prose(1, 2000).replace("\n", " ")
    cases = [
        (
            1,
            "Sign up now\n\nSign up now\nThe end",
            "Sign up now\n\nThe end",
            3,
            1,
            0,
            [],
        ),
        (
            2,
            "Sign up nöw!!\nSign up now!\n \t",
            "Sign up nöw!!\n \t",
            2,
            0,
            1,
            [(1, 1, 0, 1)],
        ),
        (3, "Sign up now!??", "", 1, 0, 1, [(0, 2, 1, 2)]),
        *[(4, "A repeated row\nThe end", "A repeated row", 2, 1, 0, [])] * 2,
        (4, "Its id's other text", "Its id's other text", 1, 0, 0, []),
        (None, "Yields to any id\nOnly here", "Only here", 2, 1, 0, []),
        (2**40, "Yields to any id", "Yields to any id", 1, 0, 0, []),
        (5, None, "", 0, 0, 0, []),
        (6, "", "", 0, 0, 0, []),
        (7, long_line, long_line, 1, 0, 0, []),
        (8, f"#{long_line[1:]}#", "", 1, 0, 1, [(0, 7, 0, 2)]),
    ]
    deduplicated_df = deduplicate_lines(documents(spark, (case[:2] for case in cases)))
    stats_columns = ("n_lines", "n_copies", "n_near_copies", "near_copies")
    rows = deduplicated_df.select("lines", "doc_id", "text", *stats_columns).collect()
    actual = Counter((*row[:-1], *map(tuple, row.near_copies)) for row in rows)
    assert actual == Counter(
        ("extra", doc_id, *rest, *near_copies)
        for doc_id, _, *rest, near_copies in cases
    )


def test_numbered_lines_deduplicate_to_one_when_numbers_are_ignored(spark):
    pages_df = spark.range(50_000).selectExpr(
        "id doc_id", "'Page ' || (id + 7) || ' of many' text"
    )
    deduplicated_df = deduplicate_lines(pages_df, normalize=without_numbers)
    totals = (
        deduplicated_df.groupBy("text", "n_copies", "n_near_copies").count().collect()
    )
    assert sorted(totals) == [("", 1, 0, 49_999), ("Page 7 of many", 0, 0, 1)]

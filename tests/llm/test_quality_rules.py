"""Tests for line- and document-level quality filters. The menus, notices and spam are synthetic."""

import re

from loantape.llm.quality_rules import QualityRules, apply_rules, clean_documents
from loantape.sources.scratch import materialize
from tests.llm.brute_force import apply_quality_rules, text_measures
from tests.llm.samples import EDGE_CASE_DOCS, SCHEMA, documents, make_prose, make_spam
from tests.support import final_plan, collect_sorted

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def numbers(count: int, start: int = 0) -> str:
    return " ".join(map(str, range(start, start + count)))


def test_metrics_match_brute_force_at_boundary_values(spark):
    texts = [
        *map(numbers, (7, 8, 19, 20)),
        *("a " * count for count in (8, 9)),
        *(f"{numbers(9)}\n{numbers(filler, 100)}\t{numbers(9)}" for filler in (41, 42)),
        f"{numbers(7)} x {numbers(7)} ab c {numbers(6)} a bc {numbers(6)}",
        "x\n \nx\n \nx\r\n<x|#*$%&>\nx",
    ]
    rows = [*EDGE_CASE_DOCS, *enumerate(texts)]
    results = (
        apply_rules(documents(spark, rows))
        .select("text", "kept", *METRIC_COLUMNS)
        .collect()
    )
    assert len(results) == len(rows)
    for text, is_kept, *metrics in results:
        assert tuple(metrics) == text_measures(text) and not (is_kept and metrics[-1])


def test_line_rules_remove_matching_lines_and_keep_similar_prose(spark):
    body = f"{make_prose(1)}\n\nIt costs $5, or 10% & no more than that, as a rule, in all our shops."
    policy_prose = f"The privacy policy is the subject of {numbers(30)}."
    lines = [
        "Home | News | Sport.",
        "» Skip to content",
        body,
        "© All Rights Reserved.",
        policy_prose,
    ]
    text = "\n".join([*lines, "No full stop here", "BUY!! THIS!! NOW!!"])
    count_columns = (
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "n_lost_words",
    )
    results = collect_sorted(
        apply_rules(documents(spark, [(1, text)])), "clean_text", "kept", *count_columns
    )
    assert results == [(f"{body}\n{policy_prose}", True, 2, 1, 2, 20)]


def test_boilerplate_phrase_alone_does_not_flag_line(spark):
    sentences = [
        "The drug was released under the supervision of a doctor.",
        "Bakers use cookies and cream in this recipe.",
        "Pilots must be licensed under a scheme to which they submit.",
    ]
    notices = [
        "This file is released under the MIT License.",
        "We use cookies to improve your experience.",
        "Copyright 2020 Example Holdings and its many partners. All rights reserved.",
        "More is said in the terms of use at https://example.org/terms.",
        "Please enable JavaScript to continue.",
    ]
    rows = [*EDGE_CASE_DOCS, *enumerate([*sentences, *notices, make_spam(1)])]
    results = (
        apply_rules(documents(spark, rows))
        .select("text", "kept", "clean_text")
        .collect()
    )
    assert all(
        (is_kept, clean_text) == apply_quality_rules(text)
        for text, is_kept, clean_text in results
    )
    cleaned = {text: clean_text for text, _, clean_text in results}
    assert [cleaned[text] for text in sentences + notices] == sentences + [""] * len(
        notices
    )


def test_max_lost_percent_threshold_is_inclusive(spark):
    valid_line = f"{numbers(30)}."
    rows = [
        (1, f"{valid_line}\n{numbers(10, 50)}"),
        (2, f"{valid_line}\n{numbers(11, 50)}"),
        (3, make_spam(3)),
    ]
    docs_df = materialize(documents(spark, rows), "documents")
    cleaned_df = clean_documents(docs_df, QualityRules(max_lost_percent=25))
    assert collect_sorted(cleaned_df, "doc_id", "text", "kept") == [
        (1, valid_line, "extra")
    ]
    assert cleaned_df.columns == SCHEMA.names
    assert not re.search("Exchange|Python|Arrow", final_plan(cleaned_df))

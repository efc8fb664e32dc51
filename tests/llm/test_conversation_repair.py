"""Test conversation repair against an exhaustive edit search. All chat turns are synthetic."""

from collections import defaultdict
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loantape.llm import ragged
from loantape.llm import repair_tables as tables
from loantape.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    explode_repaired_messages,
)
from tests.builders import make_df
from tests.llm.brute_force import find_min_cost_repair, conversation_report
from tests.support import final_plan, collect_sorted

ROLES = ["user", "assistant"] * 4 + [
    "system",
    "tool",
    "ünknown",
    "User",
    "agent",
    "",
    None,
]
TEXTS = ["Hi.", "Why?", "No! \n", "cut off", "é…", "end.\xa0", " \t\x0b", "", None]


def make_messages_df(spark, rows):
    messages_df = make_df(
        spark, "conv_id bigint, turn int, role string, text string", rows
    )
    conflicting_columns = (
        "part",
        "place",
        "messages",
        "faults",
        "count",
        "cost",
        "audit",
        "_key",
    )
    return messages_df.withColumns(dict.fromkeys(conflicting_columns, F.lit("extra")))


def test_repair_tables_find_lexicographically_first_min_cost_audit_for_short_conversations():
    message_types = {1: ("user", "blank")} | {
        tables.FIRST_SOUND + n: message_type
        for n, message_type in enumerate(
            product(["system", "user", "assistant", "x"], [None, "truncated"])
        )
    }
    rng = Random(1)
    cases = [case for size in range(5) for case in product(message_types, repeat=size)]
    cases += [
        rng.choices(list(message_types), k=rng.randint(5, 14)) for _ in range(2000)
    ]
    symbols = np.array([symbol for case in cases for symbol in case])
    bounds = ragged.lengths_to_bounds(np.array(list(map(len, cases))))
    boundary_conditions = (
        np.full(len(cases), value)
        for value in (tables.START, tables.END_VECTOR_ID, True)
    )
    audit_bytes, audit_bounds, _, costs = tables.repair_tables().repair(
        symbols, bounds, *boundary_conditions
    )
    for case, cost, (start, end) in zip(cases, costs, pairwise(audit_bounds)):
        expected = find_min_cost_repair(
            [(message_types[s][0], "") for s in case],
            [message_types[s][1] for s in case],
        )
        assert (cost, audit_bytes[start:end].tobytes().decode()) == expected[:2], case


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hi."),
        (1, 2, "user", "Hi."),
        (1, 5, "assistant", " "),
        (1, 6, "user", "And th"),
        (2, 0, "system", "Be brief."),
        (2, 1, "user", "Anyone"),
        (2, 2, "assistant", "Yes."),
    ]
    parts_df = repair_conversations(make_messages_df(spark, rows))
    assert collect_sorted(build_repair_report(parts_df).drop("repaired_sha256")) == [
        (1, 2, 1, 1, 1, 2, 7, "KKRDDD"),
        (2, 0, 0, 0, 1, 0, 3, "RDK"),
    ]
    assert [row[3:] for row in collect_sorted(explode_repaired_messages(parts_df))] == [
        *[("system", "Be brief."), ("user", "Hello?"), ("assistant", "Hi.")],
        *[("user", "Be brief."), ("assistant", "Yes.")],
    ]


@pytest.mark.parametrize("part_messages", [1, 5, 1024])
def test_report_matches_brute_force_for_any_part_size(spark, part_messages):
    rng = Random(2)
    rows = [(7, 3, "user", "long " * 500_000 + ".")]
    messages_by_id = defaultdict(list)
    for conv_id in [None, *range(200)]:
        for _ in range(rng.choice([1, 2, 3, 5, 8, 13, 40])):
            turn = rng.choice([None, *range(-2, 30)])
            text = rng.choice([*TEXTS, *(f"Line {rng.random()}." for _ in range(20))])
            rows += [(conv_id, turn, rng.choice(ROLES), text)] * rng.choice(
                [1] * 9 + [3]
            )
    for conv_id, *message in rows:
        messages_by_id[conv_id].append(message)
    report = build_repair_report(
        repair_conversations(make_messages_df(spark, rows), part_messages)
    ).collect()
    assert len(report) == len(messages_by_id)
    for conv_id, *actual in report:
        assert tuple(actual) == conversation_report(messages_by_id[conv_id])


def test_large_conversation_is_repaired_in_bounded_parts(spark):
    messages_df = spark.range(60_001).selectExpr(
        "1 conv_id",
        "id turn",
        "if(id % 2 = 0, 'user', 'assistant') role",
        "id || '.' text",
    )
    parts_df = repair_conversations(messages_df)
    assert parts_df.agg(F.count("*"), F.max(F.size("messages"))).first() == (59, 1024)
    assert collect_sorted(
        build_repair_report(parts_df), "illegal", "cost", "audit"
    ) == [(0, 2, "K" * 60_000 + "D")]


def test_short_conversations_use_one_shuffle_and_one_udf_pass(spark, data_root):
    messages_df = spark.read.parquet(str(data_root / "sf0.001/conversations.parquet"))
    plan = final_plan(build_repair_report(repair_conversations(messages_df))).partition(
        "EmptyRelation"
    )[0]
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and plan.count("ArrowEvalPython") == 1
    )


def test_empty_input_produces_empty_report(spark):
    assert (
        build_repair_report(repair_conversations(make_messages_df(spark, []))).collect()
        == []
    )

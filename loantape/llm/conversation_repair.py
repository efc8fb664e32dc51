"""Detect defects in chat logs and apply the minimum-cost edits that make their roles alternate.

Spark groups, validates and rewrites the messages. Only one digit per message is sent to Python,
where `repair_tables` selects the edits. Conversations are processed in parts of bounded size, so a
very long one is distributed across many tasks without changing the result.
"""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from loantape.llm import ragged
from loantape.llm import repair_tables as tables
from loantape.llm.rows import let, text_or_empty
from loantape.llm.runtime import store
from loantape.llm.words import WHITESPACE
from loantape.operators.barrier import select_with_barrier
from loantape.operators.skew import join_hot_keys
from loantape.sources.ordered import add_row_number
from loantape.sources.shipping import ship_package

MESSAGES_PER_PART = 1024

SENTENCE_TERMINATORS = (".", "!", "?")
# Allowed pairs of consecutive roles, identified by their initials.
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

DEFECT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *DEFECT_TYPES, "illegal", "cost")

_SORT_COLUMNS = ["turn", "role", "text"]
_PLAN_SCHEMA = (
    "struct<audit string, cost long, picks array<struct<place long, role string>>>"
)


def repair_conversations(
    messages: DataFrame, messages_per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """Repair conversations given as `conv_id`, `turn`, `role` and `text`, ignoring other columns.

    Returns one row per `messages_per_part` messages of a conversation, with `conv_id`, `part`,
    `is_whole`, the `COUNT_COLUMNS`, `audit` and the repaired `messages`. Most conversations fit
    entirely in part 0.

    Messages are ordered by turn (nulls first), role and text. Each is counted under its first
    defect: `blank`, `duplicate` of an earlier role and text, or `truncated` mid-sentence. `gaps`
    counts skipped turns, and `illegal` counts invalid role transitions. The audit string has one
    letter per edit: Delete, Insert, Keep or Rerole (change the role). Blank and duplicate messages
    are always deleted. Cost ties are broken by the lexicographically smallest audit string.

    A null role or text is treated as empty, and rows with a null `conv_id` form one conversation.
    Repeated rows count as duplicates. Text is never truncated. Empty input produces empty output.
    """
    ship_package(messages.sparkSession)
    normalized = messages.select(
        "conv_id",
        F.col("turn").cast("long"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    message_counts = normalized.groupBy("conv_id").count()
    long_ids = store(
        message_counts.where(F.col("count") > messages_per_part).drop("count"), "long"
    )
    short_df = join_hot_keys(normalized, long_ids, "conv_id", "left_anti")
    default_context = {
        "previous": None,
        "entry": tables.START,
        "after": tables.END_VECTOR_ID,
        "is_last": True,
    }
    single_parts = _build_parts(
        short_df.withColumns({"part": F.lit(0).cast("long"), "is_seen": F.lit(False)})
    )
    repaired = _apply_repairs(
        single_parts.withColumns({k: F.lit(v) for k, v in default_context.items()}),
        is_whole=True,
    )
    if long_ids.isEmpty():
        return repaired
    parts = _split_long_conversations(
        join_hot_keys(normalized, long_ids, "conv_id", "left_semi"), messages_per_part
    )
    return repaired.union(_apply_repairs(parts, is_whole=False))


def explode_repaired_messages(parts: DataFrame) -> DataFrame:
    """Return one row per repaired message: `conv_id`, `part`, `place`, `role` and `text`.

    `place` is the message's position within its part.
    """
    exploded = parts.select(
        "conv_id", "part", F.posexplode("messages").alias("place", "message")
    )
    return exploded.select("conv_id", "part", "place", "message.*")


def build_repair_report(parts: DataFrame) -> DataFrame:
    """Return the `COUNT_COLUMNS`, `audit` and `repaired_sha256` for each `conv_id`.

    The digest covers the repaired `role:text` lines. It must be computed sequentially, so all parts
    of a long conversation are streamed through a single task.
    """
    lines = F.transform(
        "messages", lambda msg: F.concat(msg.role, F.lit(":"), msg.text)
    )
    transcript = F.array_join(lines, "\n").cast("binary")
    columns = ["conv_id", *COUNT_COLUMNS, "audit"]
    digest = F.sha2(transcript, 256).alias("repaired_sha256")
    single_part_reports = parts.where("is_whole").select(*columns, digest)
    schema = to_arrow_schema(single_part_reports.schema.toNullable())

    def merge_reports(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, group in groupby(rows, itemgetter("conv_id")):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id} | _merge_part_reports(group)], schema
            )

    return single_part_reports.union(
        parts.where(~F.col("is_whole"))
        .select(*columns, "part", transcript.alias("transcript"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(merge_reports, single_part_reports.schema.toNullable())
    )


def _merge_part_reports(parts: Iterable[dict]) -> dict:
    totals, audits, digest, separator = (
        dict.fromkeys(COUNT_COLUMNS, 0),
        [],
        sha256(),
        b"",
    )
    for part in parts:
        totals = {name: total + part[name] for name, total in totals.items()}
        audits.append(part["audit"])
        if part["transcript"]:
            digest.update(separator + part["transcript"])
            separator = b"\n"
    return totals | {"audit": "".join(audits), "repaired_sha256": digest.hexdigest()}


def _build_parts(df: DataFrame) -> DataFrame:
    """Collect each part's sorted `messages`, their `faults` and their encoding as `symbols`."""

    def detect_defect(message: Column, position: Column) -> Column:
        is_duplicate = (
            F.array_position("contents", F.col("contents")[position]) <= position
        )
        return let(
            F.substring(F.rtrim(message.text, F.lit(WHITESPACE.decode())), -1, 1),
            lambda last_char: F.when(last_char == "", "blank")
            .when(message.is_seen | is_duplicate, "duplicate")
            .when(~last_char.isin(*SENTENCE_TERMINATORS), "truncated"),
        )

    def encode_symbol(message: Column, defect: Column) -> Column:
        role_position = F.array_position(
            F.lit(list(tables.ROLE_INITIALS)), _role_initial(message)
        )
        role_index = F.pmod(role_position - 1, F.lit(len(tables.ROLE_INITIALS) + 1))
        valid_symbol = tables.FIRST_SOUND + 2 * role_index
        usable_symbol = F.when(defect.isNull(), valid_symbol).when(
            defect == "truncated", valid_symbol + 1
        )
        return usable_symbol.otherwise(tables.UNUSABLE).cast("string")

    part_key = ["conv_id", "part"]
    sorted_messages = F.sort_array(
        F.collect_list(F.struct(*_SORT_COLUMNS, "is_seen"))
    ).alias("messages")
    parts = select_with_barrier(
        df.groupBy(*part_key).agg(sorted_messages),
        [*part_key, "messages"],
        contents=F.transform("messages", lambda msg: F.struct(msg.role, msg.text)),
    )
    parts = select_with_barrier(
        parts, [*part_key, "messages"], faults=F.transform("messages", detect_defect)
    )
    symbols = F.array_join(F.zip_with("messages", "faults", encode_symbol), "").cast(
        "binary"
    )
    return parts.withColumn("symbols", symbols)


def _role_initial(message: Column) -> Column:
    return F.substring(message.role, 1, 1)


def _summarize_message(message: Column) -> Column:
    """Return the turn and role initial, which are needed to validate the next message."""
    return F.struct(message.turn.alias("turn"), _role_initial(message).alias("initial"))


def _split_long_conversations(df: DataFrame, messages_per_part: int) -> DataFrame:
    """Split long conversations with `_build_parts` and attach each part's boundary context."""

    @F.arrow_udf("binary")
    def compute_part_effects(symbols: pa.Array) -> pa.Array:
        effects = tables.repair_tables().effects(*_decode_symbols(symbols))
        return pa.array([effect.tobytes() for effect in effects], pa.binary())

    def resolve_boundaries(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("part")
        effects, _ = ragged.from_binary(parts["effects"], np.int16)
        entry, after = tables.resolve_part_boundaries(
            effects.reshape(len(parts), -1, len(tables.STATES) + 1)
        )
        with_entry = parts.drop_columns("effects").append_column(
            "entry", pa.array(entry, pa.int32())
        )
        return with_entry.append_column("after", pa.array(after, pa.int32()))

    # A materialized unique ID lets the sort spread even many identical rows across partitions.
    with_row_id = store(
        df.withColumn("copy", F.monotonically_increasing_id()), "long-messages"
    )
    numbered = add_row_number(
        with_row_id, ["conv_id"], [*_SORT_COLUMNS, "copy"], "place"
    )
    dedup_key = ["conv_id", "role", "text"]
    first_positions = numbered.groupBy(*dedup_key).agg(F.min("place").alias("first"))
    with_part = join_hot_keys(numbered, first_positions, dedup_key).withColumns(
        {
            "part": F.expr(f"(place - 1) div {messages_per_part}"),
            "is_seen": F.expr("place > first"),
        }
    )
    parts = store(_build_parts(with_part), "parts")

    window = Window.partitionBy("conv_id").orderBy("part")
    part_summaries = parts.select(
        "conv_id",
        "part",
        compute_part_effects("symbols").alias("effects"),
        F.lag(_summarize_message(F.element_at("messages", -1)))
        .over(window)
        .alias("previous"),
        F.lead("part").over(window).isNull().alias("is_last"),
    )
    schema = f"{part_summaries.drop('effects').schema.toDDL()}, entry int, after int"
    boundary_context = part_summaries.groupBy("conv_id").applyInArrow(
        resolve_boundaries, schema
    )
    return join_hot_keys(parts, boundary_context, ["conv_id", "part"])


def _decode_symbols(symbols: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    ascii_digits, bounds = ragged.from_binary(symbols)
    return ascii_digits - ord("0"), bounds


def _plan_repairs(
    symbols: pa.Array, entry: pa.Array, after: pa.Array, is_last: pa.Array
) -> pa.Array:
    """Return each part's audit, cost, and each output message's source position and new role.

    The role is null if unchanged, and the position is -1 for an inserted message.
    """
    boundary_context = (
        column.to_numpy(zero_copy_only=False) for column in (entry, after, is_last)
    )
    repair = tables.repair_tables().repair
    edits, bounds, is_assistant, costs = repair(
        *_decode_symbols(symbols), *boundary_context
    )
    in_source = edits != ord("I")
    in_output = edits != ord("D")
    source_offsets = ragged.lengths_to_bounds(in_source)
    positions = np.where(
        in_source,
        source_offsets[:-1] - np.repeat(source_offsets[bounds[:-1]], np.diff(bounds)),
        -1,
    )
    roles = pa.array(["user", "assistant", None]).take(
        np.where(edits == ord("K"), 2, is_assistant)
    )
    picks = pa.StructArray.from_arrays([positions, roles], ["place", "role"]).filter(
        in_output
    )
    fields = {
        "audit": ragged.to_binary(edits, bounds).cast(pa.string()),
        "cost": costs,
        "picks": pa.ListArray.from_arrays(
            ragged.lengths_to_bounds(in_output)[bounds].astype(np.int32), picks
        ),
    }
    return pa.record_batch(fields).to_struct_array()


def _apply_repairs(parts: DataFrame, is_whole: bool) -> DataFrame:
    def check_transition(message: Column, position: Column) -> Column:
        previous_in_part = _summarize_message(F.get("messages", position - 1))
        previous = F.when(position > 0, previous_in_part).otherwise(F.col("previous"))
        skipped_turns = F.greatest(message.turn - previous.turn - 1, F.lit(0))
        is_legal = F.concat(previous.initial, _role_initial(message)).isin(
            *VALID_ROLE_TRANSITIONS
        )
        return F.struct(skipped_turns.alias("skipped"), is_legal.alias("is_legal"))

    def build_message(pick: Column) -> Column:
        original = F.get("messages", pick.place.cast("int"))
        text = F.coalesce(original.text, F.lit(""))
        return F.struct(
            F.coalesce(pick.role, original.role).alias("role"), text.alias("text")
        )

    def count_defects(name: str) -> Column:
        return (
            F.size(F.filter("faults", lambda defect: defect == name))
            .cast("long")
            .alias(name)
        )

    plan = F.arrow_udf(_plan_repairs, _PLAN_SCHEMA)(
        "symbols", "entry", "after", "is_last"
    )
    return parts.withColumns(
        {"plan": plan, "steps": F.transform("messages", check_transition)}
    ).select(
        "conv_id",
        "part",
        F.lit(is_whole).alias("is_whole"),
        F.aggregate(
            "steps.skipped", F.lit(0).cast("long"), lambda acc, x: acc + x
        ).alias("gaps"),
        *map(count_defects, DEFECT_TYPES),
        F.size(F.filter("steps", lambda step: ~step.is_legal))
        .cast("long")
        .alias("illegal"),
        "plan.cost",
        "plan.audit",
        F.transform("plan.picks", build_message).alias("messages"),
    )

"""Find candidate duplicate passages across documents and bucket them for comparison.

A window can only be a duplicate if its anchor is. Each block of documents therefore emits its
distinct anchor hashes, and a shuffle identifies those that also occur in another document. Each
shared anchor is assigned a bucket (the `home` column): the first text chunk that contains it.
Identical windows always map to the same bucket, and a copied passage usually maps to a single
bucket, so it is not fragmented.

Hash collisions only add false-positive candidates; a later stage compares the actual bytes.
"""

from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantape.llm import ragged
from loantape.llm.anchors import find_anchor_spans, assign_hash_ranges
from loantape.llm.rows import doc_order, text_bytes, text_hash
from loantape.llm.runtime import stored_result
from loantape.session import get_task_count
from loantape.sources.shipping import ship_package

# One record per distinct anchor in a block. `mark` packs the index of a chunk containing the anchor
# (upper bits) with a flag set if it occurs in multiple documents of the block (lowest bit).
_ANCHOR_REPORT_DTYPE = np.dtype([("anchor", "<u8"), ("mark", "<u2")])
_ANCHOR_BUCKET_DTYPE = np.dtype([("anchor", "<u8"), ("home", "<i8")])
_BUCKETS_PER_BLOCK = 2**15
_BLOCKS_PER_RANGE = 3


@stored_result
def shared_passages(
    documents: DataFrame, window: int, chunk_bytes: int, block_bytes: int = 4 * 2**20
) -> DataFrame:
    """Return one row per candidate passage: `doc_order`, `text_hash`, `start`, `bytes` and `home`.

    `start` is the byte offset in the text and `home` is the bucket ID. Every window that also
    occurs in another document is in exactly one passage. A passage contains at most `chunk_bytes`
    windows.
    """
    spark = documents.sparkSession
    ship_package(spark)
    total_bytes = documents.agg(F.sum(F.length(text_bytes()))).first()[0] or 0
    # Every block may emit the same anchor, so cap the block count at the anchors per block.
    block_count = max(
        get_task_count(spark),
        min(total_bytes // block_bytes, isqrt(3 * total_bytes // window)),
    )
    range_count = -(-block_count // _BLOCKS_PER_RANGE)
    block_id = F.pmod(F.xxhash64("doc_order", "text_hash", "start"), block_count)

    def group_chunks_by_block():
        return (
            _split_into_chunks(documents, window, chunk_bytes)
            .withColumn("block", block_id)
            .groupBy("block")
        )

    def collect_anchors(chunks: pa.Table) -> pa.Table:
        return _collect_block_anchors(chunks, window, range_count)

    def extract_passages(chunks: pa.Table, bucket_rows: pa.Table) -> pa.Table:
        return _extract_passages(chunks, bucket_rows, window)

    anchors_df = group_chunks_by_block().applyInArrow(
        collect_anchors, "block long, range long, reports binary"
    )
    buckets_df = anchors_df.groupBy("range").applyInArrow(
        _assign_anchor_buckets, "block long, answers binary"
    )
    return (
        group_chunks_by_block()
        .cogroup(buckets_df.groupBy("block"))
        .applyInArrow(
            extract_passages,
            "doc_order long, text_hash long, start long, bytes binary, home long",
        )
    )


def _split_into_chunks(
    documents: DataFrame, window: int, chunk_bytes: int
) -> DataFrame:
    """Split texts into overlapping chunks so that each window is fully contained in one chunk."""
    texts_df = documents.select(doc_order(), text_hash(), text_bytes().alias("text"))
    starts = F.sequence(F.lit(0), F.length("text") - window, F.lit(chunk_bytes))
    chunks = F.transform(
        starts,
        lambda start: F.struct(
            start.cast("long").alias("start"),
            F.substring("text", start + 1, F.lit(chunk_bytes + window - 1)).alias(
                "bytes"
            ),
        ),
    )
    eligible_df = texts_df.filter(F.length("text") >= window)
    return eligible_df.select("doc_order", "text_hash", F.inline_outer(chunks))


def _collect_block_anchors(chunks: pa.Table, window: int, range_count: int) -> pa.Table:
    """Return a block's distinct anchors, packed into one row per hash range."""
    # Sort so chunk indices are deterministic: input order can change when a task is retried.
    chunks = chunks.sort_by(
        [(name, "ascending") for name in ("doc_order", "text_hash", "start")]
    )
    anchor_spans = find_anchor_spans(*ragged.from_binary(chunks["bytes"]), window)
    order = np.argsort(anchor_spans.anchor)
    anchors = anchor_spans.anchor[order]
    chunk_indices = anchor_spans.text[order]
    starts = ragged.find_run_bounds(anchors)[:-1]
    first_chunk = np.minimum.reduceat(chunk_indices, starts)
    last_chunk = np.maximum.reduceat(chunk_indices, starts)
    doc_orders = chunks["doc_order"].to_numpy()

    reports = np.empty(len(starts), _ANCHOR_REPORT_DTYPE)
    reports["anchor"] = anchors[starts]
    reports["mark"] = 2 * (first_chunk % _BUCKETS_PER_BLOCK) + (
        doc_orders[first_chunk] != doc_orders[last_chunk]
    )
    range_ids = assign_hash_ranges(anchors[starts], range_count)
    bounds = ragged.find_run_bounds(range_ids)
    return pa.table(
        {
            "block": np.full(len(bounds) - 1, chunks["block"][0].as_py()),
            "range": range_ids[bounds[:-1]],
            "reports": ragged.to_binary(reports, bounds),
        }
    )


def _assign_anchor_buckets(rows: pa.Table) -> pa.Table:
    """Assign a bucket to each shared anchor in one hash range, returning one row per block."""
    reports, bounds = ragged.from_binary(rows["reports"], _ANCHOR_REPORT_DTYPE)
    block_ids = np.repeat(rows["block"].to_numpy(), np.diff(bounds))
    chunk_indices, is_shared = np.divmod(reports["mark"], 2)
    order = np.argsort(reports["anchor"], kind="stable")
    anchor_bounds = ragged.find_run_bounds(reports["anchor"][order])
    group_sizes = np.diff(anchor_bounds)
    is_shared[order] |= np.repeat(group_sizes > 1, group_sizes)
    bucket_ids = block_ids * _BUCKETS_PER_BLOCK + chunk_indices
    bucket_ids[order] = ragged.broadcast_segment_min(bucket_ids[order], anchor_bounds)

    shared_indices = np.flatnonzero(is_shared)
    assignments = np.empty(len(shared_indices), _ANCHOR_BUCKET_DTYPE)
    assignments["anchor"], assignments["home"] = (
        reports["anchor"][shared_indices],
        bucket_ids[shared_indices],
    )
    bounds = ragged.find_run_bounds(block_ids[shared_indices])
    return pa.table(
        {
            "block": block_ids[shared_indices[bounds[:-1]]],
            "answers": ragged.to_binary(assignments, bounds),
        }
    )


def _extract_passages(chunks: pa.Table, bucket_rows: pa.Table, window: int) -> pa.Table:
    """Merge a block's consecutive windows that share a bucket into passages."""
    data, bounds = ragged.from_binary(chunks["bytes"])
    anchor_spans = find_anchor_spans(data, bounds, window)
    assignments, _ = ragged.from_binary(bucket_rows["answers"], _ANCHOR_BUCKET_DTYPE)
    match_indices = pc.index_in(
        anchor_spans.anchor, pa.array(np.ascontiguousarray(assignments["anchor"]))
    )
    bucket_ids = np.append(assignments["home"], -1)[
        match_indices.fill_null(-1).to_numpy()
    ]

    run_bounds = ragged.find_run_bounds(anchor_spans.text, bucket_ids)
    has_bucket = bucket_ids[run_bounds[:-1]] >= 0
    first_span = run_bounds[:-1][has_bucket]
    last_span = run_bounds[1:][has_bucket] - 1
    chunk_indices = anchor_spans.text[first_span]
    starts = anchor_spans.start[first_span]
    positions, passage_bounds = ragged.expand_ranges(
        starts, anchor_spans.end[last_span] + window - 1
    )
    return pa.table(
        {
            "doc_order": chunks["doc_order"].take(chunk_indices),
            "text_hash": chunks["text_hash"].take(chunk_indices),
            "start": chunks["start"].to_numpy()[chunk_indices]
            + starts
            - bounds[chunk_indices],
            "bytes": ragged.to_binary(data[positions], passage_bounds),
            "home": bucket_ids[first_span],
        }
    )

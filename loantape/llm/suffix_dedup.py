"""Exact substring deduplication across documents using suffix arrays.

The goal follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022).
Merging every pair of shards would be quadratic in the corpus size. Instead, `shared_passages` are
sharded by bucket (the `home` column), which co-locates identical windows:

1. Each shard builds a suffix array, groups the suffixes that share a window-length prefix, and
   flags the windows outside each group's earliest document as duplicates.
2. A skewed bucket that is too large for one shard, such as boilerplate found in a third of all
   documents, is split across several. Those shards emit their unflagged windows in suffix order.
   The sorted runs are merged by binary search, one hash range per task, and flagged in the same
   way. Merge fan-in is bounded, so a very large bucket takes multiple passes.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantape.llm import ragged
from loantape.llm.anchors import (
    MAX_WINDOW,
    MIN_WINDOW,
    assign_hash_ranges,
    hash_windows,
)
from loantape.llm.rows import (
    DOCUMENT_KEY,
    MAX_DOC_ID,
    doc_order,
    text_hash,
    unwrap_row,
    text_or_empty,
    wrap_row,
)
from loantape.llm.runtime import store, stored_result
from loantape.llm.shared_passages import shared_passages
from loantape.llm.spans import (
    merge_spans,
    remove_spans_from_bytes,
    remove_spans_from_text,
)
from loantape.llm.suffix_array import (
    build_lcp_array,
    merge_sorted_runs,
    build_suffix_array,
)
from loantape.operators.barrier import select_with_barrier
from loantape.session import get_task_count

_POSITION_COLUMNS = [*DOCUMENT_KEY, "start"]
# Each row holds either a document's duplicate spans or a sorted run of unresolved windows.
_SEARCH_RESULT_SCHEMA = """
    doc_order long, text_hash long, starts array<long>, ends array<long>,
    large_home long, shard long, parts long, range long, run binary
"""


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 50,
    shard_bytes: int = 2**19,
    runs_per_merge: int = 64,
) -> DataFrame:
    """Remove every `window`-byte substring that also occurs in a document with a smaller `doc_id`.

    Returns every row with the merged removed `spans` (`start` and `end` as UTF-8 byte offsets) and
    the remaining bytes as `kept`. `text` is replaced by the characters that remain intact. Matches
    are computed on the original input and never cross document boundaries. Repeats within a single
    document are preserved, as are texts shorter than the window; null text becomes an empty string.
    Rows that share a `doc_id` are not deduplicated against each other.

    `shard_bytes` and `runs_per_merge` do not affect the result. They bound per-task memory, which
    is roughly 200 times the shard size.
    """
    if not MIN_WINDOW <= window <= MAX_WINDOW:
        raise ValueError(
            f"The window must have from {MIN_WINDOW} to {MAX_WINDOW} bytes."
        )
    if runs_per_merge < 2:
        raise ValueError("A merge must take at least two runs.")
    duplicate_spans_df = _repeats(documents, window, shard_bytes, runs_per_merge)
    joined_df = wrap_row(documents, doc_order(), text_hash()).join(
        duplicate_spans_df, DOCUMENT_KEY, "left"
    )
    data = text_or_empty("row.text").cast("binary")
    spans = F.coalesce("spans", F.array())
    output_columns = {
        "text": remove_spans_from_text(data, spans),
        "spans": spans,
        "kept": remove_spans_from_bytes(data, spans),
    }
    return unwrap_row(joined_df.withColumns(output_columns), *output_columns)


@stored_result
def _repeats(
    documents: DataFrame, window: int, shard_bytes: int, runs_per_merge: int
) -> DataFrame:
    """Return the `spans` to remove from each document that contains duplicate text."""

    def search_shard(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, window)

    def merge_shards(runs: pa.Table) -> pa.Table:
        return _merge_shard_runs(runs, window)

    passages_df = shared_passages(documents, window, max(shard_bytes // 16, window))
    # Sorting is expensive relative to input size, so fix the partition count to prevent coalescing.
    shard_keys = ["large_home", "shard"]
    shards_df = _assign_shards(passages_df, shard_bytes).repartition(
        get_task_count(documents.sparkSession), *shard_keys
    )
    results_df = last_pass_df = store(
        shards_df.groupBy(*shard_keys).applyInArrow(
            search_shard, _SEARCH_RESULT_SCHEMA
        ),
        "shards",
    )
    next_pass_columns = {
        "shard": F.floor(F.col("shard") / runs_per_merge),
        "parts": F.ceil(F.col("parts") / runs_per_merge),
    }
    while not (runs_df := last_pass_df.filter(F.isnotnull("range"))).isEmpty():
        merge_groups = runs_df.withColumns(next_pass_columns).groupBy(
            *shard_keys, "range"
        )
        last_pass_df = store(
            merge_groups.applyInArrow(merge_shards, _SEARCH_RESULT_SCHEMA), "merges"
        )
        results_df = results_df.union(last_pass_df)
    sorted_offsets = (
        F.sort_array(F.flatten(F.collect_list(n))).alias(n) for n in ("starts", "ends")
    )
    spans_df = (
        results_df.filter(F.isnull("range")).groupBy(*DOCUMENT_KEY).agg(*sorted_offsets)
    )
    return select_with_barrier(
        spans_df, DOCUMENT_KEY, spans=merge_spans(F.col("starts"), F.col("ends"))
    )


def _assign_shards(passages_df: DataFrame, max_bytes: int) -> DataFrame:
    """Hash small buckets to a shared `shard`; split each `large_home` across `parts` shards."""
    sizes_df = store(
        passages_df.groupBy("home").agg(F.sum(F.length("bytes")).alias("size")), "homes"
    )
    total_bytes = sizes_df.agg(F.sum("size")).first()[0] or 1
    shard_count = max(
        -(-total_bytes // max_bytes), 2 * get_task_count(passages_df.sparkSession)
    )
    part_count = F.ceil(F.col("size") / (total_bytes / shard_count))
    skewed_df = sizes_df.filter(part_count > 1).select(
        F.col("home").alias("large_home"), part_count.alias("parts")
    )
    shard_id = F.coalesce(
        F.pmod(F.xxhash64(*_POSITION_COLUMNS), "parts"),
        F.pmod(F.xxhash64("home"), shard_count),
    )
    joined_df = passages_df.join(
        store(skewed_df, "large"), F.col("home") == F.col("large_home"), "left"
    )
    return joined_df.withColumn("shard", shard_id).drop("home")


def _record_dtype(window: int) -> np.dtype:
    return np.dtype(
        [("window", f"S{window}"), *((name, "<i8") for name in _POSITION_COLUMNS)]
    )


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Find a shard's duplicate spans; for a skewed bucket, emit other windows as sorted runs."""
    shard = shard.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])
    text, bounds = ragged.from_binary(shard["bytes"])
    passage_indices = np.repeat(np.arange(len(shard), dtype=np.int32), np.diff(bounds))
    is_full_window = (
        np.arange(window, len(text) + window) <= bounds[1:][passage_indices]
    )
    doc_orders = np.where(
        is_full_window, shard["doc_order"].to_numpy()[passage_indices], MAX_DOC_ID
    )

    suffix_array = build_suffix_array(text, window)
    group_bounds = np.append(
        np.flatnonzero(build_lcp_array(text, suffix_array, window) < window), len(text)
    )
    is_duplicate = np.empty(len(text), bool)
    is_duplicate[suffix_array] = _is_later_occurrence(
        doc_orders[suffix_array], group_bounds
    )

    def locate_windows(positions: np.ndarray) -> dict[str, np.ndarray]:
        columns = {
            name: shard[name].to_numpy()[passage_indices[positions]]
            for name in _POSITION_COLUMNS
        }
        return columns | {
            "start": columns["start"] + positions - bounds[passage_indices[positions]]
        }

    part_count = shard["parts"][0].as_py() or 0
    unresolved = (
        suffix_array[(is_full_window & ~is_duplicate)[suffix_array]]
        if part_count
        else suffix_array[:0]
    )
    range_ids = assign_hash_ranges(hash_windows(text, unresolved, window), part_count)
    range_order = np.argsort(range_ids, kind="stable")
    unresolved = unresolved[range_order]
    range_ids = range_ids[range_order]
    windows = sliding_window_view(text, window)[unresolved].view(f"S{window}").ravel()
    records = np.rec.fromarrays(
        [windows, *locate_windows(unresolved).values()], _record_dtype(window)
    )
    span_table = _build_span_table(
        **locate_windows(np.flatnonzero(is_duplicate & is_full_window)), window=window
    )
    return _build_search_results(span_table, shard, records, range_ids)


def _merge_shard_runs(runs: pa.Table, window: int) -> pa.Table:
    """Find duplicate spans across runs; if another pass follows, emit other windows as one run."""
    records, bounds = ragged.from_binary(runs["run"], _record_dtype(window))
    records = records[merge_sorted_runs(records["window"], bounds)]
    is_duplicate = _is_later_occurrence(
        records["doc_order"], ragged.find_run_bounds(records["window"])
    )
    duplicates, unresolved = (
        records[is_duplicate],
        records[~is_duplicate & (runs["parts"][0].as_py() > 1)],
    )
    duplicates = duplicates[
        np.lexsort([duplicates[name] for name in reversed(_POSITION_COLUMNS)])
    ]
    span_table = _build_span_table(
        *(duplicates[name] for name in _POSITION_COLUMNS), window
    )
    return _build_search_results(
        span_table, runs, unresolved, np.full(len(unresolved), runs["range"][0].as_py())
    )


def _build_search_results(
    span_table: pa.Table, group: pa.Table, records: np.ndarray, range_ids: np.ndarray
) -> pa.Table:
    """Return a group's duplicate spans, then one run of unresolved `records` per hash range."""
    bounds = ragged.find_run_bounds(range_ids)
    run_columns = {
        n: pa.repeat(group[n][0], len(bounds) - 1)
        for n in ("large_home", "shard", "parts")
    }
    run_columns |= {
        "range": range_ids[bounds[:-1]],
        "run": ragged.to_binary(records, bounds),
    }
    return pa.concat_tables(
        [span_table, pa.table(run_columns)], promote_options="default"
    )


def _is_later_occurrence(documents: np.ndarray, group_bounds: np.ndarray) -> np.ndarray:
    return documents > ragged.broadcast_segment_min(documents, group_bounds)


def _build_span_table(
    doc_order: np.ndarray, text_hash: np.ndarray, start: np.ndarray, window: int
) -> pa.Table:
    """Merge the sorted positions of duplicate windows into spans, with one row per document."""
    span_bounds = ragged.find_run_bounds(
        doc_order, text_hash, start - np.arange(len(start))
    )
    first = span_bounds[:-1]
    last = span_bounds[1:] - 1
    doc_bounds = ragged.find_run_bounds(doc_order[first], text_hash[first]).astype(
        np.int32
    )
    return pa.table(
        {
            "doc_order": doc_order[first[doc_bounds[:-1]]],
            "text_hash": text_hash[first[doc_bounds[:-1]]],
            "starts": pa.ListArray.from_arrays(doc_bounds, start[first]),
            "ends": pa.ListArray.from_arrays(doc_bounds, start[last] + window),
        }
    )

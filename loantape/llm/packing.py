"""Pack tokenized documents into fixed-length training sequences with little padding.

`chunk_documents` splits documents into chunks, `assign_chunks_to_sequences` gives each chunk a
sequence and offset, and `build_sequences` concatenates them. Only the chunk length histogram, which
has at most `window` rows, is collected to the driver.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from math import isqrt
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loantape.llm import ragged
from loantape.llm.packing_plan import Layout, plan_layouts
from loantape.llm.rows import doc_id, text_bytes, unwrap_row, wrap_row
from loantape.llm.runtime import store
from loantape.llm.token_ids import TOKEN_ID_DTYPE, worker_encoder
from loantape.sources.shipping import ship_package

_MAX_BATCH_BYTES = 4 * 2**20
_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "repeats",
    "base",
)


def chunk_documents(
    documents: DataFrame, tokenizer_file: str | Path, window: int, end_id: int
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and split them at multiples of `window`.

    Returns `doc_id`, `start`, `length`, `doc_tokens` and `ids` (little-endian 32-bit) per chunk.
    Null or empty text yields one chunk containing only `end_id`. Rows are chunked independently, so
    duplicate rows yield duplicate chunks. `tokenizer_file` is a `tokenizers` JSON file.
    """
    spark = documents.sparkSession
    ship_package(spark)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    eos_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()

    def tokenize_and_chunk(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_json.value)
        for batch in batches:
            for sub_batch in ragged.split_batch_by_bytes(
                batch, "text", _MAX_BATCH_BYTES
            ):
                ids_with_eos = pc.binary_join_element_wise(
                    encoder.ids(sub_batch["text"]), eos_bytes, b""
                )
                yield _build_chunk_batch(sub_batch["doc_id"], ids_with_eos, window)

    return documents.select(doc_id(), text_bytes().alias("text")).mapInArrow(
        tokenize_and_chunk,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def _build_chunk_batch(
    doc_ids: pa.Array, encoded: pa.Array, window: int
) -> pa.RecordBatch:
    ids, bounds = ragged.from_binary(encoded, TOKEN_ID_DTYPE)
    doc_lengths = np.diff(bounds)
    chunk_counts = -(-doc_lengths // window)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    starts = window * ragged.expand_ranges(np.zeros_like(chunk_counts), chunk_counts)[0]
    lengths = np.minimum(window, doc_lengths[doc_indices] - starts)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": ragged.to_binary(ids, ragged.lengths_to_bounds(lengths)),
        }
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, window: int, depth: int = 4
) -> DataFrame:
    """Add a zero-based `sequence_id` and `offset` to each chunk, preserving its other columns.

    Chunks must have `doc_id`, `start` and a `length` from 1 to `window`. Those of equal length are
    ranked in a deterministic hash order and assigned round-robin to the slots that `plan_layouts`
    allocated for that length. Adjacent chunks in that order, such as duplicates, go to different
    sequences where possible. Offsets leave no gaps within a sequence.
    """
    chunk_hash = F.xxhash64("doc_id", "start").alias("draw")
    rows = store(wrap_row(chunks, "length", chunk_hash), "pieces")
    valid_length = F.when(F.col("length").between(1, window), F.col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"{histogram[None]} pieces have no length from 1 to {window}.")
    slots = chunks.sparkSession.createDataFrame(
        _build_slot_table(plan_layouts(histogram, window, depth))
    )

    ranked = _rank_within_length(rows, histogram)
    rank = F.col("rank")
    repeats = F.col("repeats")
    in_rank_range = (rank >= F.col("first_rank")) & (rank < F.col("end_rank"))
    rank_in_slot = rank - F.col("first_rank")
    # Safe to broadcast: the plan has a few slots per length, so the window bounds its size.
    assigned = ranked.join(
        F.broadcast(slots), (F.col("length") == F.col("slot_length")) & in_rank_range
    )
    position_columns = {
        "sequence_id": F.col("first_sequence") + rank_in_slot % repeats,
        "offset": F.col("base")
        + F.call_function("div", rank_in_slot, repeats) * F.col("length"),
    }
    return unwrap_row(assigned.withColumns(position_columns), *position_columns)


def _rank_within_length(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based `rank` within each length, without sending a whole length to one task.

    The `n` chunks of a length are numbered within about `sqrt(n)` hash blocks. Only the cumulative
    sum of the block sizes is computed in a single partition.
    """
    block_counts = np.array(
        [(length, isqrt(n)) for length, n in histogram.items()], np.int64
    )
    blocks_per_length = pa.table(
        list(block_counts.reshape(-1, 2).T), ["length", "blocks"]
    )
    df = df.join(
        F.broadcast(df.sparkSession.createDataFrame(blocks_per_length)), "length"
    )
    df = df.withColumn("block", F.pmod("draw", "blocks"))
    block_key = ["length", "block"]
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("block"))
    block_ends = (
        df.groupBy(*block_key)
        .count()
        .select(*block_key, running_count.alias("block_end"))
    )
    row_number = F.row_number().over(Window.partitionBy(*block_key).orderBy("draw"))
    return df.join(block_ends, block_key).withColumn(
        "rank", F.col("block_end") - row_number
    )


def _build_slot_table(layouts: list[Layout]) -> pa.Table:
    """Build one row per layout and length, with the range of chunk ranks assigned to it."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for lengths, repeats in layouts:
        base_offset = 0
        for length, count in Counter(lengths).items():
            end_rank = next_rank[length] + count * repeats
            slots.append(
                (
                    length,
                    next_rank[length],
                    end_rank,
                    first_sequence,
                    repeats,
                    base_offset,
                )
            )
            next_rank[length] = end_rank
            base_offset += count * length
        first_sequence += repeats
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))


def build_sequences(
    assigned_chunks: DataFrame, window: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `ids` padded to `window`, plus chunk `doc_ids` and `lengths`.

    Use the lengths to build an attention mask that prevents cross-document attention.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array([pad_id], TOKEN_ID_DTYPE).tobytes())
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(concatenated_ids, window * TOKEN_ID_DTYPE.itemsize, padding).alias(
                "ids"
            ),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )

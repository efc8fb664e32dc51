"""Compute exact counts of all frequent phrases in a corpus using counting quotient filters.

1. Each task splits its texts into blocks and dictionary-encodes the words in each block.
2. Frequent words are assigned ids, which are joined to the blocks; the vocabulary is never
   broadcast. A phrase containing an infrequent word cannot be frequent, so it is safe to prune.
3. Each block counts its phrases into one filter per key shard.
4. The filters of each shard are merged. A pass has a fan-out of at most 256 and a similar fan-in,
   so each group stays about the size of a block regardless of corpus size or phrase skew.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loantape.llm import ragged
from loantape.llm.quotient_filter import (
    Counts,
    ShardedQuotientFilters,
    KeyCodec,
    count_keys,
)
from loantape.llm.rows import text_bytes
from loantape.llm.runtime import store
from loantape.llm.words import split_words
from loantape.session import get_core_count, get_task_count
from loantape.sources.ordered import add_row_number_in_stored_order
from loantape.sources.shipping import ship_package

# Phrases never span these characters.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
UNKNOWN_LANGUAGE = "und"

BLOCK_BYTES = 6 * 2**20
SHARD_WORDS = 1_000_000
BITS_PER_PASS = 8

_CODES_PER_ROW = 2048
# Sorting is faster when the high-cardinality column comes first.
_WORD_KEY = ["word", "lang"]
_BLOCK_SCHEMA = pa.schema(
    {"block": pa.int64(), "place": pa.int64()}
    | {"lang": pa.string(), "word": pa.binary(), "count": pa.int64()}
    | {"codes": pa.binary()}
)
_FILTER_SCHEMA = pa.schema(
    {
        "words": pa.int32(),
        "shard": pa.int64(),
        "origin": pa.int64(),
        "filter": pa.binary(),
    }
)


class PhraseCounts(NamedTuple):
    """The result of `count_phrases`. A word has a separate id in each language."""

    # The `total` word count per `lang`.
    languages: DataFrame
    # Each frequent `word` with its `lang`, `word_id` and `count`.
    words: DataFrame
    # Each frequent phrase of two or more words, with its word `ids` and `count`.
    phrases: DataFrame


def count_phrases(documents: DataFrame, min_count: int, max_words: int) -> PhraseCounts:
    """Count words and phrases of up to `max_words` seen at least `min_count` times per language."""
    spark = documents.sparkSession
    ship_package(spark)
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = documents.select(lang.alias("lang"), text_bytes().alias("text"))
    blocks = store(
        texts.mapInArrow(_encode_blocks, from_arrow_schema(_BLOCK_SCHEMA)), "blocks"
    )

    block_words = blocks.where(F.isnotnull("count")).drop("codes")
    word_counts = block_words.groupBy(*_WORD_KEY).agg(F.sum("count").alias("count"))
    frequent_words = store(
        word_counts.where(F.col("count") >= min_count), "frequent-words"
    )
    vocabulary = store(
        add_row_number_in_stored_order(frequent_words, [], "word_id"), "vocabulary"
    )
    vocab_size, total_words = (
        value or 1 for value in vocabulary.agg(F.count("*"), F.sum("count")).first()
    )

    num_shards = max(get_core_count(spark), total_words // SHARD_WORDS)
    num_partitions = max(get_task_count(spark), num_shards // 2)
    id_bits = vocab_size.bit_length()
    total_bits = (num_shards - 1).bit_length()
    pass_bits = [*range(BITS_PER_PASS, total_bits, BITS_PER_PASS), total_bits]

    def group_by_block(df: DataFrame, *columns: str) -> GroupedData:
        # Both sides of the cogroup derive from one DataFrame, so Spark needs fresh aliases to
        # disambiguate their columns.
        aliased = (F.col(name).alias(name) for name in ("block", "place", *columns))
        return df.select(*aliased).repartition(num_partitions, "block").groupBy("block")

    def group_by_shard(filters: DataFrame, bits: int) -> GroupedData:
        # Each pass hashes origins into fewer buckets, until each shard has only one.
        origin = F.pmod(F.xxhash64("origin"), F.lit(2 ** (total_bits - bits)))
        group_key = ["words", "shard", "origin"]
        return (
            filters.withColumn("origin", origin)
            .repartition(num_partitions, *group_key)
            .groupBy(*group_key)
        )

    schema = from_arrow_schema(_FILTER_SCHEMA)
    filters = (
        group_by_block(blocks.where(F.isnotnull("codes")), "codes")
        .cogroup(group_by_block(block_words.join(vocabulary, _WORD_KEY), "word_id"))
        .applyInArrow(
            partial(_count_block_phrases, max_words, id_bits, pass_bits[0]), schema
        )
    )
    for bits, next_bits in zip(pass_bits, pass_bits[1:]):
        filters = group_by_shard(filters, bits).applyInArrow(
            _make_shard_splitter(id_bits, bits, next_bits), schema
        )
    phrases = group_by_shard(filters, total_bits).applyInArrow(
        _make_phrase_decoder(id_bits, total_bits, min_count),
        "ids array<long>, count long",
    )
    languages = block_words.groupBy("lang").agg(F.sum("count").alias("total"))
    return PhraseCounts(languages, vocabulary, store(phrases, "phrases"))


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        for sub_batch in ragged.split_batch_by_bytes(batch, "text", BLOCK_BYTES // 8):
            buffer.append(sub_batch)
            if sum(buffered.nbytes for buffered in buffer) >= BLOCK_BYTES:
                yield pa.Table.from_batches(buffer)
                buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each block as one row per distinct word, followed by rows of `codes`.

    A word's `place` is its dictionary code, and `codes` holds the encoded text. Code 0 marks a
    phrase boundary.
    """
    for block_id, texts in enumerate(
        _iter_blocks(batches), TaskContext.get().partitionId() << 32
    ):
        words = split_words(texts["text"], PHRASE_DELIMITERS)
        langs = texts["lang"].combine_chunks().dictionary_encode()
        lang_codes = np.repeat(
            langs.indices.to_numpy().astype(np.int64), np.diff(words.bounds)
        )
        word_keys = pa.array(lang_codes << 32 | words.codes).dictionary_encode()
        codes = word_keys.indices.to_numpy() + 1
        distinct_keys = word_keys.dictionary.to_numpy()
        yield _build_block_batch(
            block_id,
            lang=langs.dictionary.take(distinct_keys >> 32),
            word=words.spellings.take(distinct_keys & 0xFFFFFFFF),
            count=pa.array(np.bincount(codes)[1:]),
        )
        delimited_codes = np.insert(codes, np.flatnonzero(words.opens), 0)
        row_bounds = np.append(
            np.arange(0, len(delimited_codes), _CODES_PER_ROW), len(delimited_codes)
        )
        yield _build_block_batch(
            block_id, codes=ragged.to_binary(delimited_codes, row_bounds)
        )


def _build_block_batch(block: int, **columns: pa.Array) -> pa.RecordBatch:
    num_rows = max(map(len, columns.values()))
    null_columns = {
        field.name: pa.nulls(num_rows, field.type) for field in _BLOCK_SCHEMA
    }
    position_columns = {
        "block": np.full(num_rows, block),
        "place": np.arange(1, num_rows + 1),
    }
    return pa.record_batch(null_columns | position_columns | columns, _BLOCK_SCHEMA)


def _count_block_phrases(
    max_words: int, id_bits: int, shard_bits: int, text: pa.Table, known: pa.Table
) -> pa.Table:
    codes, _ = ragged.from_binary(text.sort_by("place")["codes"], np.int32)
    code_to_id = np.zeros(codes.max() + 1, np.min_scalar_type(2**id_bits - 1))
    code_to_id[known["place"].to_numpy()] = known["word_id"].to_numpy()
    ids = np.append(code_to_id[codes], code_to_id[0])
    starts, tables = np.flatnonzero(ids), []
    for num_words in range(2, max_words + 1):
        starts = starts[ids[starts + num_words - 1] != 0]
        codec = KeyCodec(num_words, id_bits)
        key_counts = count_keys(
            codec.encode([ids[starts + offset] for offset in range(num_words)])
        )
        tables.append(
            _build_filter_table(
                ShardedQuotientFilters(codec, shard_bits),
                key_counts,
                text["block"][0].as_py(),
            )
        )
    return pa.concat_tables(tables)


def _build_filter_table(
    filters: ShardedQuotientFilters, key_counts: Counts, origin: int
) -> pa.Table:
    rows = [
        {"words": filters.codec.words, "shard": shard, "origin": origin, "filter": data}
        for shard, data in filters.split(key_counts)
    ]
    return pa.Table.from_pylist(rows, _FILTER_SCHEMA)


def _merge_shard_filters(
    id_bits: int, shard_bits: int, group: pa.Table
) -> tuple[KeyCodec, Counts]:
    codec = KeyCodec(group["words"][0].as_py(), id_bits)
    shard = group["shard"][0].as_py()
    return codec, ShardedQuotientFilters(codec, shard_bits).merge(
        shard, group["filter"].to_pylist()
    )


def _make_shard_splitter(
    id_bits: int, shard_bits: int, next_bits: int
) -> Callable[[pa.Table], pa.Table]:
    def merge_and_split(group: pa.Table) -> pa.Table:
        codec, key_counts = _merge_shard_filters(id_bits, shard_bits, group)
        return _build_filter_table(
            ShardedQuotientFilters(codec, next_bits),
            key_counts,
            group["origin"][0].as_py(),
        )

    return merge_and_split


def _make_phrase_decoder(
    id_bits: int, shard_bits: int, min_count: int
) -> Callable[[pa.Table], pa.Table]:
    def decode_frequent_phrases(group: pa.Table) -> pa.Table:
        codec, key_counts = _merge_shard_filters(id_bits, shard_bits, group)
        keys, counts = key_counts.select(key_counts.counts >= min_count)
        ids = codec.decode(keys).T.ravel().astype(np.int64)
        bounds = np.arange(len(counts) + 1, dtype=np.int32) * codec.words
        return pa.table({"ids": pa.ListArray.from_arrays(bounds, ids), "count": counts})

    return decode_frequent_phrases

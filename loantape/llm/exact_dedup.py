"""Find exact duplicate documents, ignoring ASCII case, with an extendible hash index.

The index is a directory on storage shared by all executors:

    directory/            slot, local_depth, bucket
    buckets/bucket=<n>/   the entries of one key range, storing each distinct text once
    members/              every indexed row and its entry ID

Each task deduplicates frequent texts before the shuffle, so even a text that makes up a third of
the corpus causes little skew. Each bucket is processed by a single task, which chains entries with
the same key, compares their bytes, and points each to the canonical (`head`) entry for its text.
Equality is never decided by hash alone.
"""

from collections import OrderedDict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loantape.llm.hash_directory import HashDirectory
from loantape.llm.rows import doc_id, filter_documents_by_keys, text_bytes, text_hash
from loantape.llm.runtime import lean_storage
from loantape.operators.skew import join_hot_keys
from loantape.session import get_task_count
from loantape.sources.scratch import materialize, scratch_path, scratch_scope
from loantape.sources.shipping import ship_package

# The directory is broadcast, so it is capped at four million slots. Beyond that, buckets overflow.
MAX_DEPTH = 22

_ENTRY_OVERHEAD_BYTES = 48
_RECENT_CACHE_BYTES = 16 * 2**20
_TABLE_SCHEMAS = {
    "directory": "slot long, local_depth long, bucket int",
    "buckets": "key long, entry long, head long, text binary, bucket int",
    "members": "doc_id long, text_hash long, entry long",
}


@dataclass(frozen=True)
class TextIndex:
    """A persisted index of the lowercased texts in a corpus."""

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str,
        bucket_bytes: int = 64 * 2**20,
        key_bits: int = 64,
    ) -> Self:
        """Build an index of the documents at a new path.

        Buckets are split until each holds at most `bucket_bytes` and there is one for every core.
        Reducing `key_bits` lengthens the collision chains but does not affect the results.
        """
        index = cls(documents.sparkSession, path)
        with lean_storage(index.spark), scratch_scope(index.spark):
            rows = materialize(_with_entry_ids(documents, key_bits), "entries")
            rows.select("doc_id", "text_hash", "entry").write.parquet(f"{path}/members")
            entries = rows.filter(F.col("load").isNotNull())
            directory = _build_directory(entries, bucket_bytes)
            index._write_directory(directory)
            index._write_buckets(entries, directory)
        return index

    def table(self, name: str) -> DataFrame:
        """Read the `directory`, `buckets` or `members` table."""
        return self.spark.read.schema(_TABLE_SCHEMAS[name]).parquet(
            f"{self.path}/{name}"
        )

    def groups(self) -> DataFrame:
        """Return `members` with `head`, `keep_id`, `group_size`, `kept` and `text_sha256` added.

        The largest `doc_id` in each duplicate group is kept. Null and empty texts form one group.
        Repeated rows each count toward `group_size`, and are all kept if their ID is the largest.
        """
        entries = self.table("buckets")
        members = self.table("members").join(entries.select("entry", "head"), "entry")
        digest = F.sha2("text", 256).alias("text_sha256")
        head_digests = entries.filter("entry = head").select("head", digest)
        group_stats = members.groupBy("head").agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        with_stats = join_hot_keys(
            members, group_stats.join(head_digests, "head"), "head"
        )
        return with_stats.withColumn("kept", F.equal_null("doc_id", "keep_id"))

    def _write_directory(self, directory: HashDirectory) -> None:
        slots = {
            "slot": np.arange(2**directory.depth),
            "local_depth": directory.local_depths,
            "bucket": directory.buckets.astype(np.int32),
        }
        self.spark.createDataFrame(pa.table(slots)).write.parquet(
            f"{self.path}/directory"
        )

    def _write_buckets(self, entries: DataFrame, directory: HashDirectory) -> None:
        (
            entries.withColumn("slot", _key_prefix(directory.depth))
            .join(F.broadcast(self.table("directory")), "slot")
            .select("bucket", "key", "entry", "text")
            .repartitionById(int(directory.buckets[-1]) + 1, "bucket")
            .sortWithinPartitions("key", "entry")
            .mapInArrow(_resolve_hash_chains, _TABLE_SCHEMAS["buckets"])
            .write.partitionBy("bucket")
            .parquet(f"{self.path}/buckets")
        )


def find_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Index the documents in the shared scratch directory and return `TextIndex.groups`."""
    return TextIndex.build(
        documents, scratch_path(documents.sparkSession, "text-index")
    ).groups()


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate documents by text, keeping one row with the largest `doc_id` in each group."""
    kept_groups = (
        find_duplicate_groups(documents).filter("kept").groupBy("doc_id", "head")
    )
    return filter_documents_by_keys(
        documents, kept_groups.agg(F.min("text_hash").alias("text_hash"))
    )


def _key_prefix(bits: int) -> Column:
    return F.shiftrightunsigned("key", 64 - bits) if bits else F.lit(0).cast("long")


def _with_entry_ids(documents: DataFrame, key_bits: int) -> DataFrame:
    """Assign each row an `entry` ID. An entry's first row also has its `text`, `key` and `load`."""
    ship_package(documents.sparkSession)
    rows = documents.select(
        doc_id(), text_hash(), text_bytes().alias("text")
    ).mapInArrow(
        _assign_entry_ids, "doc_id long, text_hash long, entry long, text binary"
    )
    key = F.xxhash64("text").bitwiseAND(-1 << (64 - key_bits))
    return rows.withColumns(
        {"key": key, "load": F.length("text") + _ENTRY_OVERHEAD_BYTES}
    )


def _assign_entry_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign a new entry ID to each text that is not in the task's LRU cache."""
    entry_counter = count(TaskContext.get().partitionId() << 33)
    lru_cache, cached_bytes = OrderedDict(), 0
    for batch in batches:
        entry_ids, new_texts = [], []
        for text in (scalar.as_py().lower() for scalar in batch["text"]):
            if is_new := text not in lru_cache:
                while cached_bytes > _RECENT_CACHE_BYTES:
                    cached_bytes -= (
                        len(lru_cache.popitem(last=False)[0]) + _ENTRY_OVERHEAD_BYTES
                    )
                lru_cache[text] = next(entry_counter)
                cached_bytes += len(text) + _ENTRY_OVERHEAD_BYTES
            lru_cache.move_to_end(text)
            entry_ids.append(lru_cache[text])
            new_texts.append(text if is_new else None)
        rows = batch.drop_columns("text").append_column(
            "entry", pa.array(entry_ids, pa.int64())
        )
        yield rows.append_column("text", pa.array(new_texts, pa.binary()))


def _build_directory(entries: DataFrame, bucket_bytes: int) -> HashDirectory:
    total_bytes = entries.agg(F.sum("load")).first()[0] or 1
    capacity = min(bucket_bytes, 2 * total_bytes / get_task_count(entries.sparkSession))
    # Use two more bits than a uniform distribution needs, so skewed buckets can be split further.
    max_depth = min(MAX_DEPTH, int(total_bytes / capacity).bit_length() + 2)
    prefix_totals = entries.groupBy(_key_prefix(max_depth)).sum("load").toArrow()
    prefix_loads = np.bincount(
        prefix_totals[0].to_numpy(), prefix_totals[1].to_numpy(), 2**max_depth
    )
    return HashDirectory.single_bucket().grown(prefix_loads, capacity)


def _resolve_hash_chains(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set each entry's `head` to the first entry with identical text. Input must be sorted by key."""
    chain_key, chain = None, []
    for batch in batches:
        heads = []
        for key, entry, text in zip(
            *(batch[name].to_pylist() for name in ("key", "entry", "text"))
        ):
            if key != chain_key:
                chain_key, chain = key, []
            head = next((head for head, head_text in chain if head_text == text), entry)
            if head == entry:
                chain.append((entry, text))
            heads.append(head)
        is_duplicate = batch["entry"].to_numpy() != np.array(heads, np.int64)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "entry": batch["entry"],
                "head": pa.array(heads, pa.int64()),
                "text": batch["text"].take(
                    pa.array(np.arange(len(heads)), mask=is_duplicate)
                ),
                "bucket": batch["bucket"],
            }
        )

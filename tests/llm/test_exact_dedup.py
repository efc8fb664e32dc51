"""Test the extendible hash index against grouping directly by text."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.dataset as ds
import pytest

from loantape.llm.exact_dedup import TextIndex, drop_exact_duplicates
from loantape.llm.hash_directory import HashDirectory
from tests.llm.brute_force import ascii_lower
from tests.llm.samples import EDGE_CASE_DOCS, SCHEMA, documents, make_prose


def test_directory_doubles_and_splits_only_overflowing_buckets():
    directory = HashDirectory.single_bucket().grown(
        np.array([6, 6, 1, 1, 1, 1, 1, 1]), capacity=10
    )
    assert directory.local_depths.tolist() == [3, 3, 2, 2, 1, 1, 1, 1]
    assert directory.buckets.tolist() == [0, 1, 2, 2, 3, 3, 3, 3]
    resized = directory.grown(np.array([99, 6, 1, 1, 4, 4, 4, 4]), capacity=10)
    assert (resized.depth, resized.buckets.tolist()) == (3, [0, 1, 2, 2, 3, 3, 4, 4])


@pytest.mark.parametrize("key_bits", [64, 2])
def test_groups_by_text_bytes_despite_hash_collisions(spark, tmp_path, key_bits):
    rows = [
        *EDGE_CASE_DOCS,
        *(
            (n, "Common" if n % 3 == 0 else make_prose(n % 400, 2))
            for n in range(100, 1000)
        ),
    ]
    index = TextIndex.build(documents(spark, rows), str(tmp_path), 20_000, key_bits)
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(ascii_lower(text), []).append(doc_id)
    expected = Counter()
    for text, ids in ids_by_text.items():
        keep_id, digest = (
            max(set(ids) - {None}, default=None),
            sha256(text.encode()).hexdigest(),
        )
        expected.update(
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        )
    groups_df = index.groups().select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )
    assert Counter(map(tuple, groups_df.collect())) == expected

    entries = (
        ds.dataset(tmp_path / "buckets", partitioning="hive").to_table().to_pylist()
    )
    heads = [(e["text"].decode(), e["head"]) for e in entries if e["text"] is not None]
    assert sorted(text for text, _ in heads) == sorted(ids_by_text)
    buckets_in_key_order = [
        entry["bucket"]
        for entry in sorted(entries, key=lambda entry: entry["key"] % 2**64)
    ]
    assert (
        buckets_in_key_order == sorted(buckets_in_key_order)
        and len(set(buckets_in_key_order)) > 2
    )
    # The 300 duplicates of one text are pre-aggregated into one bucket entry per task.
    hot_key_entries = [
        entry for entry in entries if entry["head"] == dict(heads)["common"]
    ]
    assert len(hot_key_entries) <= spark.sparkContext.defaultParallelism


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [*EDGE_CASE_DOCS, (20, "Same id"), (20, "SAME ID")]
    deduplicated = drop_exact_duplicates(documents(spark, rows)).collect()
    assert Counter(ascii_lower(row.text) for row in deduplicated) == Counter(
        {ascii_lower(t) for _, t in rows}
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [3, 4, 6, 7, 8, 9, 9, None, -12, 2**40, 14, 15, 20]
    )
    assert all(
        list(row.asDict()) == SCHEMA.names and row["row"] == "extra"
        for row in deduplicated
    )

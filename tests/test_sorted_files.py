"""Test concatenation and merging of sorted files against an in-memory sort."""

import re
from datetime import date
from itertools import batched
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loantape.sources import parquet_tasks, sorted_files
from loantape.sources.scratch import scratch_path, stored_at
from tests.builders import make_df
from tests.support import final_plan, collect_sorted

SCHEMA = "cik string, day date, payload bigint"


@pytest.fixture(autouse=True)
def small_parts(monkeypatch):
    monkeypatch.setattr(sorted_files, "MAX_PART_ROWS", 700)
    monkeypatch.setattr(parquet_tasks, "BATCH_ROWS", 64)


def make_skewed_rows(seed: int, count: int) -> list[tuple]:
    """Return sorted rows with many duplicate sort keys, about half of them for one filer."""
    rng = Random(seed)
    ciks = [None, "a b+c%20/=", "é", "\uffff", "🏢", *["0000000007"] * 5]
    days = [None, date(1, 1, 1), date(2021, 5, 1), date(9999, 12, 31)]
    rows = [
        (rng.choice(ciks), rng.choice(days), seed * 10**6 + n) for n in range(count)
    ]
    return sorted(rows, key=undated_last)


def undated_last(row: tuple) -> tuple:
    return (row[0] or "").encode(), row[1] is None, row[1]


def stored(spark, rows):
    options = {"maxRecordsPerFile": 450, "parquet.block.row.count.limit": 200}
    return stored_at(
        make_df(spark, SCHEMA, rows).coalesce(2), scratch_path(spark, "run"), **options
    )


def partition_sizes(df) -> list[int]:
    return [
        count
        for _, count in collect_sorted(
            df.groupBy(F.spark_partition_id().alias("n")).count()
        )
    ]


@settings(deadline=None, max_examples=200)
@given(*[st.lists(st.integers(0, 20), max_size=30).map(sorted)] * 2, st.integers(1, 7))
def test_batch_merge_is_stable_for_any_batch_size(
    left_values, right_values, batch_size
):
    def iter_batches(values, run_id):
        for chunk in batched(values, batch_size):
            yield pa.record_batch({"v": chunk, "run": [run_id] * len(chunk)})

    sort_key = parquet_tasks.SortKey(["v"], ())
    batches = parquet_tasks.merge_sorted_batches(
        iter_batches(left_values, 0), iter_batches(right_values, 1), sort_key
    )
    actual = [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
    assert actual == sorted(
        [(v, 0) for v in left_values] + [(v, 1) for v in right_values]
    )


@pytest.mark.parametrize("sizes", [(3000, 900), (0, 10), (10, 0), (0, 0)])
def test_merges_sorted_tables_into_bounded_partitions_without_shuffle_or_sort(
    spark, sizes
):
    old_rows, new_rows = (
        make_skewed_rows(seed, count) for seed, count in enumerate(sizes)
    )
    merged_df = sorted_files.merged(
        stored(spark, old_rows), stored(spark, new_rows), ["cik", "day"], ["day"]
    )
    assert list(map(tuple, merged_df.collect())) == sorted(
        old_rows + new_rows, key=undated_last
    )
    assert (
        not re.search("Exchange|Sort", final_plan(merged_df))
        and max([0, *partition_sizes(merged_df)]) <= 900
    )


def test_reads_table_in_order_with_equal_size_partitions(spark):
    rows = make_skewed_rows(1, 3000)
    ordered_df = sorted_files.read_in_stored_order(stored(spark, rows))
    assert list(map(tuple, ordered_df.collect())) == rows and partition_sizes(
        ordered_df
    ) == [700] * 4 + [200]


def test_small_files_are_coalesced_into_batches(tmp_path):
    uris = [(tmp_path / f"{file_no}.parquet").as_uri() for file_no in range(50)]
    for file_no, uri in enumerate(uris):
        pq.write_table(pa.table({"payload": [2 * file_no, 2 * file_no + 1]}), uri)
    file_splits = pa.record_batch({"uri": uris, "_first": [0] * 50})
    batches = list(
        parquet_tasks.read_pieces(
            pa.schema({"payload": pa.int64()}), 100, [file_splits]
        )
    )
    assert list(map(len, batches)) == [64, 36]
    assert pa.Table.from_batches(batches)["payload"].to_pylist() == list(range(100))

"""Tests for the hypergeometric communication matrix and the shuffle based on it."""

from collections import Counter
from math import comb

import numpy as np
import pyarrow.parquet as pq
import pytest

from loantape.llm import sharding
from tests.llm.samples import EDGE_CASE_DOCS, documents
from tests.support import final_plan


def test_matrix_has_exact_marginals_beyond_a_billion_rows():
    sent = np.array([10**11, 0, 7, 3 * 10**10, 1])
    received = np.array([13 * 10**10, 3, 0, 5])
    matrix = np.stack(
        [sharding.CommunicationMatrix(sent, received, -1).row(n) for n in range(5)]
    )
    assert matrix.min() >= 0
    assert (matrix.sum(axis=1) == sent).all() and (matrix.sum(axis=0) == received).all()


def test_matrix_row_follows_hypergeometric_distribution():
    sent = np.array([2, 3, 1, 3])
    received = np.array([2, 3, 4])
    num_draws = 3000
    matrices = (
        sharding.CommunicationMatrix(sent, received, seed) for seed in range(num_draws)
    )
    frequencies = Counter(tuple(matrix.row(1)) for matrix in matrices)
    assert len(frequencies) == 9
    for (a, b, c), count in frequencies.items():
        probability = comb(2, a) * comb(3, b) * comb(4, c) / comb(9, 3)
        assert count / num_draws == pytest.approx(
            probability, abs=4 * (probability / num_draws) ** 0.5
        )


def test_shards_are_balanced_contiguous_deterministic_and_well_shuffled(spark):
    df = spark.range(20_003, numPartitions=7).where("id < 9000 OR id > 14000")
    first_run, second_run = (
        sharding.shuffle_into_shards(df, 3, seed=5).toPandas() for _ in range(2)
    )
    assert sorted(first_run.id) == [n for n in range(20_003) if not 9000 <= n <= 14000]
    assert sorted(first_run.values.tolist()) == sorted(second_run.values.tolist())
    for shard, size in enumerate([5001, 5001, 5000]):
        shard_rows = first_run[first_run.shard == shard].sort_values("slot")
        assert shard_rows.slot.tolist() == list(range(size))
        assert (
            abs(shard_rows.id.corr(shard_rows.slot)) < 0.06
            and abs(shard_rows.id.autocorr()) < 0.06
        )
        assert shard_rows.id.mean() == pytest.approx(first_run.id.mean(), rel=0.04)


def test_writes_all_edge_case_rows_with_more_shards_than_rows(spark, tmp_path):
    sharded_df = sharding.shuffle_into_shards(
        documents(spark, EDGE_CASE_DOCS), shards=24
    )
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    written = pq.read_table(tmp_path / "shards").to_pylist()
    assert Counter((row["doc_id"], row["text"]) for row in written) == Counter(
        EDGE_CASE_DOCS
    )
    positions = sorted((row["shard"], row["slot"], row["place"]) for row in written)
    assert positions == [(shard, 0, "extra") for shard in range(len(EDGE_CASE_DOCS))]


def test_single_exchange_sorts_each_shard_by_slot_across_files(spark, tmp_path):
    sharded_df = sharding.shuffle_into_shards(spark.range(1000), shards=2)
    assert final_plan(sharded_df).count("Exchange") == 1
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=1/part-*"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(500))

"""Tests for SimHash fingerprints, the tiled Hamming join and clustering, against brute force."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from loantape.llm.hamming_join import (
    split_into_tiles,
    build_bucket_masks,
    find_spanning_edges,
    to_star_edges,
    find_tile_edges,
)
from loantape.llm.simhash import drop_near_duplicates, near_copy_groups
from tests.builders import make_df
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_DOCS, SCHEMA, documents, make_prose


def signed(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


@pytest.mark.parametrize("lanes, masks", [(1, 1), (2, 4), (2**20, 10), (2**30, 20)])
def test_any_three_bit_flips_leave_at_least_one_mask_unaffected(lanes, masks):
    bucket_masks = build_bucket_masks(3, lanes)
    assert len(bucket_masks) == masks
    for bits in combinations([1 << bit for bit in range(64)], 3):
        assert any(not mask & sum(bits) for mask in bucket_masks)


def test_star_edges_link_each_value_to_its_component_minimum():
    chain = Random(1).sample(range(-500, 500), 1000)
    edges = np.array([*zip(chain, chain[1:]), (900, 800)]).T
    expected = {value: -500 for value in range(-499, 500)} | {900: 800}
    assert dict(to_star_edges(edges).T.tolist()) == expected


def test_tile_pairs_are_pruned_only_when_popcount_gap_exceeds_radius():
    popcount_1, popcount_4, popcount_5 = split_into_tiles(
        np.array([0b11111, 0b1, 0b1111]), size=1
    )
    assert find_tile_edges([(popcount_4, popcount_1)], radius=3).tolist() == [
        [0b1111],
        [0b1],
    ]
    unreadable_tile = popcount_5._replace(values=None)
    assert (
        find_tile_edges(
            [(popcount_1, unreadable_tile), (unreadable_tile, popcount_1)], radius=3
        ).size
        == 0
    )


def test_small_tiles_and_lanes_preserve_connectivity_without_emitting_all_pairs(spark):
    rng, fingerprints = Random(2), set()
    for current in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]:
        for _ in range(12):
            fingerprints.add(current)
            current ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
    fingerprints |= {0xABCDEF << 30 | low_bits for low_bits in range(256)}
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(signed(value),) for value in fingerprints]
    )
    edges = find_spanning_edges(
        fingerprints_df, radius=3, tile_size=32, lane_size=100
    ).collect()
    roots = dict(to_star_edges(np.array(edges).T).T.tolist())
    groups = [
        set(map(signed, group)) for group in brute_force.hamming_groups(fingerprints, 3)
    ]
    assert roots == {
        value: min(group) for group in groups for value in group - {min(group)}
    }
    assert len(edges) < 256 * 92 / 2 / 3


def test_groups_match_brute_force_on_edge_cases_and_near_duplicates(spark):
    words = make_prose(20, 60).split()
    rows = [*EDGE_CASE_DOCS, *((100 - n, " ".join(words[4 * n :])) for n in range(40))]
    fingerprints = [brute_force.simhash(text) for _, text in rows]
    expected = Counter()
    groups = brute_force.hamming_groups(set(fingerprints), 3)
    for group in groups:
        members = [
            (doc_id, value)
            for (doc_id, _), value in zip(rows, fingerprints)
            if value in group
        ]
        component_id = min((doc_id for doc_id, _ in members), key=brute_force.id_order)
        expected.update(
            (doc_id, signed(value), component_id) for doc_id, value in members
        )
    actual_df = near_copy_groups(documents(spark, rows)).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert Counter(map(tuple, actual_df.collect())) == expected
    assert max(map(len, groups)) > 5


def test_keeps_one_row_per_group_with_all_columns(spark):
    deduped = drop_near_duplicates(documents(spark, EDGE_CASE_DOCS)).collect()
    expected = [1, 4, 5, 8, 9, 9, None, -12, 2**40, 14, 15]
    assert Counter(row.doc_id for row in deduped) == Counter(expected)
    assert all(
        list(row.asDict()) == SCHEMA.names and row.fingerprint == "extra"
        for row in deduped
    )

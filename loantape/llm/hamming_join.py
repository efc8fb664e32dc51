"""Join 64-bit fingerprints within a Hamming radius, using exact tile-by-tile comparison.

Fingerprints are sorted by popcount and split into tiles. Two tiles are compared with one vectorized
XOR and bit count over all their pairs. Tiles whose popcount ranges are further apart than the
radius cannot contain a match and are skipped.

That alone prunes only half of all pairs, leaving the work quadratic in the corpus size, so tiles
are built within hash buckets (the `lane` column). Fingerprints within the radius agree on at least
one of a few bit masks, and each bucket holds all fingerprints with certain values under one mask.
Every matching pair therefore shares a bucket.
"""

from collections.abc import Iterable
from itertools import combinations, combinations_with_replacement, count, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantape.llm.runtime import store
from loantape.session import get_task_count
from loantape.sources.shipping import ship_package

_GROUP_KEY = ["lane", "low_part", "high_part"]


class Tile(NamedTuple):
    """A block of fingerprints with its minimum and maximum popcount."""

    values: np.ndarray
    fewest: int
    most: int


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, tile_size: int = 256, lane_size: int = 8192
) -> DataFrame:
    """Return (`fingerprint`, `other`) edges spanning the components of all pairs within `radius`.

    `fingerprints` must be a materialized table of distinct values. The matches from each tile pair
    are immediately reduced to star edges, so a dense cluster does not emit all of its pairs.
    `tile_size` and `lane_size` do not affect the connected components.
    """
    if not 0 <= radius < 32:
        raise ValueError("The radius must be from 0 to 31 bits.")
    spark = fingerprints.sparkSession
    ship_package(spark)

    def compare_group(group: pa.Table) -> pa.Table:
        values = group["fingerprint"].to_numpy()
        parts = group["part"].to_numpy()
        low_part, high_part = (group[name][0].as_py() for name in _GROUP_KEY[1:])
        left, right = (
            split_into_tiles(values[parts == part], tile_size)
            for part in (low_part, high_part)
        )
        tile_pairs = (
            combinations_with_replacement(left, 2)
            if low_part == high_part
            else product(left, right)
        )
        return pa.table(
            list(find_tile_edges(tile_pairs, radius)), ["fingerprint", "other"]
        )

    # Buckets are small but CPU-heavy, so fix the partition count to keep AQE from coalescing them.
    partitioned = _assign_comparison_groups(
        fingerprints, radius, lane_size
    ).repartition(get_task_count(spark), *_GROUP_KEY)
    return partitioned.groupBy(*_GROUP_KEY).applyInArrow(
        compare_group, "fingerprint long, other long"
    )


def _assign_comparison_groups(
    fingerprints: DataFrame, radius: int, lane_size: int
) -> DataFrame:
    """Assign fingerprints to buckets, splitting oversized ones into parts to compare pairwise."""
    num_buckets = fingerprints.count() // lane_size + 1
    bucket_ids = (
        mask_index * num_buckets
        + F.pmod(F.xxhash64(F.col("fingerprint").bitwiseAND(mask)), num_buckets)
        for mask_index, mask in enumerate(build_bucket_masks(radius, num_buckets))
    )
    bucketed = fingerprints.withColumn("lane", F.explode(F.array(*bucket_ids)))
    part_counts = bucketed.groupBy("lane").agg(
        F.ceil(F.count("*") / (2 * lane_size)).alias("parts")
    )
    num_parts = F.coalesce("parts", F.lit(1))
    return (
        bucketed.join(
            store(part_counts.filter("parts > 1"), "crowded-lanes"), "lane", "left"
        )
        .withColumn("part", F.pmod(F.xxhash64("lane", "fingerprint"), num_parts))
        .withColumn("met", F.explode(F.sequence(F.lit(0), num_parts - 1)))
        .select(
            "lane",
            F.least("part", "met"),
            F.greatest("part", "met"),
            "part",
            "fingerprint",
        )
        .toDF(*_GROUP_KEY, "part", "fingerprint")
    )


def build_bucket_masks(radius: int, num_buckets: int) -> list[int]:
    """Return signed bit masks such that fingerprints within `radius` agree on at least one.

    Each mask has enough bits to distinguish `num_buckets` buckets.
    """
    if num_buckets == 1:
        return [0]
    blocks_per_mask = next(
        n for n in count(1) if 2 ** (64 * n // (radius + n)) >= num_buckets
    )
    num_blocks = radius + blocks_per_mask
    blocks = [
        sum(1 << bit for bit in range(offset, 64, num_blocks))
        for offset in range(num_blocks)
    ]
    return [
        (sum(subset) + 2**63) % 2**64 - 2**63
        for subset in combinations(blocks, blocks_per_mask)
    ]


def split_into_tiles(values: np.ndarray, size: int) -> list[Tile]:
    """Sort fingerprints by popcount and split them into tiles of at most `size` values."""
    popcounts = np.bitwise_count(values.view(np.uint64))
    order = np.argsort(popcounts, kind="stable")
    tile_indices = (
        order[start : start + size] for start in range(0, len(values), size)
    )
    return [
        Tile(values[idx], int(popcounts[idx[0]]), int(popcounts[idx[-1]]))
        for idx in tile_indices
    ]


def find_tile_edges(tile_pairs: Iterable[tuple[Tile, Tile]], radius: int) -> np.ndarray:
    """Find the fingerprint pairs within `radius` in each tile pair and return them as star edges."""
    edges = [np.empty((2, 0), np.int64)]
    for left, right in tile_pairs:
        if max(left.fewest - right.most, right.fewest - left.most) > radius:
            continue
        distances = np.bitwise_count(
            (left.values[:, None] ^ right.values).view(np.uint64)
        )
        rows, columns = np.divmod(
            np.flatnonzero(distances <= radius), len(right.values)
        )
        if len(rows):
            edges.append(
                to_star_edges(np.stack([left.values[rows], right.values[columns]]))
            )
    return to_star_edges(np.hstack(edges))


def to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Replace the edges with one from each non-root value to its connected component's minimum."""
    values, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(values))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        endpoints = parents[endpoints]
    return np.stack([values, values[parents]])[:, values != values[parents]]

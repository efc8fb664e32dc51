"""Find all fingerprints within a Hamming radius of each other using permuted block tables.

This follows Manku et al., "Detecting Near-Duplicates for Web Crawling" (2007). The 64 bits are
split into `radius + spare_blocks` blocks, so near duplicates match on at least `spare_blocks` of
them. Each combination of that many blocks gets a table and forms the prefix of its bit permutation.
Fingerprints are compared only within a bucket of equal prefixes, and a pair is counted only in the
first table where it collides. Large buckets are split into tiles and compared across many tasks.
Bucket size is never capped, so no pair is missed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantape.llm import ragged
from loantape.llm.fingerprints import FINGERPRINT_BITS
from loantape.llm.rows import MAX_DOC_ID, doc_order, unwrap_row, wrap_row
from loantape.llm.runtime import store
from loantape.operators.skew import join_hot_keys
from loantape.session import get_task_count
from loantape.sources.shipping import ship_package

TILE = 512

_PAIRS_PER_BATCH = 500_000
_BUCKET_KEY = ["table", "leading"]


@dataclass(frozen=True)
class BlockTables:
    """Block table settings. More `spare_blocks` means more tables but fewer chance collisions.

    The default gives 20 tables with prefixes of about 32 bits, which suits billions of documents.
    """

    radius: int = 3
    spare_blocks: int = 3

    def __post_init__(self):
        if (
            self.radius < 0
            or not 0 < self.spare_blocks <= FINGERPRINT_BITS - self.radius
        ):
            raise ValueError(
                f"The radius and at least one spare block must fit in {FINGERPRINT_BITS} bits."
            )

    @property
    def masks(self) -> np.ndarray:
        """The bitmask that selects each table's prefix bits."""
        bounds = (
            np.linspace(0, FINGERPRINT_BITS, self.radius + self.spare_blocks + 1)
            .astype(int)
            .tolist()
        )
        block_masks = [2**end - 2**start for start, end in pairwise(bounds)]
        masks = list(map(sum, combinations(block_masks, self.spare_blocks)))
        return np.array(masks, np.uint64).view(np.int64)


def find_near_fingerprint_pairs(
    df: DataFrame, tables: BlockTables = BlockTables()
) -> DataFrame:
    """Return all pairs of distinct values within the radius, with `fingerprint` < `other`."""

    def emit_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matches in _iter_matches(batches, tables):
            left = matches["fingerprint"].to_numpy()
            right = matches["other"].to_numpy()
            yield from matches.select(["fingerprint", "other"]).filter(
                left < right
            ).to_batches()

    fingerprints = store(
        df.select(F.col("fingerprint").alias("other")).dropna().distinct(), "prints"
    )
    return _build_tile_pairs(fingerprints, tables).mapInArrow(
        emit_pairs, "fingerprint long, other long"
    )


def with_neighbor_stats(
    df: DataFrame, tables: BlockTables = BlockTables()
) -> DataFrame:
    """Add neighbor statistics to a materialized DataFrame with `doc_id` and `fingerprint`.

    `n_near` counts the other rows within the radius, and `first_near_id` is the minimum ID among
    them and the row itself. Both are null for a null fingerprint. Duplicate fingerprints are looked
    up once, and each task returns at most one row per input fingerprint.
    """

    def aggregate_matches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for matches in _iter_matches(batches, tables):
            totals = matches.group_by("fingerprint").aggregate(
                [("rows", "sum"), ("first", "min")]
            )
            yield from totals.rename_columns(
                ["fingerprint", "rows", "first"]
            ).to_batches()

    wrapped = wrap_row(df, doc_order(), "fingerprint")
    fingerprint_stats = (
        wrapped.groupBy("fingerprint").agg(F.count("*"), F.min("doc_order")).dropna()
    )
    fingerprints = store(fingerprint_stats.toDF("other", "rows", "first"), "prints")
    neighbor_stats = (
        _build_tile_pairs(fingerprints, tables)
        .mapInArrow(aggregate_matches, "fingerprint long, rows long, first long")
        .union(fingerprints)
        .groupBy("fingerprint")
        .agg(
            (F.sum("rows") - 1).alias("n_near"),
            F.nullif(F.min("first"), F.lit(MAX_DOC_ID)).alias("first_near_id"),
        )
    )
    joined = wrapped.join(store(neighbor_stats, "neighbors"), "fingerprint", "left")
    return unwrap_row(joined, "n_near", "first_near_id")


def _build_tile_pairs(fingerprints: DataFrame, tables: BlockTables) -> DataFrame:
    """Pair each bucket's tiles: one's fingerprints as `probes`, the other's full rows as `members`.

    `fingerprints` must contain each fingerprint once, in the `other` column.
    """
    ship_package(fingerprints.sparkSession)
    prefixes = [F.col("other").bitwiseAND(mask) for mask in tables.masks.tolist()]
    entries = fingerprints.select(
        F.struct("*").alias("member"),
        F.posexplode(F.array(*prefixes)).alias(*_BUCKET_KEY),
    )
    buckets = entries.groupBy(*_BUCKET_KEY).count().filter("count > 1")
    tile_counts = store(
        buckets.select(*_BUCKET_KEY, F.ceil(F.col("count") / TILE).alias("tiles")),
        "buckets",
    )
    tiles = store(
        join_hot_keys(entries, tile_counts, _BUCKET_KEY)
        .groupBy(
            *_BUCKET_KEY,
            "tiles",
            F.pmod(F.xxhash64("member.other"), "tiles").alias("own"),
        )
        .agg(F.collect_list("member").alias("members")),
        "tiles",
    )
    join_key = [*_BUCKET_KEY, "probing", "probed"]

    def replicate_tiles(
        tile_col: str, partner_col: str, value_col: str, alias: str
    ) -> DataFrame:
        partner_ids = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias(
            partner_col
        )
        df = tiles.select(
            *_BUCKET_KEY,
            F.col("own").alias(tile_col),
            partner_ids,
            F.col(value_col).alias(alias),
        )
        return df.repartition(get_task_count(df.sparkSession), *join_key)

    probes = replicate_tiles("probing", "probed", "members.other", "probes")
    members = replicate_tiles("probed", "probing", "members", "members")
    return probes.join(members.hint("merge"), join_key).select(
        "table", "probes", "members"
    )


def _iter_matches(
    batches: Iterable[pa.RecordBatch], tables: BlockTables
) -> Iterator[pa.Table]:
    """Yield chunks that pair each probe `fingerprint` with every other member within the radius."""
    masks = tables.masks
    for batch in batches:
        sizes = [
            batch[name].value_lengths().to_numpy() for name in ("probes", "members")
        ]
        pair_offsets = ragged.lengths_to_bounds(np.multiply(*sizes, dtype=np.int64))[
            :-1
        ]
        for start, end in pairwise(
            ragged.find_run_bounds(pair_offsets // _PAIRS_PER_BATCH)
        ):
            chunk, (probe_counts, member_counts) = batch[start:end], (
                size[start:end] for size in sizes
            )
            probes = chunk["probes"].flatten().to_numpy()
            members = pa.Table.from_struct_array(chunk["members"].flatten())
            offsets = ragged.lengths_to_bounds(member_counts)
            member_idx, bounds = ragged.expand_ranges(
                offsets[:-1].repeat(probe_counts), offsets[1:].repeat(probe_counts)
            )
            diff_bits = (
                np.repeat(probes, np.diff(bounds))
                ^ members["other"].to_numpy()[member_idx]
            )
            distances = np.bitwise_count(diff_bits.view(np.uint64))
            match_idx = np.flatnonzero((distances > 0) & (distances <= tables.radius))
            probe_idx = np.searchsorted(bounds, match_idx, "right") - 1
            table_ids = np.repeat(chunk["table"].to_numpy(), probe_counts)[probe_idx]
            is_first_table = table_ids == _find_first_matching_table(
                diff_bits[match_idx], masks
            )
            matches = members.take(member_idx[match_idx[is_first_table]])
            yield matches.append_column(
                "fingerprint", pa.array(probes[probe_idx[is_first_table]])
            )


def _find_first_matching_table(diff_bits: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Return, for each pair, the first table whose prefix contains none of the differing bits."""
    first_table = np.zeros(len(diff_bits), np.int32)
    for table_id in reversed(range(len(masks))):
        first_table[diff_bits & masks[table_id] == 0] = table_id
    return first_table

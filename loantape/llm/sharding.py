"""Shuffle rows uniformly into shards of exact sizes, with a single exchange and no global sort.

Based on Gustedt, "Randomized Permutations in a Coarse Grained Parallel Environment" (2003). In a
uniform permutation, the row counts sent from each input partition to each receiver form a matrix
with a hypergeometric distribution. The algorithm samples that matrix, permutes each partition,
splits it according to its matrix row, and then permutes the rows within each receiver.

A receiver is an output partition that covers a range of one shard's slots and is about the size of
an input partition, so no task has to hold an entire shard. The full matrix is never materialized
either: each task samples its own row.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loantape.llm.rows import unwrap_row, wrap_row
from loantape.llm.runtime import store
from loantape.session import get_task_count
from loantape.sources.shipping import ship_package

# `monotonically_increasing_id` stores the row index within a partition in this many low bits.
_RANK_BITS = 33


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a uniformly random `shard` and `slot` (contiguous from 0), for any schema.

    If the rows do not divide evenly, the first shards get one extra row. Column values are never
    inspected, so nulls and duplicates need no special handling. The result is deterministic for
    the same seed, input partitioning and task count.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    spark = df.sparkSession
    ship_package(spark)
    permuted_df = wrap_row(df, F.rand(seed).alias("draw")).sortWithinPartitions("draw")
    # Materialize so that the row IDs stay stable across task retries.
    indexed_df = store(
        permuted_df.select("row", F.monotonically_increasing_id().alias("place")),
        "placed",
    )

    # Collects only one count per task of the write above.
    partition_counts = (
        indexed_df.groupBy(F.shiftright("place", _RANK_BITS)).count().toArrow()
    )
    sender_sizes = np.bincount(
        partition_counts[0].to_numpy(), partition_counts[1].to_numpy()
    ).astype(np.int64)
    receivers_per_shard = -(-max(len(sender_sizes), get_task_count(spark)) // shards)
    receiver_sizes = _split_evenly(
        _split_evenly(sender_sizes.sum(), shards), receivers_per_shard
    )
    matrix = CommunicationMatrix(sender_sizes, receiver_sizes.ravel(), seed)
    first_slots = (np.cumsum(receiver_sizes, axis=1) - receiver_sizes).ravel()

    routed_df = indexed_df.withColumn("to", _lookup_destination(matrix, first_slots))
    receiver_window = Window.partitionBy("receiver").orderBy(
        F.xxhash64(F.lit(seed), "place")
    )
    output_columns = {
        "shard": F.floor(F.col("receiver") / receivers_per_shard).cast("int"),
        "slot": F.col("first_slot") + F.row_number().over(receiver_window) - 1,
    }
    repartitioned_df = routed_df.select("row", "place", "to.*").repartitionById(
        receiver_sizes.size, "receiver"
    )
    return unwrap_row(repartitioned_df.withColumns(output_columns), *output_columns)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, in slot order, without another shuffle."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


@dataclass(frozen=True)
class CommunicationMatrix:
    """A random matrix with row sums `sent` and column sums `received`."""

    sent: np.ndarray
    received: np.ndarray
    seed: int

    def row(self, sender: int) -> np.ndarray:
        """Return the number of rows that `sender` sends to each receiver.

        The sender range is bisected until one sender remains, dividing the receivers' capacity at
        each step. Each step is seeded by its range, so all senders in it draw the same sample.
        """
        low = 0
        high = len(self.sent)
        capacity = self.received
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed % 2**64, low, high])
            left_capacity = sample_multivariate_hypergeometric(
                rng, capacity, self.sent[low:middle].sum()
            )
            if sender < middle:
                high, capacity = middle, left_capacity
            else:
                low, capacity = middle, capacity - left_capacity
        return capacity


def sample_multivariate_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, size: int
) -> np.ndarray:
    """Draw an exact multivariate hypergeometric sample without NumPy's one billion item limit.

    Binomial sampling selects a subset of roughly the target size, and further rounds add or remove
    the difference. Every round treats all items equally, so the final subset is uniform.
    """
    sample = np.zeros_like(population)
    while size_diff := size - sample.sum():
        pool = population - sample if size_diff > 0 else sample
        sample = sample + np.sign(size_diff) * rng.binomial(
            pool, abs(size_diff) / pool.sum()
        )
    return sample


def _split_evenly(totals: np.ndarray, num_parts: int) -> np.ndarray:
    """Split each total into parts that differ by at most one, along a new last axis."""
    quotient, remainder = np.divmod(np.expand_dims(totals, -1), num_parts)
    return quotient + (np.arange(num_parts) < remainder)


def _lookup_destination(matrix: CommunicationMatrix, first_slots: np.ndarray) -> Column:
    """Map each row ID (`place`) to its receiver in the matrix and that receiver's first slot."""

    @F.arrow_udf("receiver int, first_slot long")
    def assign_receivers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_split_points = lru_cache(maxsize=4)(
            lambda sender: np.cumsum(matrix.row(sender))
        )
        for row_ids in batches:
            senders, ranks = np.divmod(row_ids.to_numpy(), 2**_RANK_BITS)
            receivers = np.empty_like(ranks)
            for sender in np.unique(senders):
                sender_mask = senders == sender
                receivers[sender_mask] = np.searchsorted(
                    get_split_points(sender), ranks[sender_mask], side="right"
                )
            fields = [receivers.astype(np.int32), first_slots[receivers]]
            yield pa.StructArray.from_arrays(fields, ["receiver", "first_slot"])

    return assign_receivers("place")

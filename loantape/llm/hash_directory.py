"""The directory of an extendible hash index (Fagin et al., "Extendible Hashing", 1979)."""

from dataclasses import dataclass
from typing import Self

import numpy as np


@dataclass(frozen=True)
class HashDirectory:
    """A directory with one slot per `depth`-bit key prefix, storing the local depth of its bucket.

    A bucket with local depth `d` holds the contiguous range of keys that share a `d`-bit prefix.
    All slots with that prefix point to it.
    """

    local_depths: np.ndarray

    @classmethod
    def single_bucket(cls) -> Self:
        """Create a directory with a single, unsplit bucket."""
        return cls(np.zeros(1, np.int64))

    @property
    def depth(self) -> int:
        """The global depth: the number of key bits used to select a slot."""
        return len(self.local_depths).bit_length() - 1

    @property
    def buckets(self) -> np.ndarray:
        """The bucket ID of each slot, numbered from 0 in key order."""
        slots_per_bucket = 1 << (self.depth - self.local_depths)
        return np.cumsum(np.arange(len(self.local_depths)) % slots_per_bucket == 0) - 1

    def grown(self, prefix_loads: np.ndarray, capacity: float) -> Self:
        """Return a directory with all buckets over `capacity` split, doubling the slots as needed.

        `prefix_loads` holds the load of each key prefix at the maximum depth. A bucket still over
        capacity at that depth is left to overflow, since a single hot key cannot be split.
        """
        directory = self
        max_depth = len(prefix_loads).bit_length() - 1
        while True:
            depths = directory.local_depths
            buckets = directory.buckets
            bucket_loads = np.bincount(
                buckets, prefix_loads.reshape(len(depths), -1).sum(axis=1)
            )
            needs_split = (bucket_loads[buckets] > capacity) & (depths < max_depth)
            if not needs_split.any():
                return directory
            depths = depths + needs_split
            must_double = depths.max() > directory.depth
            directory = HashDirectory(np.repeat(depths, 2) if must_double else depths)

"""Lossless counting quotient filters.

Based on Pandey et al., "A General-Purpose Counting Filter: Making Every Bit Count" (2017). A key
is a short sequence of word IDs, bit-packed and passed through an invertible hash. Its leading bits
select the shard, the next bits are the quotient, and the rest are the remainder. Only the
remainder is stored; the quotient is recovered from two bitmaps. No bits are discarded, so keys
never collide and the IDs can be decoded. Keys are stored in order, so filters can be merged like
sorted lists.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from io import BytesIO
from itertools import batched, pairwise
from struct import Struct
from typing import NamedTuple

import numpy as np

from loantape.llm import ragged
from loantape.llm.bit_mixing import low_bits, mix_bits, unmix_bits

# Header fields: number of keys and counter width in bits.
_HEADER = Struct("<QB")


class Counts(NamedTuple):
    """Sorted distinct keys, stored as one row per 64-bit lane, and their counts."""

    keys: np.ndarray
    counts: np.ndarray

    def select(self, selector: slice | np.ndarray) -> "Counts":
        """Return the keys and counts selected by a slice or boolean mask."""
        return Counts(self.keys[:, selector], self.counts[selector])


@dataclass(frozen=True)
class KeyCodec:
    """Reversibly encodes sequences of `words` IDs, `id_bits` each, as evenly distributed keys."""

    words: int
    id_bits: int

    @property
    def widths(self) -> list[int]:
        """The bit width of each lane of a key."""
        return [self.id_bits * len(lane) for lane in self._in_lanes(range(self.words))]

    def encode(self, ids: Sequence[np.ndarray]) -> np.ndarray:
        """Encode sequences, given as one array of IDs per position, into keys."""
        first_lane, *other_lanes = (
            sum(
                word_ids.astype(np.uint64) << np.uint64(self.id_bits * i)
                for i, word_ids in enumerate(lane)
            )
            for lane in self._in_lanes(ids)
        )
        return np.array(
            [
                mix_bits(self._stirred(first_lane, other_lanes), self.widths[0]),
                *other_lanes,
            ]
        )

    def decode(self, keys: np.ndarray) -> np.ndarray:
        """Decode keys into word IDs. This is the inverse of `encode`."""
        first_lane, *other_lanes = keys
        lanes = [
            self._stirred(unmix_bits(first_lane, self.widths[0]), other_lanes),
            *other_lanes,
        ]
        return np.array(
            [
                low_bits(lane >> np.uint64(shift), self.id_bits)
                for lane, width in zip(lanes, self.widths)
                for shift in range(0, width, self.id_bits)
            ]
        )

    def _in_lanes(self, positions: Iterable) -> Iterator[tuple]:
        return batched(positions, 64 // self.id_bits)

    def _stirred(
        self, first_lane: np.ndarray, other_lanes: Sequence[np.ndarray]
    ) -> np.ndarray:
        """XOR the first lane with a hash of the other lanes. The operation is its own inverse."""
        lane_hash = np.zeros_like(first_lane)
        for lane in other_lanes:
            lane_hash = mix_bits(lane_hash ^ lane)
        return first_lane ^ low_bits(lane_hash, self.widths[0])


def count_keys(keys: np.ndarray, counts: np.ndarray | None = None) -> Counts:
    """Count occurrences per key, or sum `counts` per key for input made of a few sorted runs."""

    def aggregate_by_key(sort_order: np.ndarray) -> Counts:
        sorted_keys = keys.take(sort_order, axis=1)
        bounds = ragged.find_run_bounds(*sorted_keys)
        totals = (
            np.diff(bounds)
            if counts is None
            else ragged.segment_sums(counts[sort_order], bounds)
        )
        return Counts(sorted_keys.take(bounds[:-1], axis=1), totals)

    # Stable sort detects and merges presorted runs. Sorting by the first lane is almost always
    # enough; fall back to all lanes if distinct keys tie on it.
    key_counts = aggregate_by_key(np.argsort(keys[0], stable=counts is not None))
    is_first_lane_unique = (key_counts.keys[0, 1:] != key_counts.keys[0, :-1]).all()
    return (
        key_counts if is_first_lane_unique else aggregate_by_key(np.lexsort(keys[::-1]))
    )


@dataclass(frozen=True)
class ShardedQuotientFilters:
    """Serializes and merges quotient filters, sharded by the leading `shard_bits` of each key."""

    codec: KeyCodec
    shard_bits: int

    def split(self, key_counts: Counts) -> Iterator[tuple[int, bytes]]:
        """Yield the shard ID and serialized filter for each non-empty shard."""
        shards = key_counts.keys[0] >> np.uint64(self._own_bits)
        for start, end in pairwise(ragged.find_run_bounds(shards)):
            yield int(shards[start]), self._write(key_counts.select(slice(start, end)))

    def merge(self, shard: int, filters: Iterable[bytes]) -> Counts:
        """Merge serialized filters from one shard, summing the counts per key."""
        keys, counts = zip(*(self._read(shard, BytesIO(data)) for data in filters))
        return count_keys(np.hstack(keys), np.hstack(counts))

    @property
    def _own_bits(self) -> int:
        """The number of bits in the first lane after the shard prefix."""
        return max(self.codec.widths[0] - self.shard_bits, 0)

    def _layout(self, num_keys: int) -> tuple[int, list[int]]:
        """Return the number of slots (about one per key) and each lane's remainder width."""
        quotient_bits = num_keys.bit_length() - 1
        return 2**quotient_bits, [
            self._own_bits - quotient_bits,
            *self.codec.widths[1:],
        ]

    def _write(self, key_counts: Counts) -> bytes:
        keys, counts = key_counts
        num_slots, widths = self._layout(len(counts))
        quotients = low_bits(keys[0], self._own_bits) >> np.uint64(widths[0])
        is_occupied = np.zeros(num_slots, bool)
        is_occupied[quotients] = True
        is_run_end = np.append(quotients[1:] != quotients[:-1], True)
        # Most keys occur only once, so store counters only for counts above 1.
        has_counter = counts > 1
        counter_bits = int(counts.max()).bit_length()
        return b"".join(
            [
                _HEADER.pack(len(counts), counter_bits),
                *map(np.packbits, (is_occupied, is_run_end, has_counter)),
                _pack_bits(counts[has_counter], counter_bits),
                *map(_pack_bits, keys, widths),
            ]
        )

    def _read(self, shard: int, stream: BytesIO) -> Counts:
        num_keys, counter_bits = _HEADER.unpack(stream.read(_HEADER.size))
        num_slots, widths = self._layout(num_keys)
        is_occupied, is_run_end, has_counter = (
            _read_bitmap(stream, n) for n in (num_slots, num_keys, num_keys)
        )
        counts = np.ones(num_keys, np.int64)
        counts[has_counter] = _unpack_bits(
            stream, np.count_nonzero(has_counter), counter_bits
        )
        keys = np.array([_unpack_bits(stream, num_keys, bits) for bits in widths])
        # The nth run of remainders belongs to the nth occupied quotient.
        quotients = (
            np.flatnonzero(is_occupied)[np.cumsum(is_run_end) - is_run_end]
            + shard * num_slots
        )
        keys[0] |= quotients.astype(np.uint64) << np.uint64(widths[0])
        return Counts(keys, counts)


def _pack_bits(values: np.ndarray, bits: int) -> bytes:
    """Pack the low `bits` of each value: whole bytes first, then one bit plane per extra bit."""
    octets = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    bit_planes = (
        np.packbits(octets[:, bits // 8] >> bit & 1) for bit in range(bits % 8)
    )
    return b"".join([octets[:, : bits // 8].tobytes(), *bit_planes])


def _unpack_bits(stream: BytesIO, size: int, bits: int) -> np.ndarray:
    whole_bytes = bits // 8
    octets = np.zeros((size, 8), np.uint8)
    octets[:, :whole_bytes] = np.frombuffer(
        stream.read(size * whole_bytes), np.uint8
    ).reshape(size, whole_bytes)
    for bit in range(bits % 8):
        octets[:, whole_bytes] |= _read_bitmap(stream, size).view(np.uint8) << bit
    return octets.view("<u8").ravel()


def _read_bitmap(stream: BytesIO, size: int) -> np.ndarray:
    return np.unpackbits(
        np.frombuffer(stream.read(-(-size // 8)), np.uint8), count=size
    ).view(bool)

"""A log-frequency Bloom filter (Talbot and Osborne, "Smoothed Bloom filter language models", 2007).

Each count is quantised to a level equal to its bit length. A key is inserted once for each level
up to its own, and a lookup probes successive levels until one is missing. The level is never
underestimated, and each additional level of overestimation is about a hundred times less likely.

The filter is sharded by key range, and each shard is sized for its number of entries.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from orderbook.llm.words import (
    ODD_MULTIPLIER,
    sizes_to_bounds,
    mix64,
    positions_within_runs,
)

BITS_PER_ENTRY = 10
N_HASHES = 4
MAX_LEVEL = 63


def shard_of(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard id of each unsigned 64-bit key. The mapping preserves key order."""
    return _scale(keys >> 32, np.uint64(n_shards))


def build_shard(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Build a shard's packed bit array from distinct keys and their counts."""
    levels = np.frexp(counts)[1]
    bits = np.zeros(8 * (levels.sum() * BITS_PER_ENTRY // 8 + 64), bool)
    for position in _bit_positions(
        np.repeat(keys, levels), positions_within_runs(levels) + 1, np.uint64(len(bits))
    ):
        bits[position] = True
    return np.packbits(bits, bitorder="little").tobytes()


def level_midpoints(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range: 0, 1, 2.5, 5.5, 11.5 and so on."""
    return np.where(levels > 0, np.ldexp(0.75, levels.astype(np.int64)) - 0.5, 0)


class FrequencyFilter:
    """Frequency lookups over concatenated shards. A single shard can also be queried for keys in its range."""

    def __init__(self, shards: Sequence[bytes]) -> None:
        shards = [shard or b"\0" for shard in shards]
        self._bits = np.frombuffer(b"".join(shards), np.uint8)
        self._bounds = 8 * sizes_to_bounds(np.array(list(map(len, shards))))

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Return quantised counts with the same shape as ``keys``. Duplicate keys are probed only once."""
        unique_keys, inverse_indices = np.unique(keys, return_inverse=True)
        return level_midpoints(self.levels(unique_keys))[inverse_indices].reshape(
            keys.shape
        )

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the number of consecutive levels at which each key is present."""
        shard_ids = shard_of(keys, len(self._bounds) - 1)
        offsets = self._bounds[shard_ids]
        sizes = np.diff(self._bounds).view(np.uint64)[shard_ids]
        levels = np.zeros(len(keys), np.int8)
        active_indices = np.arange(len(keys))
        for level in range(1, MAX_LEVEL + 1):
            all_bits_set = np.ones(len(active_indices), np.uint8)
            for position in _bit_positions(keys, np.array([level]), sizes):
                position += offsets
                all_bits_set &= self._bits[position >> 3] >> (
                    position.astype(np.uint8) & 7
                )
            hits = np.flatnonzero(all_bits_set)
            if not len(hits):
                break
            active_indices = active_indices[hits]
            keys = keys[hits]
            offsets = offsets[hits]
            sizes = sizes[hits]
            levels[active_indices] = level
        return levels


def _bit_positions(
    keys: np.ndarray, levels: np.ndarray, n_bits: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the bit positions of each entry using double hashing."""
    hashes = mix64(keys + levels.astype(np.uint64) * ODD_MULTIPLIER)
    stride = hashes << 32
    for _ in range(N_HASHES):
        yield _scale(hashes >> 32, n_bits)
        hashes += stride


def _scale(fractions: np.ndarray, limit: np.ndarray) -> np.ndarray:
    return (fractions * limit >> 32).view(np.int64)

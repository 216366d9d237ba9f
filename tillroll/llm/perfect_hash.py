"""Minimal perfect hashing via hash-and-displace: map n keys to unique slots from 0 to n - 1.

See Belazzougui, Botelho and Dietzfelbinger, "Hash, displace, and compress", 2009.
"""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from tillroll.llm.arrays import mix64


class PerfectHash:
    """Map each of ``keys`` to a unique slot. Unknown keys map to arbitrary slots.

    Keys are hashed into buckets, which are processed largest first. Each bucket's seed is
    incremented until all its keys map to free slots without collisions. Keys in singleton buckets
    are then displaced into the remaining slots.
    """

    def __init__(self, keys: Sequence[bytes]):
        hashes, self._size = _hash_keys(keys), len(keys)
        if not keys or len(np.unique(hashes)) < len(keys):
            raise ValueError("a perfect hash needs distinct keys, and at least one")
        self._seeds = np.zeros(len(keys), np.uint64)
        self._shifts = np.zeros(len(keys), np.int64)

        buckets = self._buckets(hashes)
        bucket_sizes = np.bincount(buckets)[buckets]
        occupied = np.zeros(len(keys), bool)
        for bucket_size in range(bucket_sizes.max(), 1, -1):
            key_indices = np.flatnonzero(bucket_sizes == bucket_size)
            pending = hashes[key_indices[np.argsort(buckets[key_indices])]].reshape(
                -1, bucket_size
            )
            while len(pending):
                self._seeds[self._buckets(pending[:, 0])] += 1
                slots = self._slots(pending)
                is_first = np.zeros(slots.size, bool)
                is_first[np.unique(slots, return_index=True)[1]] = True
                collision_free = (is_first.reshape(slots.shape) & ~occupied[slots]).all(
                    axis=1
                )
                occupied[slots[collision_free]] = True
                pending = pending[~collision_free]
        singleton = bucket_sizes == 1
        self._shifts[buckets[singleton]] = np.flatnonzero(~occupied) - self._slots(
            hashes[singleton]
        )

    def __call__(self, keys: Sequence[bytes]) -> np.ndarray:
        return self._slots(_hash_keys(keys))

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self._size)).astype(np.int64)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        buckets = self._buckets(hashes)
        base_slots = self._buckets(mix64(hashes + self._seeds[buckets]))
        return (base_slots + self._shifts[buckets]) % self._size


def _hash_keys(keys: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))

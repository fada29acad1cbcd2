"""A minimal perfect hash over byte strings, by hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count, repeat

import numpy as np
import xxhash

_KEYS_PER_BUCKET = 2
_ATTEMPTS_PER_BATCH = 32
_STRIDE = np.uint64(0x9E3779B97F4A7C15)
_MIXER = np.uint64(0xD6E8FEB86659FD93)


class MinimalPerfectHash:
    """Maps n distinct keys to slots 0 to n - 1 without collisions.

    Unknown keys also map to a slot, so callers must verify the key stored there.
    """

    def __init__(self, keys: Sequence[bytes]) -> None:
        if not keys or len(set(keys)) < len(keys):
            raise ValueError("a perfect hash needs distinct keys, and at least one")
        self._size = len(keys)
        self._seed = next(
            seed
            for seed in count()
            if len(np.unique(_hash_keys(keys, seed))) == len(keys)
        )
        # A displacement d >= 0 rehashes the keys in its bucket; a single-key bucket encodes its slot directly, as ~d.
        self._displacements = np.zeros(-(-len(keys) // _KEYS_PER_BUCKET), np.int64)

        hashes = _hash_keys(keys, self._seed)
        buckets = self._buckets(hashes)
        bucket_sizes = np.bincount(buckets, minlength=len(self._displacements))
        hashes_by_bucket = np.split(hashes[np.argsort(buckets)], bucket_sizes.cumsum())
        is_occupied = np.zeros(len(keys), bool)
        for bucket in np.argsort(-bucket_sizes, kind="stable")[
            : np.count_nonzero(bucket_sizes > 1)
        ]:
            self._displacements[bucket] = self._place(
                hashes_by_bucket[bucket], is_occupied
            )
        self._displacements[bucket_sizes == 1] = ~np.flatnonzero(~is_occupied)

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        hashes = _hash_keys(keys, self._seed)
        displacements = self._displacements[self._buckets(hashes)]
        return np.where(
            displacements < 0, ~displacements, self._displaced(hashes, displacements)
        )

    def _place(self, hashes: np.ndarray, is_occupied: np.ndarray) -> int:
        """Return the first displacement that maps a bucket's keys to distinct free slots, and mark them occupied."""
        for batch_start in count(0, _ATTEMPTS_PER_BATCH):
            slots = np.sort(
                self._displaced(
                    hashes,
                    np.arange(batch_start, batch_start + _ATTEMPTS_PER_BATCH)[:, None],
                )
            )
            valid_offsets = np.flatnonzero(
                ~is_occupied[slots].any(1) & (slots[:, 1:] != slots[:, :-1]).all(1)
            )
            if len(valid_offsets):
                is_occupied[slots[valid_offsets[0]]] = True
                return batch_start + valid_offsets[0]

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % len(self._displacements)).astype(np.int64)

    def _displaced(self, hashes: np.ndarray, displacements: np.ndarray) -> np.ndarray:
        mixed = (hashes ^ displacements.astype(np.uint64) * _STRIDE) * _MIXER
        return ((mixed >> np.uint64(32)) % self._size).astype(np.int64)


def _hash_keys(keys: Sequence[bytes], seed: int) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, keys, repeat(seed)), np.uint64, len(keys)
    )

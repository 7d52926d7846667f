"""Minimal perfect hashing using hash-and-displace: maps ``n`` keys one-to-one onto slots 0 to ``n - 1``.

Each key is a pair of independent 64-bit hashes. The first selects a bucket of about two keys, and each
bucket stores a *pilot* value that maps all its keys to free slots. Singleton buckets skip the search:
a negative pilot encodes the slot directly. See Belazzougui et al., "Hash, Displace, and
Compress" (2009).
"""

import numpy as np

from feedledger.llm.words import counts_to_offsets, mix64

PILOT_DTYPE = np.dtype("<i4")

_MAX_PILOTS = 100_000


def bucket_count(num_keys: int) -> int:
    return num_keys // 2 + 1


def compute_buckets(hashes: np.ndarray, num_keys: int) -> np.ndarray:
    return (mix64(hashes) % bucket_count(num_keys)).astype(np.int64)


def compute_slots(
    hashes: np.ndarray, fingerprints: np.ndarray, pilots: np.ndarray, num_keys: int
) -> np.ndarray:
    """Return each key's slot given its bucket's pilot. Keys outside the original set map to arbitrary slots."""
    displaced_slots = (
        mix64(hashes ^ mix64(fingerprints + pilots.astype(np.uint64))) % num_keys
    )
    return np.where(pilots < 0, ~pilots, displaced_slots.astype(np.int64))


def find_pilots(hashes: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Find a pilot for every bucket, largest buckets first. The search is vectorized across buckets of equal size."""
    num_keys = len(hashes)
    buckets = compute_buckets(hashes, num_keys)
    bucket_sizes = np.bincount(buckets, minlength=bucket_count(num_keys))
    keys_by_bucket = np.argsort(buckets)
    bucket_offsets = counts_to_offsets(bucket_sizes)
    pilots = np.zeros(len(bucket_sizes), PILOT_DTYPE)
    is_occupied = np.zeros(num_keys, bool)

    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == bucket_size)
        pilot = 0
        while len(pending):
            if (pilot := pilot + 1) > _MAX_PILOTS:
                raise ValueError("a key is given twice")
            key_indices = keys_by_bucket[
                bucket_offsets[pending, None] + np.arange(bucket_size)
            ]
            slots = compute_slots(
                hashes[key_indices],
                fingerprints[key_indices],
                np.array([pilot]),
                num_keys,
            )
            is_first_occurrence = np.zeros(slots.size, bool)
            is_first_occurrence[np.unique(slots, return_index=True)[1]] = True
            is_collision_free = (
                is_first_occurrence.reshape(slots.shape) & ~is_occupied[slots]
            ).all(axis=1)
            (
                pilots[pending[is_collision_free]],
                is_occupied[slots[is_collision_free]],
            ) = (pilot, True)
            pending = pending[~is_collision_free]
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~is_occupied)
    return pilots

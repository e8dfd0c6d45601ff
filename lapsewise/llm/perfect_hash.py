"""Minimal perfect hashing of 64-bit keys using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Keys are hashed into buckets of about two. Each bucket stores a pilot value that maps its keys to collision-free
slots. The n keys therefore occupy slots 0 to n - 1, and each lookup reads a single pilot.
"""

from itertools import count

import numpy as np

PILOT_DTYPE = np.dtype("<i4")

# SplitMix64 increment and multiplier constants.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    """Hash keys with SplitMix64. The hash is bijective, so a stored fingerprint uniquely identifies its key."""
    mixed = keys.astype(np.uint64) + _INCREMENT
    mixed = (mixed ^ (mixed >> 30)) * _MULTIPLIERS[0]
    mixed = (mixed ^ (mixed >> 27)) * _MULTIPLIERS[1]
    return mixed ^ (mixed >> 31)


def bucket_count(n_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for `n_keys` keys."""
    return n_keys // 2 + 1


def assign_buckets(fingerprints: np.ndarray, n_keys: int) -> np.ndarray:
    """Return the bucket index of each fingerprint."""
    return (fingerprints % np.uint64(bucket_count(n_keys))).astype(np.int64)


def slots(fingerprints: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return the slot of each fingerprint given its pilot. A negative pilot is the bitwise complement of the slot."""
    displaced = (
        compute_fingerprints(fingerprints ^ compute_fingerprints(pilots))
        % np.uint64(n_keys)
    ).astype(np.int64)
    return np.where(pilots < 0, ~pilots, displaced)


def find_pilots(fingerprints: np.ndarray) -> np.ndarray:
    """Find a pilot for each bucket so that `slots` maps distinct fingerprints to distinct slots.

    The largest buckets are placed first, while most slots are still free. Each candidate pilot is tested on all
    pending buckets of the same size at once. Single-key buckets are assigned the remaining slots.
    """
    n_keys = len(fingerprints)
    if len(np.unique(fingerprints)) < n_keys:
        raise ValueError("the keys of a perfect hash must be distinct")
    bucket_ids = assign_buckets(fingerprints, n_keys)
    bucket_sizes = np.bincount(bucket_ids, minlength=bucket_count(n_keys))
    sorted_by_bucket = fingerprints[np.argsort(bucket_ids)]
    bucket_starts = np.cumsum(bucket_sizes) - bucket_sizes
    pilots = np.zeros(len(bucket_sizes), PILOT_DTYPE)
    occupied = np.zeros(n_keys, bool)

    for size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == size)
        candidate_pilots = count()
        while len(pending):
            pilot = next(candidate_pilots)
            target_slots = slots(
                sorted_by_bucket[bucket_starts[pending, None] + np.arange(size)],
                np.array([pilot]),
                n_keys,
            )
            eligible = np.flatnonzero(~occupied[target_slots].any(axis=1))
            is_first_occurrence = np.zeros((len(eligible), size), bool)
            is_first_occurrence.flat[
                np.unique(target_slots[eligible], return_index=True)[1]
            ] = True
            placed = eligible[is_first_occurrence.all(axis=1)]
            pilots[pending[placed]], occupied[target_slots[placed]] = pilot, True
            pending = np.delete(pending, placed)

    pilots[bucket_sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots

"""Cuckoo filters (Fan, Andersen, Kaminsky and Mitzenmacher, 2014) over 64-bit hashes.

A filter has a power-of-two number of buckets, each holding four 16-bit fingerprints. It has no
false negatives and a false positive rate of about 1 in 8,000.
"""

from collections.abc import Mapping

import numpy as np

SLOTS_PER_BUCKET = 4
EMPTY = 0
MAX_KICKS = 500
# Maximum load factor of a new filter, which leaves room for later insertions.
INITIAL_LOAD_FACTOR = 0.75


class CuckooFilter:
    """Cuckoo filter for a single shard. Only previously added hashes may be removed."""

    def __init__(self, content: bytes):
        self._buckets = (
            np.frombuffer(content, "<u2").reshape(-1, SLOTS_PER_BUCKET).tolist()
        )

    @classmethod
    def of(cls, hashes: list[int]) -> "CuckooFilter":
        """Build the smallest filter that holds the hashes within ``INITIAL_LOAD_FACTOR``."""
        n_buckets = (
            1
            << int(len(hashes) / (SLOTS_PER_BUCKET * INITIAL_LOAD_FACTOR)).bit_length()
        )
        while True:
            cuckoo_filter = cls(bytes(2 * SLOTS_PER_BUCKET * n_buckets))
            if all(map(cuckoo_filter.add, hashes)):
                return cuckoo_filter
            n_buckets *= 2

    def to_bytes(self) -> bytes:
        """Serialize the filter to the format accepted by the constructor."""
        return np.array(self._buckets, "<u2").tobytes()

    def add(self, hash_value: int) -> bool:
        """Add a hash. Return False if the filter overflowed and must be rebuilt."""
        mask = len(self._buckets) - 1
        fingerprint = _fingerprint(hash_value)
        bucket_idx = hash_value & mask
        if EMPTY not in self._buckets[bucket_idx]:
            bucket_idx = _alternate_bucket(bucket_idx, fingerprint, mask)
        for kick in range(MAX_KICKS):
            bucket = self._buckets[bucket_idx]
            if EMPTY in bucket:
                bucket[bucket.index(EMPTY)] = fingerprint
                return True
            slot = hash((kick, fingerprint)) % SLOTS_PER_BUCKET
            fingerprint, bucket[slot] = bucket[slot], fingerprint
            bucket_idx = _alternate_bucket(bucket_idx, fingerprint, mask)
        return False

    def remove(self, hash_value: int) -> None:
        """Remove one copy of a hash's fingerprint."""
        mask = len(self._buckets) - 1
        fingerprint = _fingerprint(hash_value)
        bucket_idx = hash_value & mask
        if fingerprint not in self._buckets[bucket_idx]:
            bucket_idx = _alternate_bucket(bucket_idx, fingerprint, mask)
        bucket = self._buckets[bucket_idx]
        bucket[bucket.index(fingerprint)] = EMPTY


class ShardedFilter:
    """Per-shard filters concatenated for vectorized membership tests."""

    def __init__(self, filters_by_shard: Mapping[int, bytes | None], shards: int):
        """Load serialized filters. Missing shards are empty; shards set to None match any hash."""
        buffers = [
            filters_by_shard.get(shard) or bytes(2 * SLOTS_PER_BUCKET)
            for shard in range(shards)
        ]
        bucket_counts = np.array(
            [len(buffer) // (2 * SLOTS_PER_BUCKET) for buffer in buffers]
        )
        self._buckets = np.frombuffer(b"".join(buffers), "<u2").reshape(
            -1, SLOTS_PER_BUCKET
        )
        self._starts = np.cumsum(bucket_counts) - bucket_counts
        self._masks = bucket_counts - 1
        self._unknown = np.array(
            [filters_by_shard.get(shard, b"") is None for shard in range(shards)]
        )

    def may_hold(self, shards: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership in its shard. False means it is definitely absent."""
        starts = self._starts[shards]
        masks = self._masks[shards]
        fingerprints = _fingerprint(hashes)
        found = self._unknown[shards]
        for bucket_idx in (
            hashes & masks,
            _alternate_bucket(hashes & masks, fingerprints, masks),
        ):
            found |= (self._buckets[starts + bucket_idx] == fingerprints[:, None]).any(
                axis=1
            )
        return found


def _fingerprint(hash_value):
    return (hash_value >> 32) % 0xFFFF + 1


def _alternate_bucket(bucket_idx, fingerprint, mask):
    return (bucket_idx ^ (fingerprint * 0x5BD1E995 >> 8)) & mask

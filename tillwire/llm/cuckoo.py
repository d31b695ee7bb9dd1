"""A single shard of a digest index: a cuckoo filter backed by the stored keys.

The filter stores a 16-bit fingerprint of each digest in one of two buckets. Either bucket can be derived from the
other and the fingerprint, so fingerprints can be relocated and deleted (Fan et al., "Cuckoo Filter: Practically
Better Than Bloom", 2014). All operations are vectorized over arrays of digests.
"""

from __future__ import annotations

import numpy as np

from tillwire.llm.bloom import mix64

DIGEST_DTYPE = np.dtype("S32")
SLOTS_PER_BUCKET = 4
INITIAL_BUCKETS = 256
MAX_EVICTIONS = 200

_FINGERPRINT_DTYPE = np.dtype("<u2")
_EMPTY_SLOT = 0


class CuckooFilter:
    """A cuckoo filter over SHA-256 digests with a false positive rate of about 1 in 10,000.

    The number of buckets must be a power of two.
    """

    def __init__(self, slots: np.ndarray) -> None:
        self.slots = slots.reshape(-1, SLOTS_PER_BUCKET)

    @classmethod
    def empty(cls, num_buckets: int) -> CuckooFilter:
        return cls(
            np.full(num_buckets * SLOTS_PER_BUCKET, _EMPTY_SLOT, _FINGERPRINT_DTYPE)
        )

    @classmethod
    def from_bytes(cls, slots: bytes) -> CuckooFilter:
        return cls(np.frombuffer(slots, _FINGERPRINT_DTYPE).copy())

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (buckets ^ mix64(fingerprints).view(np.int64)) & (len(self.slots) - 1)

    def _locate(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each digest's fingerprint and its two candidate buckets."""
        words = np.frombuffer(digests.tobytes(), "<i8").reshape(-1, 4)
        fingerprints = (words[:, 0] % 0xFFFF + 1).astype(_FINGERPRINT_DTYPE)
        first = words[:, 1] & (len(self.slots) - 1)
        return fingerprints, first, self._other(first, fingerprints)

    def _find(
        self, buckets: np.ndarray, fingerprints: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each bucket contains its fingerprint, and the index of the matching slot."""
        matches = self.slots[buckets] == np.reshape(fingerprints, (-1, 1))
        return matches.any(axis=1), matches.argmax(axis=1)

    def contains(self, digests: np.ndarray) -> np.ndarray:
        fingerprints, first, second = self._locate(digests)
        return self._find(first, fingerprints)[0] | self._find(second, fingerprints)[0]

    def add(self, digests: np.ndarray) -> bool:
        """Insert all digests. Return False on overflow, in which case the filter must be rebuilt."""
        if len(digests) > np.count_nonzero(self.slots == _EMPTY_SLOT):
            return False
        fingerprints, buckets, _ = self._locate(digests)
        rng = np.random.default_rng(0)
        for _ in range(MAX_EVICTIONS):
            # Insert one fingerprint per bucket, evicting a random one if the bucket is full. Evicted and
            # remaining fingerprints retry in their alternate bucket.
            targets, idx = np.unique(buckets, return_index=True)
            has_free_slot, slot = self._find(targets, _EMPTY_SLOT)
            slot = np.where(
                has_free_slot, slot, rng.integers(SLOTS_PER_BUCKET, size=len(slot))
            )
            fingerprints[idx], self.slots[targets, slot] = (
                self.slots[targets, slot],
                fingerprints[idx],
            )
            fingerprints, buckets = (
                fingerprints[fingerprints != _EMPTY_SLOT],
                buckets[fingerprints != _EMPTY_SLOT],
            )
            if not len(fingerprints):
                return True
            buckets = self._other(buckets, fingerprints)
        return False

    def remove(self, digests: np.ndarray) -> None:
        """Clear one slot per digest. Removing a digest that was never added could delete another's fingerprint."""
        fingerprints, first, second = self._locate(digests)
        while len(fingerprints):
            # Digests with the same fingerprint and buckets would clear the same slot, so remove one per iteration.
            idx = np.unique(
                np.minimum(first, second) << 16 | fingerprints, return_index=True
            )[1]
            buckets = np.where(
                self._find(first[idx], fingerprints[idx])[0], first[idx], second[idx]
            )
            self.slots[buckets, self._find(buckets, fingerprints[idx])[1]] = _EMPTY_SLOT
            fingerprints, first, second = (
                np.delete(values, idx) for values in (fingerprints, first, second)
            )


class DigestSet:
    """A cuckoo filter backed by its sorted ``keys``, which allow safe deletion and resizing."""

    def __init__(self, slots: bytes = b"", keys: bytes = b"") -> None:
        self.filter = (
            CuckooFilter.from_bytes(slots)
            if slots
            else CuckooFilter.empty(INITIAL_BUCKETS)
        )
        self.keys = np.frombuffer(keys, DIGEST_DTYPE)

    def _are_live(self, digests: np.ndarray, hits: np.ndarray) -> np.ndarray:
        is_present = hits.copy()
        candidates = digests[hits]
        is_present[hits] = np.searchsorted(
            self.keys, candidates, "right"
        ) > np.searchsorted(self.keys, candidates, "left")
        return is_present

    def insert(self, digests: np.ndarray) -> np.ndarray:
        """Insert digests and return the possible duplicates: filter hits and digests repeated in the input."""
        distinct, counts = np.unique(digests, return_counts=True)
        hits = self.filter.contains(distinct)
        keys_to_add = distinct[~self._are_live(distinct, hits)]
        self.keys = np.insert(
            self.keys, np.searchsorted(self.keys, keys_to_add), keys_to_add
        )
        while not self.filter.add(keys_to_add):
            self.filter, keys_to_add = (
                CuckooFilter.empty(2 * len(self.filter.slots)),
                self.keys,
            )
        return distinct[hits | (counts > 1)]

    def delete(self, digests: np.ndarray) -> None:
        """Delete the given digests, ignoring any that are not in the set."""
        distinct = np.unique(digests)
        existing_keys = distinct[
            self._are_live(distinct, self.filter.contains(distinct))
        ]
        self.filter.remove(existing_keys)
        self.keys = np.delete(self.keys, np.searchsorted(self.keys, existing_keys))

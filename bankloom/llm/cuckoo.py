"""A cuckoo filter over 64-bit hashes (Fan et al., "Cuckoo Filter: Practically Better Than Bloom", 2014)."""

from __future__ import annotations

import random
from dataclasses import dataclass

import numpy as np

SLOTS_PER_BUCKET = 4
MAX_EVICTIONS = 500
_HASH_MULTIPLIER = 0x5BD1E995


@dataclass(frozen=True)
class CuckooFilter:
    """An approximate membership filter that supports deletion.

    Each key is stored as a 16-bit fingerprint in one of two buckets, and 0 marks an empty slot.
    There are no false negatives, and the false positive rate is about 1 in 10,000.
    """

    buckets: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> CuckooFilter:
        """Build a filter from distinct ``hashes`` with a load factor of at most 50%."""
        n_buckets = 1 << (2 * len(hashes) // SLOTS_PER_BUCKET).bit_length()
        while not (
            cuckoo_filter := cls(np.zeros((n_buckets, SLOTS_PER_BUCKET), "<u2"))
        ).insert(hashes):
            n_buckets *= 2
        return cuckoo_filter

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy())

    def to_bytes(self) -> bytes:
        return self.buckets.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        fingerprint, bucket = self._locate(hashes)
        slots = np.hstack(
            [self.buckets[bucket], self.buckets[self._other(bucket, fingerprint)]]
        )
        return (slots == fingerprint[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert keys. Return False if the filter overflowed and dropped a key, in which case it must be rebuilt."""
        rng = random.Random(0)
        for fingerprint, bucket in zip(
            *(values.tolist() for values in self._locate(hashes))
        ):
            for _ in range(MAX_EVICTIONS):
                if self._replace(bucket, fingerprint, 0, fingerprint):
                    break
                bucket = self._other(bucket, fingerprint)
                slot = rng.randrange(SLOTS_PER_BUCKET)
                self.buckets[bucket, slot], fingerprint = fingerprint, int(
                    self.buckets[bucket, slot]
                )
            else:
                return False
        return True

    def delete(self, hashes: np.ndarray) -> None:
        """Delete previously inserted keys. Deleting any other key could remove a member with the same fingerprint."""
        for fingerprint, bucket in zip(
            *(values.tolist() for values in self._locate(hashes))
        ):
            self._replace(bucket, fingerprint, fingerprint, 0)

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (hashes >> 40) % 0xFFFF + 1, hashes & (len(self.buckets) - 1)

    def _other(
        self, bucket: np.ndarray | int, fingerprint: np.ndarray | int
    ) -> np.ndarray | int:
        return (bucket ^ fingerprint * _HASH_MULTIPLIER) & (len(self.buckets) - 1)

    def _replace(self, bucket: int, fingerprint: int, old: int, new: int) -> bool:
        for candidate_bucket in (bucket, self._other(bucket, fingerprint)):
            slots = self.buckets[candidate_bucket].tolist()
            if old in slots:
                self.buckets[candidate_bucket, slots.index(old)] = new
                return True
        return False

"""A cuckoo filter in numpy: a compact set of 64-bit keys that supports deletion."""

from __future__ import annotations

import numpy as np

from epitally.llm.arrays import mixed

SLOTS = 4
LOAD = 0.8
_MAX_ROUNDS = 500


class CuckooFilter:
    """Sixteen-bit fingerprints in buckets of four; each key has two possible buckets.

    ``has`` is true for every key inserted, and for about one other key in
    8,000.  Delete only keys that were inserted.
    """

    def __init__(self, cells: np.ndarray):
        self.cells = cells.reshape(-1, SLOTS)

    @classmethod
    def for_keys(cls, count: int) -> CuckooFilter:
        buckets = 1 << max(4, int(np.ceil(np.log2(max(count, 1) / (SLOTS * LOAD)))))
        return cls(np.zeros((buckets, SLOTS), dtype=np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, dtype="<u2").copy())

    def to_bytes(self) -> bytes:
        return self.cells.astype("<u2").tobytes()

    def _print(self, keys: np.ndarray) -> np.ndarray:
        return np.maximum(keys >> np.uint64(48), 1).astype(np.uint16)

    def _first(self, keys: np.ndarray) -> np.ndarray:
        return (keys & np.uint64(len(self.cells) - 1)).astype(np.int64)

    def _other(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return bucket ^ (mixed(prints.astype(np.uint64)) & np.uint64(len(self.cells) - 1)).astype(np.int64)

    def has(self, keys: np.ndarray) -> np.ndarray:
        prints, first = self._print(keys), self._first(keys)
        other = self._other(first, prints)
        return ((self.cells[first] == prints[:, None]) | (self.cells[other] == prints[:, None])).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Add keys, each once.  False if the filter is too full; it must then be rebuilt."""
        prints, bucket = self._print(keys), self._first(keys)
        for turn in range(_MAX_ROUNDS):
            if not len(prints):
                return True
            order = np.argsort(bucket, kind="stable")
            prints, bucket = prints[order], bucket[order]
            place = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)
            rows = self.cells[bucket]
            free = (rows == 0).sum(axis=1)
            slots = np.argsort(rows != 0, axis=1, kind="stable")
            fits = place < free
            self.cells[bucket[fits], slots[fits, place[fits]]] = prints[fits]
            # Of those left over, one in each bucket takes a slot; the others and the evicted move on.
            evicts = (place == free) & (turn > 0)
            slot = (prints[evicts] + turn) % SLOTS
            evicted = self.cells[bucket[evicts], slot]
            self.cells[bucket[evicts], slot] = prints[evicts]
            waits = ~fits & ~evicts
            prints = np.concatenate([evicted, prints[waits]])
            bucket = np.concatenate([bucket[evicts], bucket[waits]])
            bucket = self._other(bucket, prints)
        return False

    def delete(self, keys: np.ndarray) -> None:
        """Remove one fingerprint for each key."""
        for key in keys:
            one = np.array([key], dtype=np.uint64)
            prints, first = self._print(one), self._first(one)
            for bucket in (first[0], self._other(first, prints)[0]):
                found = np.flatnonzero(self.cells[bucket] == prints[0])
                if len(found):
                    self.cells[bucket, found[0]] = 0
                    break

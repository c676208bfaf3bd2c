"""Cuckoo filters: small tables that may know a key, and that can forget it again."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MOST_MOVES = 500


class CuckooFilter:
    """A 16-bit fingerprint for each key, in one of two buckets of four.

    ``knows`` is never wrong about a key that was added; of other keys it knows about one in 10,000. A key may
    be added several times, and must be removed only as often as it was added.
    """

    def __init__(self, table: np.ndarray):
        self.table = table.reshape(-1, SLOTS)
        self.mask = len(self.table) - 1

    @classmethod
    def sized_for(cls, keys: int) -> CuckooFilter:
        """An empty filter that has room for ``keys`` keys."""
        buckets = 1 << max(2, int(keys / SLOTS / 0.9)).bit_length()
        return cls(np.zeros(buckets * SLOTS, dtype=np.uint16))

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = keys.view(np.uint64)
        prints = np.maximum(keys >> np.uint64(48), np.uint64(1)).astype(np.int64)
        first = (keys & np.uint64(self.mask)).astype(np.int64)
        return prints, first, first ^ self._step(prints)

    def _step(self, prints):
        """From one bucket of a fingerprint to the other, and back."""
        return (prints * 0x5BD1E995 >> 7) & self.mask

    def knows(self, keys: np.ndarray) -> np.ndarray:
        prints, first, second = self._places(keys)
        wanted = prints.astype(np.uint16)[:, None]
        return (self.table[first] == wanted).any(axis=1) | (self.table[second] == wanted).any(axis=1)

    def add(self, keys: np.ndarray) -> np.ndarray:
        """Add keys; returns those that found no room."""
        left = []
        for at, (own, first, second) in enumerate(zip(*(x.tolist() for x in self._places(keys)))):
            moved, bucket = [], first
            for move in range(MOST_MOVES):
                free = np.flatnonzero(self.table[bucket] == 0)
                if not len(free) and not move:
                    bucket = second
                    free = np.flatnonzero(self.table[bucket] == 0)
                if len(free):
                    self.table[bucket, free[0]] = own
                    break
                slot = move % SLOTS
                moved.append((bucket, slot, own))
                own, self.table[bucket, slot] = int(self.table[bucket, slot]), own
                bucket ^= int(self._step(own))
            else:
                for bucket, slot, before in reversed(moved):  # put everyone back
                    own, self.table[bucket, slot] = before, own
                left.append(at)
        return keys[left]

    def remove(self, keys: np.ndarray) -> np.ndarray:
        """Remove keys; returns those that the filter doesn't know."""
        left = []
        for at, (own, first, second) in enumerate(zip(*(x.tolist() for x in self._places(keys)))):
            for bucket in (first, second):
                slots = np.flatnonzero(self.table[bucket] == own)
                if len(slots):
                    self.table[bucket, slots[0]] = 0
                    break
            else:
                left.append(at)
        return keys[left]

"""A cuckoo filter: a set of 64-bit hashes in two bytes each, with deletion."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_MOVES = 500


def _spread(x: int) -> int:
    """Scatter a fingerprint over the bucket numbers."""
    x = (x * 0x5BD1E9955BD1E995) & 0xFFFFFFFFFFFFFFFF
    return x ^ (x >> 29)


class CuckooFilter:
    """Answers "maybe" or "surely not"; every inserted hash can be deleted again.

    A hash has a 16-bit fingerprint and two buckets, each computed from the
    other with the fingerprint, so an entry can move without its hash.
    """

    def __init__(self, buckets: int) -> None:
        self.mask = (1 << max(1, (buckets - 1).bit_length())) - 1
        self.table = np.zeros((self.mask + 1, SLOTS), np.uint16)

    @classmethod
    def of(cls, hashes: list[int]) -> CuckooFilter:
        """A filter holding ``hashes``, as large as they need."""
        buckets = max(2, int(len(hashes) / SLOTS / 0.85) + 1)
        while True:
            made = cls(buckets)
            if all(made.insert(h) for h in hashes):
                return made
            buckets = 2 * (made.mask + 1)

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        table = np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy()
        made = cls(len(table))
        made.table = table
        return made

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, value: int) -> tuple[int, int, int]:
        mark = (value >> 48) & 0xFFFF or 1
        first = value & self.mask
        return mark, first, first ^ (_spread(mark) & self.mask)

    def insert(self, value: int) -> bool:
        """Add a hash; False if the filter is too full, and then it must be rebuilt."""
        mark, first, second = self._places(value)
        for at in (first, second):
            free = np.flatnonzero(self.table[at] == 0)
            if len(free):
                self.table[at, free[0]] = mark
                return True
        at = second
        for move in range(MAX_MOVES):
            slot = (move + mark) % SLOTS
            mark, self.table[at, slot] = int(self.table[at, slot]), mark
            at ^= _spread(mark) & self.mask
            free = np.flatnonzero(self.table[at] == 0)
            if len(free):
                self.table[at, free[0]] = mark
                return True
        return False

    def delete(self, value: int) -> bool:
        """Remove a hash inserted before; False if it isn't there."""
        mark, first, second = self._places(value)
        for at in (first, second):
            held = np.flatnonzero(self.table[at] == mark)
            if len(held):
                self.table[at, held[0]] = 0
                return True
        return False

    def contains(self, values: np.ndarray) -> np.ndarray:
        """For an array of uint64 hashes: whether each may be in the set."""
        marks = values >> np.uint64(48)
        marks[marks == 0] = 1
        first = values & np.uint64(self.mask)
        jump = marks * np.uint64(0x5BD1E9955BD1E995)
        second = first ^ ((jump ^ (jump >> np.uint64(29))) & np.uint64(self.mask))
        marks = marks.astype(np.uint16)[:, None]
        return (self.table[first] == marks).any(1) | (self.table[second] == marks).any(1)

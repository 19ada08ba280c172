"""Cuckoo filters: compact sets of hashes that grow, with rare false positives.

Hashes are not removed one by one: once a filter has several tables, a tag does not tell which of them holds a
hash, and taking out another hash's tag would lose that one. Sets that shrink are built anew.
"""

from __future__ import annotations

import pickle

import numpy as np

_SLOTS, _KICKS = 4, 200


def _spread(tags: np.ndarray) -> np.ndarray:
    return (tags.astype(np.uint64) * np.uint64(0x5BD1E9955BD1E995)) >> np.uint64(24)


class _Table:
    """One table of 16-bit tags; each has two places, either computed from the other and the tag."""

    def __init__(self, buckets: int):
        self.tags = np.zeros((buckets, _SLOTS), np.uint16)
        self._mask = np.uint64(buckets - 1)

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tags = (hashes >> np.uint64(48)) | np.uint64(1)  # the low bits are alike in a shard of the hashes
        one = (hashes >> np.uint64(16)) & self._mask
        return tags.astype(np.uint16), one.astype(np.int64), ((one ^ _spread(tags)) & self._mask).astype(np.int64)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        tags, one, two = self._places(hashes)
        return ((self.tags[one] == tags[:, None]) | (self.tags[two] == tags[:, None])).any(axis=1)

    def add(self, value: int) -> bool:
        """False if the table is too full; it is then as it was before."""
        tags, one, two = self._places(np.array([value], np.uint64))
        tag, at, moves = int(tags[0]), int(one[0]), []
        if not (self.tags[at] == 0).any():
            at = int(two[0])
        for kick in range(_KICKS):
            free = np.flatnonzero(self.tags[at] == 0)
            slot = int(free[0]) if len(free) else kick % _SLOTS
            moves.append((at, slot, int(self.tags[at, slot])))
            tag, self.tags[at, slot] = int(self.tags[at, slot]), tag
            if not tag:
                return True
            at = int((np.uint64(at) ^ _spread(np.array([tag]))[0]) & self._mask)
        for at, slot, tag in reversed(moves):
            self.tags[at, slot] = tag
        return False


class CuckooFilter:
    """A set of 64-bit hashes that grows by a table of twice the size whenever the last one is full."""

    def __init__(self, buckets: int = 256):
        self._tables = [_Table(buckets)]

    def add(self, value: int) -> None:
        if not self._tables[-1].add(value):
            self._tables.append(_Table(2 * len(self._tables[-1].tags)))
            self._tables[-1].add(value)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        return np.logical_or.reduce([table.contains(hashes) for table in self._tables])

    def dump(self) -> bytes:
        return pickle.dumps([t.tags for t in self._tables])

    @classmethod
    def load(cls, data: bytes) -> CuckooFilter:
        made = cls.__new__(cls)
        made._tables = []
        for tags in pickle.loads(data):
            table = _Table(len(tags))
            table.tags = tags.copy()
            made._tables.append(table)
        return made

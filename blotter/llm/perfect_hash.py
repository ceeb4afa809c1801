"""A minimal perfect hash: n byte strings, n slots, one probe per lookup."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import count

import xxhash

_STEP = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


class PerfectHash:
    """Maps each of a fixed set of distinct byte strings to its own slot, and anything else to None.

    Keys are hashed into small buckets.  From the fullest bucket on, each gets
    the first displacement that sends all its keys to free slots; a bucket with
    one key stores its slot outright, so the last free slots cost no search.
    """

    def __init__(self, keys: Iterable[bytes]) -> None:
        keys = list(keys)
        self.size = len(keys)
        buckets: list[list[tuple[int, bytes]]] = [[] for _ in range(max(1, self.size * 2 // 3))]
        for key in keys:
            h = xxhash.xxh3_64_intdigest(key)
            buckets[h % len(buckets)].append((h, key))
        self.displacement = [0] * len(buckets)
        self.keys: list[bytes | None] = [None] * self.size
        free = None
        for b in sorted(range(len(buckets)), key=lambda b: -len(buckets[b])):
            bucket = buckets[b]
            if len(bucket) > 1:
                for move in count():
                    slots = [self._slot(h, move) for h, _ in bucket]
                    if len({*slots}) == len(slots) and all(self.keys[s] is None for s in slots):
                        break
                self.displacement[b] = move
            elif bucket:
                free = free or iter([s for s, key in enumerate(self.keys) if key is None])
                slots = [next(free)]
                self.displacement[b] = -1 - slots[0]
            else:
                break
            for s, (_, key) in zip(slots, bucket, strict=True):
                self.keys[s] = key

    def _slot(self, h: int, move: int) -> int:
        x = (h + (move + 1) * _STEP) & _MASK
        x = ((x ^ (x >> 32)) * _STEP) & _MASK
        return (x >> 32) % self.size

    def slot(self, key: bytes) -> int | None:
        if not self.size:
            return None
        h = xxhash.xxh3_64_intdigest(key)
        move = self.displacement[h % len(self.displacement)]
        at = self._slot(h, move) if move >= 0 else -1 - move
        return at if self.keys[at] == key else None

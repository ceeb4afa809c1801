"""Words, word hashes and hashes of word windows, computed on the UTF-8 bytes of a text with numpy.

A word is a run of bytes other than the ASCII blanks (space and 0x09 to 0x0D).
Blanks never occur inside a multi-byte character, so bytes can be cut without
decoding.  A word's hash is a polynomial of its bytes modulo 2**64, taken from
one running sum over the text and then mixed.  Texts of any length are worked
through in pieces of about one megabyte.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np

PIECE_BYTES = 1 << 20

_BLANK = re.compile(rb"[\x20\x09-\x0D]")
_IS_WORD_BYTE = np.ones(256, dtype=np.int8)
_IS_WORD_BYTE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_WINDOW_BASE = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class _Tables:
    """Powers of the byte base and of its inverse, as long as the longest piece seen."""

    up = _powers(_BASE, 1 << 14)
    down = _powers(_BASE_INVERSE, 1 << 14)

    @classmethod
    def reach(cls, n: int) -> None:
        if n > len(cls.up):
            size = 1 << (n - 1).bit_length()
            cls.up, cls.down = _powers(_BASE, size), _powers(_BASE_INVERSE, size)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """The words of one text, in order: hash, first byte, byte after the last, hashes of their first and last bytes."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    heads: np.ndarray
    tails: np.ndarray

    def __len__(self) -> int:
        return len(self.hashes)


def _pieces(raw: bytes) -> Iterator[tuple[int, int]]:
    """Bounds of pieces of at least PIECE_BYTES that end at a blank or at the end of the text."""
    at = 0
    while len(raw) - at > PIECE_BYTES:
        blank = _BLANK.search(raw, at + PIECE_BYTES)
        if blank is None:
            break
        yield at, blank.end()
        at = blank.end()
    yield at, len(raw)


def split_words(raw: bytes, lower: bool = False, head_bytes: int = 0, tail_bytes: int = 0) -> Words:
    """The words of ``raw``; with ``lower``, A-Z count as a-z.

    ``heads`` and ``tails`` hash the first ``head_bytes`` and last ``tail_bytes`` of each word, or are empty for 0.
    """
    parts = [_split_piece(raw, a, b, lower, head_bytes, tail_bytes) for a, b in _pieces(raw)]
    if len(parts) == 1:
        return parts[0]
    return Words(*(np.concatenate([getattr(p, f.name) for p in parts]) for f in fields(Words)))


def _split_piece(raw: bytes, begin: int, end: int, lower: bool, head_bytes: int, tail_bytes: int) -> Words:
    data = np.frombuffer(raw, dtype=np.uint8, count=end - begin, offset=begin)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = _IS_WORD_BYTE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    _Tables.reach(len(data) + 1)
    if lower:
        data = _LOWER[data]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _Tables.up[: len(data)], out=sums[1:])

    def hashed(first: np.ndarray, after: np.ndarray) -> np.ndarray:
        return mix((sums[after] - sums[first]) * _Tables.down[first])

    none = np.empty(0, dtype=np.uint64)
    heads = hashed(starts, np.minimum(starts + head_bytes, ends)) if head_bytes else none
    tails = hashed(np.maximum(ends - tail_bytes, starts), ends) if tail_bytes else none
    return Words(hashed(starts, ends), starts + begin, ends + begin, heads, tails)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of every window of ``size`` consecutive words; none if there are fewer words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = hashes[:n].copy()
    for i in range(1, size):
        total *= _WINDOW_BASE
        total += hashes[i : i + n]
    return mix(total)


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingles of ``size`` words; a shorter text is one shingle, an empty one has none."""
    if not len(hashes):
        return np.empty(0, dtype=np.uint64)
    return np.unique(window_hashes(hashes, min(size, len(hashes))))


def text_bytes(texts) -> Iterator[bytes]:
    """UTF-8 bytes of each text of an Arrow string array; a null is an empty text."""
    import pyarrow as pa

    for value in texts.cast(pa.large_binary()):
        yield value.as_py() or b""

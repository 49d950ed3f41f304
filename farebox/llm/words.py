"""Words of whole texts as numpy arrays, for operators that work on many words at once.

A word is a run of ASCII letters and digits and of all characters beyond ASCII,
in lower case. Words and parts of words are known by 64-bit hashes that follow
from their UTF-8 bytes alone, so every task and every run finds the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of text that are worked on at once; a longer text is worked on alone.
SLICE_BYTES = 400_000

_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[128:] = True
for _c in b"abcdefghijklmnopqrstuvwxyz0123456789":
    _WORD_BYTE[_c] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers over the whole word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@cache
def _power_tables(base: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` with exponents below 2**16, and with the multiples of 2**16 below 2**32."""
    grow = lambda b: np.multiply.accumulate(np.r_[np.uint64(1), np.full(0xFFFF, b, np.uint64)])
    return grow(base), grow(pow(base, 1 << 16, 1 << 64))


def _first_powers(n: int) -> np.ndarray:
    """The first ``n`` powers of ``BASE``."""
    low, high = _power_tables(int(BASE))
    return np.multiply.outer(high[: (n >> 16) + 1], low[: min(n, low.size)]).ravel()[:n]


def _inverse_power(exponent: np.ndarray) -> np.ndarray:
    low, high = _power_tables(pow(int(BASE), -1, 1 << 64))
    return high[exponent >> 16] * low[exponent & 0xFFFF]


@dataclass
class Words:
    """The words of some texts: where they begin and end in ``data``, and the text each is in."""

    data: np.ndarray
    sums: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    #: Where each text begins in ``data``.
    text_start: np.ndarray

    @property
    def n_texts(self) -> int:
        return self.text_start.size

    def part_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from ``start`` to ``end``."""
        return mix((self.sums[end] - self.sums[start]) * _inverse_power(start) + (end - start).astype(np.uint64))

    def hashes_inside(self, start: np.ndarray, length: np.ndarray, longest: int) -> Iterator[tuple]:
        """Hashes of all pieces, up to ``longest`` bytes, of parts that are sorted by length, longest first.

        Yields, for every end of a piece in its part and every size: both, and
        the hashes for the parts that reach so far.
        """
        inverse, step = _inverse_power(start), _inverse_power(np.ones(1, np.int64))
        passed = [(self.sums[start], inverse)]
        for end in range(1, int(length.max(initial=0)) + 1):
            reach = int(np.searchsorted(-length, -end, side="right"))
            inverse = inverse[:reach] * step
            here = self.sums[start[:reach] + end]
            for size, (before, power) in enumerate(reversed(passed), 1):
                yield end, size, mix((here - before[:reach]) * power[:reach] + np.uint64(size))
            passed = [*passed, (here, inverse)][-longest:]

    def hashes(self) -> np.ndarray:
        return self.part_hash(self.start, self.end)

    def bounds(self) -> np.ndarray:
        """For each text, the number of words before it; one more entry holds the total."""
        return np.searchsorted(self.text, np.arange(self.n_texts + 1))


def split_words(texts: Sequence[str | None]) -> Words:
    """Find the words of ``texts``; a null text has none."""
    return find_words([(t or "").lower().encode() for t in texts])


def find_words(parts: Sequence[bytes]) -> Words:
    """Find the words of texts that are UTF-8 bytes in lower case."""
    ends = np.cumsum([len(p) + 1 for p in parts], dtype=np.int64)
    data = np.frombuffer(b" ".join(parts) + b" ", np.uint8)
    sums = np.zeros(data.size + 1, np.uint64)
    np.add(data, 1, out=sums[1:], dtype=np.uint64)
    sums[1:] *= _first_powers(data.size)
    np.cumsum(sums, out=sums)
    inside = _WORD_BYTE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    start, end = edges[::2], edges[1::2]
    return Words(data, sums, start, end, np.searchsorted(ends, start, side="right"), ends - [len(p) + 1 for p in parts])


def slices(texts: Sequence[str | None], limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Ranges of ``texts`` of about ``limit`` characters, at least one text each."""
    begin = size = 0
    for i, text in enumerate(texts):
        size += len(text or "") + 1
        if size >= limit:
            yield slice(begin, i + 1)
            begin, size = i + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))


def sums_by(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring ``bounds``; 0 where they enclose nothing."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]


class HashIndex:
    """Finds the place of 64-bit hashes in a fixed set of distinct ones."""

    def __init__(self, keys: np.ndarray, bits: int = 20):
        self.keys, self.shift = keys.astype(np.uint64), np.uint64(64 - bits)
        slots = (self.keys >> self.shift).astype(np.int64)
        _, first = np.unique(slots, return_index=True)
        self.table = np.zeros(1 << bits, np.int32)
        self.table[slots[first]] = first
        rest = np.setdiff1d(np.arange(keys.size), first)
        self.rest = rest[np.argsort(self.keys[rest])]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash, or -1."""
        if not self.keys.size:
            return np.full(hashes.shape, -1)
        shape, hashes = hashes.shape, hashes.ravel()
        at = self.table[(hashes >> self.shift).astype(np.int64)]
        found = np.where(self.keys[at] == hashes, at, -1)
        if self.rest.size:
            missed = np.flatnonzero(found < 0)
            near = np.minimum(np.searchsorted(self.keys[self.rest], hashes[missed]), self.rest.size - 1)
            found[missed] = np.where(self.keys[self.rest[near]] == hashes[missed], self.rest[near], -1)
        return found.reshape(shape)

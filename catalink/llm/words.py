"""Splitting of texts into words, shared by the corpus operators.

A word is a run of bytes other than ASCII white space (space, tab, newline, vertical tab, form
feed, carriage return); ``bytes.split`` cuts at exactly these. Long texts are read in blocks, so
memory does not grow with the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SPACE = b" \t\n\r\x0b\x0c"
BLOCK = 1 << 20

#: Odd multiplier of the running hash; odd numbers have an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15

_is_space = np.zeros(256, bool)
_is_space[list(SPACE)] = True
_lower = np.arange(256, dtype=np.uint64)
_lower[65:91] += 32


def blocks(data: bytes, size: int = BLOCK) -> Iterator[bytes]:
    """Cut a text into blocks of about ``size`` bytes, only at white space."""
    at = 0
    while len(data) - at > size:
        end = at + size
        while end < len(data) and data[end] not in SPACE:
            end += 1
        yield data[at:end]
        at = end
    yield data[at:] if at else data


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class WordHasher:
    """64-bit hashes of all words of a block at once, A-Z read as lower case.

    A running sum of ``byte * BASE**position`` gives every word's polynomial hash as a difference
    of two sums; multiplying by the inverse power makes it independent of the position.
    """

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def _reserve(self, n: int) -> None:
        if len(self.up) < n:
            n = max(n, 2 * len(self.up))
            self.up, self.down = powers(BASE, n), powers(pow(BASE, -1, 1 << 64), n)

    def __call__(self, block: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The hash and the start offset of every word of a block."""
        raw = np.frombuffer(block, np.uint8)
        inside = np.zeros(len(raw) + 2, np.int8)
        inside[1:-1] = ~_is_space[raw]
        edge = np.diff(inside)
        start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        self._reserve(len(raw) + 1)
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((_lower[raw] + np.uint64(1)) * self.up[: len(raw)], out=sums[1:])
        return mix((sums[end] - sums[start]) * self.down[start]), start


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can choose a partition."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))

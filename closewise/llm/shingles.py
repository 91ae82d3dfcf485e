"""Word shingles of a text as 64-bit hashes, computed on whole arrays of bytes."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_MIX_AGAIN = np.uint64(0x94D049BB133111EB)

# ASCII white space parts words; A-Z count as a-z.
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.arange(256)
_LETTER[65:91] += 32
_VALUE = np.random.default_rng(20).integers(1, 2 ** 63, 256, dtype=np.uint64)[_LETTER] | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over all of them."""
    x = x ^ (x >> np.uint64(30))
    x *= _MIX
    x ^= x >> np.uint64(27)
    x *= _MIX_AGAIN
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown to the longest text so far."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def to(self, n: int):
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            self.up, self.down = (np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b, dtype=np.uint64)])
                                  for b in (np.uint64(_BASE), np.uint64(pow(_BASE, -1, 2 ** 64))))
        return self.up, self.down


_POWERS = _Powers()


def word_hashes(text: str | None, apart: np.ndarray = _WHITE) -> np.ndarray:
    """A hash for each word of the text, in order; A-Z are read as a-z.

    `apart` flags the bytes that part words: ASCII white space, if nothing else is given.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(apart[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _POWERS.to(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUE[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The text's distinct shingles of `words` words, sorted; a shorter text is one shingle, an empty one none."""
    h = word_hashes(text)
    if not len(h):
        return h
    width = min(words, len(h))
    joined = np.full(len(h) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        joined *= np.uint64(_BASE)
        joined += h[i:len(h) - width + 1 + i]
    joined = mix(joined)
    joined.sort()
    new = np.ones(len(joined), dtype=bool)
    np.not_equal(joined[1:], joined[:-1], out=new[1:])
    return joined[new]

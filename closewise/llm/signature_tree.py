"""Trees of token bitmaps that find all similar pairs among sets.

A node holds the OR of its sets' bitmaps and the range of their sizes.  Two nodes are compared before
anything below them: the bits that they share bound the overlap of any set under one with any set under
the other, so a pair of nodes whose bound is too small is dropped with all pairs below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

FANOUT = 8
BITMAP_BYTES = 64 << 20     # for all sets of a call; larger vocabularies share bits
WORK_BYTES = 32 << 20       # bitmaps compared at once


@dataclass
class _Level:
    bits: np.ndarray        # one row of 64-bit words per node
    low: np.ndarray         # smallest and largest set below
    high: np.ndarray
    spare: np.ndarray       # most tokens of a set below that share a bit with another of its tokens


def bitmaps(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """A bitmap for each set, and how many of its tokens lack a bit of their own.

    Tokens that only one set has can't add to an overlap and get no bit.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, token, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    keep = shared[token]
    owner, token = owner[keep], (np.cumsum(shared) - 1)[token[keep]]
    words = max(1, min(-(-int(shared.sum()) // 64), BITMAP_BYTES // 8 // len(sets)))
    token %= words * 64
    bits = np.zeros((len(sets), words), dtype=np.uint64)
    np.bitwise_or.at(bits, (owner, token // 64), np.uint64(1) << (token % 64).astype(np.uint64))
    return bits, np.bincount(owner, minlength=len(sets)) - np.bitwise_count(bits).sum(1, dtype=np.int64)


def grow(bits: np.ndarray, sizes: np.ndarray, spare: np.ndarray, height: int) -> list[_Level]:
    """The levels of a tree over the sets in the given order, from single sets up to `height`."""
    levels = [_Level(bits, sizes, sizes, spare)]
    for _ in range(height):
        x, at = levels[-1], np.arange(0, len(levels[-1].low), FANOUT)
        levels.append(_Level(np.bitwise_or.reduceat(x.bits, at), np.minimum.reduceat(x.low, at),
                             np.maximum.reduceat(x.high, at), np.maximum.reduceat(x.spare, at)))
    return levels


def height_for(n: int) -> int:
    h = 0
    while n > FANOUT:
        n, h = -(-n // FANOUT), h + 1
    return h


def traverse(a: list[_Level], b: list[_Level], percent: int, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of sets (one of each tree; each pair once if both are the `same`) whose bound allows the similarity."""
    i, j = np.divmod(np.arange(len(a[-1].low) * len(b[-1].low)), len(b[-1].low))
    stack = [(len(a) - 1, i, j)]
    # Bounds both the bitmaps of a batch and the pairs of children that it may grow to.
    batch = max(FANOUT ** 2, WORK_BYTES // 8 // max(a[0].bits.shape[1], 2 * FANOUT ** 2))
    while stack:
        level, i, j = stack.pop()
        if len(i) > batch:
            stack += [(level, i[k:k + batch], j[k:k + batch]) for k in range(0, len(i), batch)]
            continue
        x, y = a[level], b[level]
        if same:
            keep = i <= j if level else i < j
            i, j = i[keep], j[keep]
        fits = (100 * x.high[i] >= percent * y.low[j]) & (100 * y.high[j] >= percent * x.low[i])
        i, j = i[fits], j[fits]
        most = np.bitwise_count(x.bits[i] & y.bits[j]).sum(1, dtype=np.int64) + np.minimum(x.spare[i], y.spare[j])
        near = (100 + percent) * most >= percent * (x.low[i] + y.low[j])
        i, j = i[near], j[near]
        if not len(i):
            continue
        if not level:
            yield i, j
            continue
        step = np.arange(FANOUT)
        i, j = (np.broadcast_to(n, (len(i), FANOUT, FANOUT)).ravel()
                for n in (i[:, None, None] * FANOUT + step[:, None], j[:, None, None] * FANOUT + step))
        there = (i < len(a[level - 1].low)) & (j < len(b[level - 1].low))
        stack.append((level - 1, i[there], j[there]))


def bitmap(tokens: np.ndarray) -> np.ndarray:
    """A bitmap of one set by itself, with two to four bits for each of its hashed tokens."""
    width = max(64, 1 << (2 * len(tokens)).bit_length())
    at = (tokens % np.uint64(width)).astype(np.int64)
    bits = np.zeros(width, dtype=np.uint8)
    bits[at] = 1
    return np.packbits(bits, bitorder="little").view(np.uint64)


def alike_width(maps: list[np.ndarray]) -> np.ndarray:
    """Bitmaps from `bitmap`, folded to the width of the smallest one."""
    words, out = min(map(len, maps)), []
    for bits in maps:
        out.append(np.bitwise_or.reduce(bits.reshape(-1, words), axis=0))
    return np.stack(out)


def possible_pairs(bits: np.ndarray, spare: np.ndarray, sizes: np.ndarray, order: np.ndarray, percent: int,
                   left: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of sets whose bitmaps allow a Jaccard similarity of `percent` or more, each pair once.

    Sets that are near each other in `order` share nodes.  With `left` (a flag per set), only pairs of a flagged
    set with another one.
    """
    sides = [order, order] if left is None else [order[left[order]], order[~left[order]]]
    if not all(map(len, sides)):
        return
    height = height_for(max(map(len, sides)))
    trees = [grow(bits[s], sizes[s], spare[s], height) for s in sides]
    for i, j in traverse(*trees, percent, left is None):
        yield sides[0][i], sides[1][j]


def _overlaps(token: np.ndarray, start: np.ndarray, sizes: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many tokens each pair of sets shares.  `token` has the sets' numbered tokens one after the other."""
    def keys(k: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pair, n = np.repeat(np.arange(len(k)), sizes[k]), sizes[k]
        at = np.arange(len(pair)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(start[k], n)
        return pair, pair * (int(token.max()) + 1) + token[at]

    (_, a), (pair, b) = keys(i), keys(j)
    found = a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b
    return np.bincount(pair[found], minlength=len(i))


def similar_pairs(sets: list[np.ndarray], percent: int, left: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of the non-empty `sets` (sorted distinct tokens) with Jaccard similarity of `percent` or more."""
    if not len(sets):
        return
    bits, spare = bitmaps(sets)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    start = np.cumsum(sizes) - sizes
    _, token, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    folded = (times > 1).sum() > 64 * bits.shape[1]
    order = np.lexsort((sizes, [s[0] for s in sets]))    # near copies mostly share their smallest token
    for i, j in possible_pairs(bits, spare, sizes, order, percent, left):
        # Where tokens share bits, also tokens of different sets may, so only the sets themselves can tell.
        sure, step = np.ones(len(i), dtype=bool), max(1, WORK_BYTES // 16 // int(sizes.max()))
        for k in range(0, len(i) if folded else 0, step):
            a, b = i[k:k + step], j[k:k + step]
            sure[k:k + step] = (100 + percent) * _overlaps(token, start, sizes, a, b) >= percent * (sizes[a] + sizes[b])
        yield i[sure], j[sure]

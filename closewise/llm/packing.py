"""Packing of tokenised documents into training sequences of a fixed length.

Documents longer than a window fill whole windows; what remains of each is pooled.  For every further
window, a subset-sum table held as bits finds which lengths of the pool together come closest to its
capacity (minimum bin slack), and steps back through the table for how many of each to take.  Slack that no
choice removes is filled with the start of another remainder.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

# The split of texts before merging that the vocabulary was made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
POOL = 4096             # remainders that a task holds at most
_REMEMBERED = 300_000
_LONGEST_WORD = 200


class Encoder:
    """Token ids of texts as bytes (unsigned little-endian 32-bit); frequent words are encoded once."""

    def __init__(self, ranks_path: str, special: str):
        with open(ranks_path, "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        self.model = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={special: len(ranks)})
        self.words: dict[str, bytes] = {}
        self.apart = re.compile(r"\s (?:\s|\Z)")

    def direct(self, text: str) -> bytes:
        return np.array(self.model.encode(text, allowed_special="all"), dtype="<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """The whole text's ids.  A space before a word starts a new piece, so words can be encoded one by one.

        That fails only where a space stands within a run of white space; such texts are encoded at once.
        """
        if not text:
            return b""
        if self.apart.search(text):
            return self.direct(text)
        first, *rest = text.split(" ")
        if len(self.words) > _REMEMBERED:
            self.words.clear()
        known, out = self.words, [self.direct(first)]
        for word in rest:
            ids = known.get(word)
            if ids is None:
                ids = self.direct(" " + word)
                if len(word) <= _LONGEST_WORD:
                    known[word] = ids
            out.append(ids)
        return b"".join(out)


@lru_cache(maxsize=2)
def encoder(ranks_path: str, special: str) -> Encoder:
    return Encoder(ranks_path, special)


def closest_fill(counts: dict[int, int], lengths: list[int], capacity: int) -> list[int]:
    """The lengths, each at most as often as counted, whose sum comes closest to `capacity` without passing it.

    `lengths` are the counted ones in order; the longest that fits is always taken.
    """
    at = bisect_left(lengths, capacity + 1) - 1
    if at < 0:
        return []
    taken, room = [lengths[at]], capacity - lengths[at]
    reached, steps, full = 1, [], (2 << room) - 1     # bit n: some choice sums to n
    for length in reversed(lengths[:bisect_left(lengths, room + 1)]):
        for _ in range(min(counts[length] - (length == taken[0]), room // length)):
            steps.append((length, reached))
            reached |= reached << length & full
        if reached >> room:
            break
    left = reached.bit_length() - 1
    for length, before in reversed(steps):
        if not before >> left & 1:
            taken.append(length)
            left -= length
    return taken


class Packer:
    """Packs one task's documents; holds the ids of at most POOL remainders."""

    def __init__(self, window: int, first_id: int):
        self.window, self.next_id = window, first_id
        self.pool: dict[int, list[tuple]] = defaultdict(list)
        self.counts: dict[int, int] = {}
        self.lengths: list[int] = []
        self.held = self.tokens = 0
        self.rows: list[tuple] = []

    def lay(self, pieces: list[tuple]) -> None:
        """One sequence of pieces (doc_id, start, ids, doc_tokens)."""
        offset = 0
        for doc, start, ids, total in pieces:
            self.rows.append((doc, start, len(ids) // 4, ids, total, self.next_id, offset))
            offset += len(ids) // 4
        self.next_id += 1

    def put(self, piece: tuple) -> None:
        n = len(piece[2]) // 4
        if n:
            if not self.counts.get(n):
                insort(self.lengths, n)
            self.counts[n] = self.counts.get(n, 0) + 1
            self.pool[n].append(piece)
            self.held, self.tokens = self.held + 1, self.tokens + n

    def take(self, n: int) -> tuple:
        self.counts[n] -= 1
        if not self.counts[n]:
            del self.lengths[bisect_left(self.lengths, n)]
        self.held, self.tokens = self.held - 1, self.tokens - n
        return self.pool[n].pop()

    def fill(self, size: int) -> None:
        """One full sequence of `size` tokens from the pool, which must hold as many."""
        pieces = [self.take(n) for n in closest_fill(self.counts, self.lengths, size)]
        slack = size - sum(len(p[2]) // 4 for p in pieces)
        while slack:
            doc, start, ids, total = self.take(self.lengths[-1])
            cut = min(slack, len(ids) // 4)
            pieces.append((doc, start, ids[:4 * cut], total))
            self.put((doc, start + cut, ids[4 * cut:], total))
            slack -= cut
        self.lay(pieces)

    def add(self, doc, ids: bytes) -> None:
        total, step = len(ids) // 4, 4 * self.window
        whole = len(ids) // step * step
        for k in range(0, whole, step):
            self.lay([(doc, k // 4, ids[k:k + step], total)])
        self.put((doc, whole // 4, ids[whole:], total))
        while self.held > POOL and self.tokens >= self.window:
            self.fill(self.window)

    def finish(self) -> None:
        """Empties the pool; the last tokens, fewer than a window, go to sequences whose lengths are powers of two."""
        while self.tokens >= self.window:
            self.fill(self.window)
        while self.tokens:
            self.fill(1 << self.tokens.bit_length() - 1)

    def drain(self) -> pa.RecordBatch:
        columns, self.rows = list(zip(*self.rows)), []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)], _NAMES)


_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_NAMES = [f.split()[0] for f in _SCHEMA.split(", ")]
_TYPES = [pa.binary() if "binary" in f else pa.int64() for f in _SCHEMA.split(", ")]


def pack_documents(documents: DataFrame, ranks_path: str, window: int = 1024, end_id: int = 0,
                   special: str = "<|endoftext|>") -> DataFrame:
    """Sequences of at most `window` tokens that hold every document, each followed by `end_id`.

    Takes doc_id and text (null: empty); other columns are ignored.  Returns a row per piece of a document:
    doc_id, start (tokens of the document before it), length, ids (unsigned little-endian 32-bit), doc_tokens
    (with the end), sequence_id and offset (place in the sequence).  All sequences are full but for the last
    few of a task, whose lengths are powers of two, so none needs padding.  A repeated row is packed again.

    `ranks_path` is a file of byte-pair ranks, readable on every executor; the string `special` in a text is
    the id after the last rank.  Each task packs its own documents, so nothing is shuffled.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, end = encoder(ranks_path, special), np.array([end_id], dtype="<u4").tobytes()
        packer = Packer(window, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                packer.add(doc, model.encode(text) + end)
                if len(packer.rows) >= 2000:
                    yield packer.drain()
        packer.finish()
        if packer.rows:
            yield packer.drain()

    return documents.select("doc_id", "text").mapInArrow(pack, _SCHEMA)

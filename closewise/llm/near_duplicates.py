"""Similarity join of documents on the Jaccard similarity of their word shingles.

The join works in three steps, each a Spark shuffle:

1.  Routing.  The range of shingle hashes is cut into as many parts as two similar sets can differ in
    shingles, and one more, so at least one part is alike in both.  The content of each part is a key;
    documents of about the same size that share a key, directly or through others, form a family.  This is
    the top of the tree: each similar pair lies in one family, and unlike documents rarely meet.  A phrase
    that very many documents have can still fill a part by itself, so a large family is cut again, at
    other places: similar documents share a part there too, while others seldom do so each time.
2.  Signature trees over small bitmaps.  In each family, trees of bitmaps are compared with one another (see
    signature_tree), which leaves the pairs that may be similar; these split most families into small groups.
3.  Signature trees over whole sets.  The texts of each group are read, and trees of their exact bitmaps
    give the similar pairs.  Linked documents are joined into components.

A family or group too large for one task is dealt into blocks, and each pair of blocks is a task of its own.
Texts with equal shingle sets count as one member of a family, so copies cost nothing there.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closewise.llm.components import connected_components
from closewise.llm.scratch import checkpointed
from closewise.llm.shingles import mix, shingle_set
from closewise.llm.signature_tree import alike_width, bitmap, possible_pairs, similar_pairs

BLOCK_SHINGLES = 2_000_000      # of a group's texts in one task
BITMAPS_PER_TEXT = 20           # times as many when only bitmaps are read
LARGE_FAMILY = 500              # documents
CUTS = 4                        # of a family that stays large
_ROUNDS = 8


@lru_cache(maxsize=100_000)
def _cuts(parts: int) -> np.ndarray:
    return np.array([(i << 64) // parts for i in range(1, parts)], dtype=np.uint64)


def part_keys(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a set; two sets with at least `percent` similarity share one, unless they are equal.

    Sizes fall into bands, and a set has keys for its own band and, as the smaller one of a pair, for the next.
    The first array has the keys of the own band.  A part that is empty in both sets gives no key, so there are some parts to spare for these;
    a set with still more empty parts gets the keys of further, independent cuts, as its partner then may too.
    """
    n, ratio = len(shingles), 100.1 / percent
    if n * (100 - percent) < percent:
        return (np.empty(0, dtype=np.uint64),) * 2      # too small to be similar to any other set
    own, found = int(math.log(n) / math.log(ratio)), []
    for band in (own, own + 1):
        keys = []
        parts = int(2 * (ratio ** (band + 1) + 1) * (100 - percent) / (100 + percent)) + 1
        empty = parts * math.exp(-ratio ** (band - 1) / parts)      # expected in the smallest set of the band
        spare = int(empty + 2 * math.sqrt(empty))
        parts += spare
        for turn in range(_ROUNDS):
            s = np.sort(mix(shingles + np.uint64(turn))) if turn else shingles
            at, total = np.zeros(parts + 1, dtype=np.int64), np.zeros(n + 1, dtype=np.uint64)
            at[1:-1], at[-1] = np.searchsorted(s, _cuts(parts)), n
            np.cumsum(mix(s ^ np.uint64(band)), out=total[1:])
            filled = at[1:] > at[:-1]
            key = mix(total[at[1:]] - total[at[:-1]] + np.arange(parts, dtype=np.uint64) * np.uint64(2 * _ROUNDS) + np.uint64(turn))
            if turn == _ROUNDS - 1:
                filled[:] = True
            keys.append(key[filled])
            if parts - filled.sum() <= spare:
                break
        found.append(np.concatenate(keys))
    return tuple(found)


def _rows(documents: DataFrame, function, schema: str) -> DataFrame:
    """`function` over lists of the columns (ids, texts ...), a thousand rows at a time; it returns the columns of the result."""
    names = [field.split()[0] for field in schema.split(", ")]

    def batches(parts):
        for part in parts:
            for k in range(0, part.num_rows, 1000):
                yield pa.RecordBatch.from_arrays(function(*(c.to_pylist() for c in part.slice(k, 1000).columns)), names)

    return documents.mapInArrow(batches, schema)


def shingle_digests(documents: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, digest, bits) for each document; an empty set has no digest and no bitmap."""

    def digests(ids, texts):
        sets = [shingle_set(t, words) for t in texts]
        return [pa.array(ids, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array([bitmap(s).tobytes() if len(s) else None for s in sets], pa.binary())]

    return _rows(documents, digests, "doc_id long, n_shingles long, digest binary, bits binary")


def _shared_keys(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) from the first document with a key to each other one with it.

    A document takes part once with its own band of sizes and once, as a `smaller` one, with the next.
    With a third column, the two families (hashes or null) that it is in so, keys are shared only within a family.
    """

    def within(shingles, families):
        """Keys of cuts that each family has at places of its own."""
        return [np.empty(0, dtype=np.uint64) if f is None else part_keys(np.sort(mix(shingles + np.uint64(f % (1 << 64)))), percent)[k]
                for k, f in enumerate(families)]

    def keys(ids, texts, families=None):
        sets = (shingle_set(t, words) for t in texts)
        found = [k for s, f in zip(sets, families or texts) for k in (within(s, f) if families else part_keys(s, percent))]
        place = np.repeat(np.arange(len(found)), [len(k) for k in found])
        return [pa.array(np.concatenate(found).view(np.int64)), pa.array(ids, pa.int64()).take(pa.array(place // 2)), pa.array(place % 2 == 1)]

    # A key that very many documents share is a small part of the rows, as each of them has many keys.
    order = Window.partitionBy("key").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0)
    return (_rows(documents, keys, "key long, doc_id long, smaller boolean")
            .select("doc_id", "smaller", F.first("doc_id").over(order).alias("first"), F.first("smaller").over(order).alias("first_smaller"))
            .where("first < doc_id").distinct()
            .select(F.struct(F.col("first").alias("doc_id"), F.col("first_smaller").alias("smaller")).alias("a"), F.struct("doc_id", "smaller").alias("b")))


def _families(documents: DataFrame, distinct: DataFrame, words: int, percent: int) -> DataFrame:
    """(id, component): families of documents that may be similar; an id has a doc_id and whether it takes part as a `smaller` one.

    Of texts with the same shingles, only the one in `distinct` is in a family.
    """
    first = distinct.select(F.col("doc_id").alias("first")).distinct()
    family = checkpointed(connected_components(_shared_keys(documents, words, percent))
                          .join(first, F.col("id.doc_id") == F.col("first"), "left_semi"))
    done = None
    for turn in range(CUTS):
        sizes = family.groupBy("component").agg(F.count("*").alias("n"))
        large = family.join(sizes.where(F.col("n") > LARGE_FAMILY), "component")
        if large.isEmpty():
            break
        small = family.join(sizes.where(F.col("n") <= LARGE_FAMILY), "component").select("id", "component")
        done = done.unionByName(small) if done else small
        place = lambda smaller: F.max(F.when(F.col("id.smaller") == smaller, F.xxhash64("component", F.lit(turn))))
        again = large.groupBy("id.doc_id").agg(F.array(place(False), place(True)).alias("families"))
        family = checkpointed(connected_components(
            _shared_keys(documents.join(again, "doc_id").select("doc_id", "text", "families"), words, percent)))
    return done.unionByName(family) if done else family


def _deal(members: DataFrame, shingles: int) -> DataFrame:
    """`members` (component, doc_id, size ...) of components with several, once for each pair of blocks to be in.

    A component has a block for each `shingles` shingles.  Rows of the first block of a pair are `left` ones.
    """
    sizes = members.groupBy("component").agg(F.count("*").alias("n"), F.ceil(F.sum("size") / shingles).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    return (members.join(sizes.where("n > 1"), "component")
            .select(*members.columns, mine.alias("mine"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"))
            .select(*members.columns, F.least("mine", "with").alias("block"), F.greatest("mine", "with").alias("other"),
                    (F.col("mine") <= F.col("with")).alias("left")))


def _crossing(rows: pd.DataFrame) -> np.ndarray | None:
    return rows["left"].to_numpy() if (rows["block"] != rows["other"]).any() else None


def _join(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Gives all members linked by the pairs the same root."""
    while (root[i] != root[j]).any():
        low = np.minimum(root[i], root[j])
        for k in (i, j):
            np.minimum.at(root, root[k], low)
            np.minimum.at(root, k, low)
        root = root[root]
    return root


def _roots(root: np.ndarray) -> np.ndarray:
    while (root != root[root]).any():
        root = root[root]
    return root


def _possible(percent: int):
    """Links between documents of a family whose bitmaps allow the similarity, each from the smallest doc_id."""

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        bits = alike_width([np.frombuffer(b, dtype=np.uint64) for b in rows["bits"]])
        sizes, root = rows["size"].to_numpy(), np.arange(len(rows))
        spare = sizes - np.bitwise_count(bits).sum(1, dtype=np.int64)
        for i, j in possible_pairs(bits, spare, sizes, np.argsort(sizes, kind="stable"), percent, _crossing(rows)):
            root = _join(root, i, j)
        ids = rows["doc_id"].to_numpy()
        found = pd.DataFrame({"a": ids[_roots(root)], "b": ids})
        return found[found["a"] != found["b"]]

    return links


def _similar(percent: int, words: int):
    """Links between documents of a group whose texts are similar, and how many each document has."""

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("doc_id").sort_values("doc_id")
        sets = [shingle_set(t, words) for t in rows["text"]]
        copies, root, n = rows["copies"].to_numpy(), np.arange(len(rows)), np.zeros(len(rows), dtype=np.int64)
        for i, j in similar_pairs(sets, percent, _crossing(rows)):
            np.add.at(n, i, copies[j])
            np.add.at(n, j, copies[i])
            root = _join(root, i, j)
        ids = rows["doc_id"].to_numpy()
        return pd.DataFrame({"a": ids[_roots(root)], "b": ids, "n_links": n})

    return links


def similar_documents(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of `percent` or more of their `words`-word shingles.

    Takes doc_id (a whole number) and text; other columns are ignored.  Returns per document:
    doc_id, n_shingles (distinct shingles), component_id (the smallest doc_id that links lead to, its own
    included) and n_links (other documents it is linked with directly, copies included).

    A-Z count as a-z and ASCII white space parts words.  A text with fewer words is one shingle; a null or
    blank text has none and links with nothing.  A repeated row is returned as often as it is given.
    """
    documents = documents.select("doc_id", "text")
    digests = checkpointed(shingle_digests(documents, words))
    distinct = (digests.where("digest is not null").groupBy("digest")
                .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("size")))
    family = _families(documents, distinct, words, percent).select("component", F.col("id.doc_id").alias("id"), "id.smaller")
    members = (digests.join(family, digests.doc_id == family.id).groupBy("component", "digest", "smaller")
               .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("bits").alias("bits"))
               .drop("digest", "smaller"))
    possible = (_deal(members, BLOCK_SHINGLES * BITMAPS_PER_TEXT).groupBy("component", "block", "other")
                .applyInPandas(_possible(percent), "a long, b long"))
    group = connected_components(possible)
    dealt = _deal(distinct.join(group, distinct.doc_id == group.id).select("component", "doc_id", "copies", "size"), BLOCK_SHINGLES)
    links = checkpointed(dealt.join(documents, "doc_id").groupBy("component", "block", "other")
                         .applyInPandas(_similar(percent, words), "a long, b long, n_links long"))
    component = connected_components(links)
    degree = links.groupBy(F.col("b").alias("doc_id")).agg(F.sum("n_links").alias("others"))
    classes = (distinct.join(component, F.col("doc_id") == F.col("id"), "left").join(degree, "doc_id", "left")
               .select("digest", F.coalesce("component", "doc_id").alias("component_id"),
                       (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")))
    return digests.join(classes, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def drop_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """`documents` with one row of each group of similar ones, that with the smallest doc_id.

    Rows without a doc_id are told apart by a digest of their text, and come after those with one.  Of a row given
    several times, one stays.  Documents without words are all kept, as they are similar to nothing.  All columns
    are kept.
    """
    row = F.coalesce("doc_id", F.xxhash64("text").bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62))
    keyed = documents.withColumn("_row", row)
    first = checkpointed(similar_documents(keyed.select(F.col("_row").alias("doc_id"), "text"), words, percent)
                         .where("doc_id = component_id").groupBy(F.col("doc_id").alias("_row"))
                         .agg((F.count_if(F.col("n_shingles") > 0) > 1).alias("repeated")))
    repeated = first.where("repeated")
    if repeated.isEmpty():
        return keyed.join(first, "_row", "left_semi").select(documents.columns)
    once = keyed.join(first.where("not repeated"), "_row", "left_semi")
    return once.unionByName(keyed.join(repeated, "_row", "left_semi").dropDuplicates(["_row", "text"])).select(documents.columns)

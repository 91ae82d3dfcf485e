"""How the sources of each language differ in their terms, from each other and from the language as a whole.

Every group (a language's source, or the language itself) gives each kept term a share of 1,000,000,000 by its count plus
one; the divergence of a share p from a share q is (p - q)**2 / q, rounded down.  All arithmetic is exact.

The terms that stand out most in a group are found by dominance.  A term that is no more frequent in the group than
another, no rarer in the language, and later in order, can't be ranked before it.  So each partition passes on only
terms with fewer than k such others, and the exact ranks are worked out for these alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closewise.llm.scratch import checkpointed

MIN_DOCUMENTS = 3           # of a language that a kept term is in
# Characters of terms, by their byte in UTF-8: letters, and all beyond ASCII.
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_IN_TERM = np.array([b >= 128 or 97 <= b <= 122 for b in range(256)])
_BYTES = 1 << 23            # of text that are cut into terms at once
_CELLS = 1 << 20            # counts (terms times sources) that one task compares
_BLOCK = 1 << 16            # of these at a time
_PENDING = 20_000           # terms of a group that a task gathers before it drops dominated ones


def _terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of binary texts, and for each term the row that it is in."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    lower = _LOWER[data]
    inside = _IN_TERM[lower]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    starts[edges] = inside[edges]                   # a term never goes on in the next text
    first = np.flatnonzero(starts)
    places = np.append(0, np.add.reduceat(inside, first, dtype=np.int32).cumsum() if len(first) else []).astype(np.int32)
    terms = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(places), pa.py_buffer(lower[inside])])
    return terms, np.searchsorted(offsets, first, "right") - 1


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows again, in parts of bounded size (or one long text)."""
    for batch in batches:
        sizes, start = pc.binary_length(batch["text"]).to_numpy().cumsum(), 0
        while start < len(batch):
            before = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, before + _BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, source and term of each part: its occurrences and documents."""
    for batch in _parts(batches):
        terms, rows = _terms(batch["text"])
        coded = terms.dictionary_encode()
        codes, n_terms = coded.indices.to_numpy(), max(1, len(coded.dictionary))
        groups = pa.StructArray.from_arrays([batch["lang"], batch["source"]], ["lang", "source"])
        names, group = np.unique(np.array([str((r["lang"], r["source"])) for r in groups.to_pylist()], object), return_inverse=True)
        in_document, n = np.unique(rows * n_terms + codes, return_counts=True)
        key, place = np.unique(group[in_document // n_terms] * n_terms + in_document % n_terms, return_inverse=True)
        example = np.zeros(len(names), np.int64)
        example[group] = np.arange(len(group))
        of = pa.array(example[key // n_terms])
        yield pa.RecordBatch.from_arrays(
            [batch["lang"].take(of), batch["source"].take(of), coded.dictionary.take(pa.array(key % n_terms)),
             pa.array(np.bincount(place, n, len(key)).astype(np.int64)), pa.array(np.bincount(place, minlength=len(key)).astype(np.int64))],
            ["lang", "source", "term", "n", "documents"])


def count_terms(documents: DataFrame) -> DataFrame:
    """(lang, term, total, by_source): the kept terms of each language with their counts, per source where not 0."""
    texts = documents.select("lang", "source", F.col("text").cast("binary").alias("text"))
    counts = texts.mapInArrow(_count_terms, "lang string, source string, term binary, n long, documents long")
    # Dealt once by language and term, which serves both sums.
    sums = (counts.repartition("lang", "term").groupBy("lang", "term", "source")
            .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))
    return (sums.groupBy("lang", "term")
            .agg(F.sum("documents").alias("documents"), F.sum("n").alias("total"),
                 F.collect_list(F.struct("source", "n")).alias("by_source"))
            .where(F.col("documents") >= MIN_DOCUMENTS).drop("documents"))


def _shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * (counts + 1) / totals), divided in two steps so that no product exceeds a long."""
    whole, rest = np.divmod((counts + 1) * 10**4, totals)
    return 1 + whole * 10**5 + rest * 10**5 // totals


def _compare_sources(key, terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Sums, over some terms of a language, of the divergence of each of its sources from each other one."""
    n = len(sources)
    names, totals = sources["source"].combine_chunks(), sources["total"].to_numpy()
    sums = np.zeros((n, n), np.int64)
    rows = max(1, _BLOCK // n)
    for start in range(0, len(terms), rows):
        lists = terms["by_source"].slice(start, rows).combine_chunks()
        entries, counts = lists.flatten(), np.zeros((len(lists), n), np.int64)
        counts[pc.list_parent_indices(lists).to_numpy(), pc.index_in(entries.field("source"), names).to_numpy()] = entries.field("n").to_numpy()
        shares = _shares(counts, totals)
        for i in range(n):
            sums[i] += ((shares[:, i, None] - shares) ** 2 // shares).sum(0)
    here, there = np.nonzero(~np.eye(n, dtype=bool))
    return pa.table({"lang": pa.array([key[0].as_py()] * len(here), pa.string()), "source": names.take(pa.array(here)),
                     "item": names.take(pa.array(there)), "value": sums[here, there]})


def _undominated(rows: pa.Table, k: int) -> pa.Table:
    """The rows with fewer than k others that have at least their n, at most their total, and an earlier term."""
    rows = rows.sort_by([("n", "descending"), ("total", "ascending"), ("term", "ascending")])
    total, kept = rows["total"].to_numpy(), np.zeros(0, np.int64)
    order = pc.rank(rows["term"].combine_chunks(), "ascending", tiebreaker="dense").to_numpy().astype(np.int64)
    # All that dominate a row come before it, and the first k of them are kept, so only kept rows are looked at.
    for start in range(0, len(rows), 256):
        block = np.arange(start, min(start + 256, len(rows)))
        seen = np.concatenate([kept, block])
        over = (total[seen] <= total[block, None]) & (order[seen] < order[block, None]) & (seen < block[:, None])
        kept = np.concatenate([kept, block[over.sum(1) < k]])
    return rows.take(pa.array(kept))


def _skybands(k: int):
    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple, list[pa.Table]] = {}
        sizes: dict[tuple, int] = {}
        for batch in batches:
            table = pa.Table.from_batches([batch]).sort_by([("lang", "ascending"), ("source", "ascending")])
            runs = table.select(["lang", "source"]).group_by(["lang", "source"], use_threads=False).aggregate([([], "count_all")])
            start = 0
            for lang, source, n in zip(*[runs[c].to_pylist() for c in ("lang", "source", "count_all")]):
                group = groups.setdefault((lang, source), [])
                group.append(table.slice(start, n))
                start += n
                sizes[lang, source] = sizes.get((lang, source), 0) + n
                if sizes[lang, source] > _PENDING + 2 * (len(group[0]) if len(group) > 1 else 0):
                    group[:] = [_undominated(pa.concat_tables(group), k)]
                    sizes[lang, source] = len(group[0])
        for group in groups.values():
            yield from _undominated(pa.concat_tables(group), k).combine_chunks().to_batches()
    return reduce_partition


def source_divergence(documents: DataFrame, top: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Takes text, lang and source, each '' where null; all other columns play no part.  Terms are runs of letters, in
    lower case as far as A to Z go, and those in fewer than 3 documents of a language are left out there.
      part 'pair'   how far the source diverges from each other source of its language, over all kept terms
      part 'term'   the `top` terms with a larger share in the source than in the language, by their divergence
    Ranks count from 1, larger values first and then items in the order of their UTF-8 bytes.  A source without a kept
    term still has its pairs; an empty table gives no rows.  Repeated rows count as often as they come.
    """
    documents = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    terms = checkpointed(count_terms(documents))
    counted = (terms.select("lang", F.explode_outer("by_source").alias("s")).groupBy("lang", F.col("s.source").alias("source"))
               .agg(F.sum("s.n").alias("size")))
    languages = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("total").alias("lang_size"))
    groups = checkpointed(documents.select("lang", "source").distinct().join(counted, ["lang", "source"], "left")
                          .join(languages, "lang", "left").na.fill(0))

    # Terms of a language are dealt to as many tasks as their counts need, and its sources to each of these.
    cells = groups.groupBy("lang").agg((F.max("n_terms") * F.count(F.lit(1))).alias("cells")).agg(F.max("cells")).first()[0] or 0
    shards = 1 + cells // _CELLS
    dealt = terms.select("lang", F.pmod(F.xxhash64("term"), F.lit(shards)).alias("shard"), "by_source")
    sources = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
                            "source", F.greatest(F.col("size") + F.col("n_terms"), F.lit(1)).alias("total"))
    pairs = (dealt.groupBy("lang", "shard").cogroup(sources.groupBy("lang", "shard"))
             .applyInArrow(_compare_sources, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    candidates = (terms.select("lang", F.explode_outer("by_source").alias("s"), "term", "total")
                  .select("lang", "s.source", "term", "s.n", "total"))
    # Dealt by term, so that every task sees many terms of each group.
    candidates = candidates.mapInArrow(_skybands(top), candidates.schema)
    share = lambda count, size: f"1 + (1000000000BD * ({count} + 1)) div ({size} + n_terms)"
    found = (candidates.join(groups, ["lang", "source"])
             .select("lang", "source", F.col("term").cast("string").alias("item"), F.expr(share("n", "size")).alias("p"),
                     F.expr(share("total", "lang_size")).alias("q"))
             .where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value")))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = lambda df, part: df.withColumn("rank", F.row_number().over(ranked)).select(
        "lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return rank(pairs, "pair").unionByName(rank(found, "term").where(F.col("rank") <= top))

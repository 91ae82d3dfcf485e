"""Exact top-k search by BM25 over an inverted index, with block-max pruning.

Documents are dealt over as many tasks as the cluster runs at once.  Each task keeps all queries in a file of its own,
and indexes its documents one shard after the other, so queries are sent once for each task, however many shards
there are.  The k-th best score that a query has in earlier shards is the least that later ones look for.

A shard's index keeps the postings of each term, the most that
the term can add to a score, and the same for each block of neighbouring documents.  A query reads its terms from
the rarest on.  The k-th best total so far is a threshold; the pivot is the first term from which on the rest
together cannot reach it.  From there on, block maxima tell which documents may still reach the threshold, and
reading ends when scoring just those is less work.  So no document of the true result is missed.  Scores use
statistics of all shards, so the best of each shard can be merged.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closewise.llm.scratch import checkpointed
from closewise.llm.shingles import word_hashes

K1, B = 1.2, 0.75
BLOCK = 64                      # documents
SLACK = 1e-5                    # share of a bound or threshold that rounding may be off
SHARD_BYTES = 40_000_000        # of text
QUERIES = 64                    # scored at once

_APART = np.zeros(256, dtype=bool)      # all ASCII but letters and digits
_APART[[i for i in range(128) if not chr(i).isalnum()]] = True


def terms(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct terms of a text as sorted hashes, and how often each occurs."""
    return np.unique(word_hashes((text or "").lower(), _APART).view(np.int64), return_counts=True)


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, `lengths` of them, one run after the other."""
    return np.repeat(starts - np.r_[0, np.cumsum(lengths)[:-1]], lengths) + np.arange(lengths.sum())


class Index:
    """Postings of one shard, sorted by term and document."""

    def __init__(self, ids: np.ndarray, found: list[tuple[np.ndarray, np.ndarray]], mean_length: float):
        """Takes the terms of each document and how often each occurs, and empties `found` to save memory."""
        size = np.array([n.sum() for _, n in found], dtype=np.float64)
        # Documents with the same common words next to each other make the bounds of blocks tight.
        some, counts = np.unique(np.concatenate([t for t, _ in found[:1000]]), return_counts=True)
        common = some[np.argsort(-counts, kind="stable")[:12]]
        has = np.array([(np.searchsorted(t, common, "right") > np.searchsorted(t, common)) @ (1 << np.arange(len(common))[::-1]) for t, _ in found])
        order = np.lexsort((ids, size, has))
        self.ids, n_terms = ids[order], np.array([len(found[i][0]) for i in order])
        self.row = np.r_[0, np.cumsum(n_terms)]
        term = np.concatenate([found[i][0] for i in order])
        self.times, self.damping = np.concatenate([found[i][1] for i in order]).astype(np.int32), K1 * (1 - B + B * size[order] / mean_length)
        found.clear()
        by_term = np.argsort(term, kind="stable")
        term = term[by_term]
        new = np.r_[True, term[1:] != term[:-1]][:len(term)]
        self.terms, self.first = term[new], np.r_[np.flatnonzero(new), len(term)]
        self.docs = np.diff(self.first)
        self.word = np.empty(len(term), dtype=np.int32)         # of each document in turn, as a place in `terms`
        self.word[by_term] = np.cumsum(new, dtype=np.int32) - 1
        del term, new
        self.doc = np.repeat(np.arange(len(ids), dtype=np.int32), n_terms)[by_term]
        self.part = self.times[by_term].astype(np.float32)
        del by_term
        self.part *= np.float32(K1 + 1) / (self.part + self.damping.astype(np.float32)[self.doc])
        self.most = np.maximum.reduceat(self.part, self.first[:-1]) if len(self.part) else self.part

        # Terms of every tenth document or more have a row with a column for each document ...
        self.full, full = self._numbered(self.docs * 10 >= len(ids))
        self.table = np.zeros((len(full), len(ids)), dtype=np.float32)
        for i, t in enumerate(full):
            self.table[i, self.doc[self.first[t]:self.first[t + 1]]] = self.part[self.first[t]:self.first[t + 1]]
        # ... and other terms in more documents than there are blocks have their maximum in each block.
        blocks = -(-len(ids) // BLOCK)
        self.blocked, blocked = self._numbered((self.docs > blocks) & (self.full < 0))
        self.block_most = np.zeros((len(blocked), blocks), dtype=np.float32)
        for i, t in enumerate(blocked):
            np.maximum.at(self.block_most[i], self.doc[self.first[t]:self.first[t + 1]] // BLOCK, self.part[self.first[t]:self.first[t + 1]])
        self.weight = np.zeros(len(self.terms))

    @staticmethod
    def _numbered(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each chosen item among the chosen ones (-1 for others), and the places of those."""
        return np.where(chosen, np.cumsum(chosen) - 1, -1), np.flatnonzero(chosen)

    def _scores(self, docs: np.ndarray) -> np.ndarray:
        """Exact scores, summed over a document's terms in one order, so that equal texts score the same."""
        n = self.row[docs + 1] - self.row[docs]
        at = _runs(self.row[docs], n)
        times = self.times[at]
        return np.add.reduceat(self.weight[self.word[at]] * times * (K1 + 1) / (times + np.repeat(self.damping[docs], n)), np.r_[0, np.cumsum(n)[:-1]])

    def search(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int, floor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query (terms and their weights): ids and scores of the k best documents; equal scores in order of id.

        Documents that score less than the query's `floor` may be left out.
        """
        known, common = [], np.zeros((len(queries), len(self.table)), dtype=np.float32)
        for i, (query, weight) in enumerate(queries):
            at = np.minimum(np.searchsorted(self.terms, query), len(self.terms) - 1)
            here = self.terms[at] == query
            at, weight = at[here], weight[here]
            full = self.full[at]
            common[i, full[full >= 0]] = weight[full >= 0]
            known.append((at, weight))
        for (at, weight), total, enough in zip(known, common @ self.table, floor):
            self.weight[at] = weight
            rare = self.full[at] < 0
            yield self._best(at[rare], weight[rare], total, k, enough)
            self.weight[at] = 0

    def _best(self, at: np.ndarray, weight: np.ndarray, total: np.ndarray, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
        """The k best documents from `floor` on, given their totals over common terms and the other terms of the query."""
        bound = weight * self.most[at]
        order = np.argsort(self.docs[at] / bound)               # most score for each posting first
        at, weight, bound = at[order], weight[order].astype(np.float32), bound[order]
        read, blocked, done, aim = np.r_[0, np.cumsum(self.docs[at])], self.blocked[at], 0, len(total) // 2
        while True:
            # The k-th best total so far is a threshold.  What the terms from `done` on can add to a block tells which documents may reach it.
            least = max(floor, np.partition(total, -k)[-k] if len(total) >= k else 0.0) * (1 - SLACK)
            if done == len(at) or bound[done:].sum() < least:
                left, seldom = blocked[done:], blocked[done:] < 0
                more = weight[done:][~seldom] @ self.block_most[left[~seldom]] + bound[done:][seldom].sum()
                top = total + np.repeat(more, BLOCK)[:len(total)]
                docs = np.flatnonzero((top >= least * (1 - SLACK)) & (top > 0))
                if done == len(at) or 3 * (self.row[docs + 1] - self.row[docs]).sum() <= read[-1] - read[done]:
                    break
            stop = min(len(at), max(done + 1, int(np.searchsorted(read, read[done] + aim))))
            postings = _runs(self.first[at[done:stop]], self.docs[at[done:stop]])
            total = total + np.bincount(self.doc[postings], self.part[postings] * np.repeat(weight[done:stop], self.docs[at[done:stop]]), len(total))
            done, aim = stop, aim * 2
        scores = self._scores(docs) if len(docs) else np.empty(0)
        best = np.lexsort((self.ids[docs], -scores))[:k]
        best = best[scores[best] > 0]
        return self.ids[docs[best]], scores[best]


def _statistics(documents: DataFrame) -> DataFrame:
    """(term, docs, words): documents with each term; the row without a term counts all documents and words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [terms(t) for t in batch.column(0).to_pylist()]
            term, docs = np.unique(np.concatenate([t for t, _ in found]), return_counts=True) if found else (np.empty(0, np.int64),) * 2
            words = sum(int(n.sum()) for _, n in found)
            yield pa.RecordBatch.from_arrays([pa.array([None, *term.tolist()], pa.int64()), pa.array([len(found), *docs.tolist()], pa.int64()),
                                              pa.array([words] + [0] * len(term), pa.int64())], ["term", "docs", "words"])

    return (documents.select("text").mapInArrow(count, "term long, docs long, words long")
            .groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("words").alias("words")))


def _query_terms(queries: DataFrame) -> DataFrame:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = (c.to_pylist() for c in batch.columns)
            for k in range(0, len(ids), 1000):
                found = [terms(t)[0] for t in texts[k:k + 1000]]
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.array(ids[k:k + 1000], dtype=np.int64), [len(t) for t in found])),
                                                  pa.array(np.concatenate(found))], ["query_id", "term"])

    return queries.where("query_id is not null").select("query_id", "text").mapInArrow(split, "query_id long, term long")


def search_documents(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The `k` documents with the highest BM25 score for each query: query_id, rank (from 1), doc_id and score.

    Takes doc_id and text of `documents`, query_id and text of `queries`; other columns are ignored.  All words of
    whole texts count, in lower case and without ASCII punctuation; a word counts once in a query.  Equal scores
    are ranked by doc_id.  A document without any word of the query is no result, so a null or empty query has
    none.  Rows without an id are left out, and a repeated document is a result once for each row.
    """
    statistics = checkpointed(_statistics(documents))
    everything = statistics.where("term is null").select(F.col("docs").alias("n"), F.col("words").alias("all_words")).first()
    if not everything or not everything.all_words:
        return documents.sparkSession.createDataFrame([], "query_id long, rank int, doc_id long, score double")
    n, mean_length = everything.n, everything.all_words / everything.n
    weight = F.log(1 + (n - F.col("docs") + 0.5) / (F.col("docs") + 0.5))
    asked = checkpointed(_query_terms(queries).distinct().join(statistics, "term").groupBy("query_id").agg(
        F.sort_array(F.collect_list(F.struct("term", weight.alias("weight")))).alias("terms")))
    tasks = documents.sparkSession.sparkContext.defaultParallelism
    no_terms = F.lit(None).cast("array<long>").alias("terms"), F.lit(None).cast("array<double>").alias("weights")
    dealt = (documents.where("doc_id is not null and text is not null")
             .select(F.pmod(F.xxhash64("doc_id"), F.lit(tasks)).cast("int").alias("task"), F.col("doc_id").cast("long").alias("id"), "text", *no_terms))
    posed = asked.select(F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("task"), F.col("query_id").alias("id"),
                         F.lit(None).cast("string").alias("text"), F.col("terms.term").alias("terms"), F.col("terms.weight").alias("weights"))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keeps the queries, which come first, and then answers them from each shard of the documents."""
        with tempfile.TemporaryFile() as file:
            n_queries, ids, found, size, scores = 0, [], [], 0, None
            schema = pa.schema([("id", pa.int64()), ("terms", pa.list_(pa.int64())), ("weights", pa.list_(pa.float64()))])
            kept = pa.ipc.new_stream(file, schema)
            for batch in batches:
                asks, docs = batch.slice(0, batch.column("text").null_count), batch.slice(batch.column("text").null_count)
                for i in range(0, asks.num_rows, QUERIES):
                    part = asks.slice(i, QUERIES)
                    kept.write_batch(pa.RecordBatch.from_arrays([part.column(c).cast(schema.field(c).type) for c in schema.names], schema=schema))
                n_queries += asks.num_rows
                if docs.num_rows and scores is None:
                    if not n_queries:
                        return
                    scores = np.zeros((n_queries, k), dtype=np.float32)
                for doc, text in zip(docs.column("id").to_pylist(), docs.column("text")):
                    term, times = terms(text.as_py())
                    if len(term):
                        ids.append(doc)
                        found.append((term, times.astype(np.int32)))
                        size += text.as_buffer().size
                    if size >= SHARD_BYTES:
                        yield from answers(file, Index(np.array(ids), found, mean_length), scores)
                        ids, found, size = [], [], 0
            if found:
                yield from answers(file, Index(np.array(ids), found, mean_length), scores)

    def answers(file, index: Index, scores: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Results of all queries in one shard; `scores` has the best ones of each query so far, and is kept up to date."""
        file.seek(0)
        start = 0
        for asks in pa.ipc.open_stream(file):
            ends = np.cumsum(asks.column("terms").value_lengths().to_numpy())[:-1]
            queries = list(zip(*(np.split(asks.column(c).flatten().to_numpy(), ends) for c in ("terms", "weights"))))
            known = scores[start:start + len(queries)]
            results = list(index.search(queries, k, known.min(1)))
            for row, (_, new) in zip(known, results):
                if len(new):
                    row[:] = np.sort(np.r_[row, new.astype(np.float32)])[-k:]
            start += len(queries)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(asks.column("id").to_numpy(), [len(r[0]) for r in results])),
                pa.array(np.concatenate([r[0] for r in results])), pa.array(np.concatenate([r[1] for r in results]))], ["query_id", "doc_id", "score"])

    # One partition to a task, queries before documents.
    found = (dealt.unionByName(posed).repartitionById(tasks, "task").sortWithinPartitions(F.col("text").isNotNull())
             .mapInArrow(best, "query_id long, doc_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")

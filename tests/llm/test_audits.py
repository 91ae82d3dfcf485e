"""Source divergence, filter interactions and fingerprints against plain Python over small tables with odd rows."""

import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from closewise.llm import divergence, fingerprints
from closewise.llm.divergence import source_divergence
from closewise.llm.filter_interactions import filter_interactions
from closewise.llm.fingerprints import as_text, fingerprint, fingerprint_documents, likeness, with_added, with_removed

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, term string, pattern int"


def documents(spark, rows):
    """Documents with more columns, some of them named like the operators' own."""
    return spark.createDataFrame([(i, t, lang, source, 0, "x", 7) for i, t, lang, source in rows], DOCUMENTS)


def some_documents(spark, data_dir, n=250):
    rows = spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet")).orderBy("doc_id").limit(n).collect()
    return [(r.doc_id, r.text, r.lang, r.source) for r in rows]


# Made up for the tests: nulls, empty texts, other scripts, words cut by symbols, repeated texts.
ODD = [(900, None, None, None), (901, "", "en", "a"), (902, "Éa ÉA éa x1y z-z 日本語 _ab", None, "a"), (903, "éa x1y 日本語", None, "b"),
       (904, "ÉA x y", "", "b"), (905, "same same", "xx", None), (906, "same same", "xx", "c"), (907, "same same", "xx", "c"),
       (908, " \n1 2", "only", "digits"), (909, "none", "one", "s"), (910, "$ # " * 300, "en", "a"), (911, "ABC " * 250, "en", "b")]


def divergence_by_hand(rows, top):
    counts, spread, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        groups[lang].add(source)
        counts[lang, source].update(found)
        spread[lang].update(set(found))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in spread[lang].items() if n >= 3]
        all_counts = sum((counts[lang, s] for s in sources), Counter())

        def shares(c):
            size = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 1) // (size + len(kept)) for t in kept}
        p, q = {s: shares(counts[lang, s]) for s in sources}, shares(all_counts)
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -v, i) for i, (v, item) in enumerate(items, 1)}
    return out


@pytest.mark.parametrize("top, cells, pending, size", [(200, 1 << 20, 20_000, 1 << 23), (3, 50, 5, 4000)])
def test_source_divergence_by_hand(spark, data_dir, monkeypatch, top, cells, pending, size):
    monkeypatch.setattr(divergence, "_BYTES", size)
    monkeypatch.setattr(divergence, "_CELLS", cells)
    monkeypatch.setattr(divergence, "_PENDING", pending)
    rows = some_documents(spark, data_dir) + ODD
    got = source_divergence(documents(spark, rows).repartition(5), top).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == divergence_by_hand(rows, top)


def interactions_by_hand(rows, labels):
    first, fails, parts = {}, {}, defaultdict(list)
    for i, text, lang, _ in sorted(rows, key=lambda r: r[0]):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[i] = {f for f, bad in zip("ABCDE", [
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            bool(re.search(r"[#$%&*|]", text)), text in first]) if bad}
        first.setdefault(text, i)
        parts[lang or ""].append(i)
    out = set()
    for part, ids in parts.items():
        removed_by, rows_of = Counter(), []
        for order in permutations("ABCDE"):
            left = list(ids)
            for step, f in enumerate(order, 1):
                gone = [i for i in left if f in fails[i]]
                left = [i for i in left if f not in fails[i]]
                removed_by[f] += len(gone)
                rows_of.append((part, "".join(order), step, len(left), len(gone), sum(f in fails[i] for i in ids) - len(gone),
                                sum(fails[i] == {f} for i in ids), sum(labels.get(i, (0, 0))[0] == 1 for i in gone),
                                sum(labels.get(i, (0, 0))[1] == 1 for i in gone), f))
        out |= {(*r[:-1], removed_by[r[-1]]) for r in rows_of}
    return out


def test_filter_interactions_by_hand(spark, data_dir):
    rows = some_documents(spark, data_dir) + ODD
    rng = random.Random(3)
    labels = {r[0]: (rng.choice([0, 1, None]), rng.choice([0, 1])) for r in rows if rng.random() < 0.7}
    table = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    got = filter_interactions(documents(spark, rows).repartition(4), table).collect()
    assert len(got) == 600 * len({r[2] or "" for r in rows}) and {tuple(r) for r in got} == interactions_by_hand(rows, labels)


def test_empty_tables(spark):
    none = documents(spark, [])
    assert source_divergence(none).count() == 0
    assert filter_interactions(none, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
    assert fingerprint_documents(none).count() == 0


def test_rows_without_ids_and_repeated_rows(spark):
    rows = [(None, "a", "en", "s"), (None, "a", "en", "s"), (5, "a", "en", "s"), (6, "b", "en", "s"), (6, "b", "en", "s")]
    got = filter_interactions(documents(spark, rows), spark.createDataFrame([(6, 1, 0)], "doc_id long, quality int, toxic int"))
    first = got.where("filter_order = 'EABCD' and step = 1").first()
    assert (first.removed, first.kept, first.good_lost) == (3, 2, 1)


TEXTS = ["One. Two! Three?\nFour.", "Four.\n\nOne. Two! Three?", "One. Two! Three?", "Four.", "", None, " \n ", "x" * 40_000,
         "y.\n" * 3000, "Unrelated words. Others.\nMore.", "一。二。三", "a\x00b"]


def test_fingerprints_add_up(spark):
    df = fingerprint_documents(documents(spark, [(i, t, "en", "s") for i, t in enumerate(TEXTS)]))
    prints = {r.doc_id: r.fingerprint for r in df.collect()}
    assert prints[0] == prints[1] and prints[4] == prints[5] == prints[6]
    assert len({tuple(p) for p in prints.values()}) == len(TEXTS) - 3
    pair = spark.createDataFrame([(prints[2], prints[3], prints[0], prints[8])], "a array<long>, b array<long>, both array<long>, c array<long>")
    row = pair.select(with_added(F.col("a"), F.col("b")), with_removed(F.col("both"), F.col("a")),
                      with_removed(with_added(F.col("c"), F.col("both")), F.col("c")),
                      F.length(as_text(F.col("a"))), likeness(F.col("a"), F.col("a"))).first()
    assert (row[0], row[1], row[2], row[3], row[4]) == (prints[0], prints[3], prints[0], 16 * len(prints[0]), 1.0)


def test_likeness_follows_shared_sentences(spark):
    rng = random.Random(1)
    sentences = lambda n: [" ".join(rng.choice("abcdefghij") * rng.randint(1, 9) for _ in range(8)) + "." for _ in range(n)]
    rows = []
    for _ in range(60):
        a, b = sentences(40), sentences(40)
        rows += [(k, " ".join(a), " ".join(b[:40 - k] + a[:k])) for k in (0, 20, 36)]
    df = spark.createDataFrame(rows, "shared int, a string, b string")
    near = df.groupBy("shared").agg(F.avg(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).alias("v"))
    means = {r.shared: r.v for r in near.collect()}
    assert means[0] < 0.12 and abs(means[20] - 0.5) < 0.08 and abs(means[36] - 0.9) < 0.05
    assert fingerprints._SKETCH * 3 == 63

import random
import re

import numpy as np
import pytest

from closewise.llm import near_duplicates
from closewise.llm.near_duplicates import drop_near_duplicates, part_keys, similar_documents
from closewise.llm.signature_tree import similar_pairs


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected(rows, width, percent):
    """Compares every pair and follows the links."""
    sets = {i: shingles(t, width) for i, t in rows}
    linked = {i: {j for j in sets if i != j and sets[i] and sets[j]
                  and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])} for i in sets}
    out = {}
    for i in sorted(sets):
        todo = [i]
        while todo:
            j = todo.pop()
            if j not in out:
                out[j] = (len(sets[j]), i, len(linked[j]))
                todo += linked[j]
    return out


def corpus():
    """Made-up documents: groups of edited copies of random words, and odd rows."""
    rng, rows = random.Random(5), []
    for size in (3, 9, 12, 25, 60, 200, 700):
        for _ in range(3):
            words = [f"w{rng.randrange(3000)}" for _ in range(size)]
            for copy in range(7):
                edited = list(words)
                for _ in range(copy * size // 150):
                    edited[rng.randrange(size)] = f"x{rng.randrange(3000)}"
                rows.append((len(rows), " ".join(edited[:len(edited) - copy % 2])))
    odd = [None, "", " \n\t", "one", "ONE", "one two", "a b c", "A\tB\nC", "É b c", "é b c", "same " * 400, "same " * 500]
    return rows + [(len(rows) + i, t) for i, t in enumerate(odd)]


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_large_families_equal_comparing_all_pairs(spark, monkeypatch, width, percent):
    monkeypatch.setattr(near_duplicates, "LARGE_FAMILY", 2)
    rows = corpus()
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links)
           for r in similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), width, percent).collect()}
    assert got == expected(rows, width, percent)


def test_a_common_phrase_makes_no_large_family(spark, monkeypatch):
    """Made-up documents that have only one sentence in common are not all compared with one another."""
    monkeypatch.setattr(near_duplicates, "LARGE_FAMILY", 20)
    compared, deal = [], near_duplicates._deal
    monkeypatch.setattr(near_duplicates, "_deal", lambda members, size: compared.append(members) or deal(members, size))
    rng = random.Random(8)
    rows = [(i, " ".join(["all rights are reserved by us"] + [f"w{rng.randrange(10 ** 6)}" for _ in range(60)])) for i in range(3000)]
    similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80)
    assert max([r["count"] for r in compared[0].groupBy("component").count().collect()], default=0) <= 20


@pytest.mark.parametrize("width, percent, block", [(3, 90, None), (5, 80, None), (3, 90, 300)])
def test_equals_comparing_all_pairs(spark, monkeypatch, width, percent, block):
    if block:
        monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)    # families are dealt over several tasks
        monkeypatch.setattr(near_duplicates, "BITMAPS_PER_TEXT", 2)
    rows = corpus()
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' component_id", "1 n_links")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in similar_documents(df, width, percent).collect()}
    assert got == expected(rows, width, percent)


def test_similar_sets_share_a_key():
    rng = np.random.default_rng(3)
    for n in [9, 10, 11, 18, 19, 20, 37, 90, 400]:
        for _ in range(60):
            pool = np.unique(rng.integers(0, 2 ** 63, 2 * n + 9, dtype=np.uint64))
            a = np.sort(rng.permutation(pool)[:n])
            drop = rng.integers(0, n // 9 + 1)
            b = np.sort(np.r_[a[drop:], rng.integers(0, 2 ** 63, rng.integers(0, drop + 1), dtype=np.uint64)])
            both = len(np.intersect1d(a, b))
            if 100 * both >= 90 * (len(a) + len(b) - both) and both < max(len(a), len(b)):
                assert np.intersect1d(np.concatenate(part_keys(a, 90)), np.concatenate(part_keys(b, 90))).size


@pytest.mark.parametrize("limit", [64 << 20, 8 * 200])
def test_tree_with_shared_bits(monkeypatch, limit):
    monkeypatch.setattr("closewise.llm.signature_tree.BITMAP_BYTES", limit)
    rng = np.random.default_rng(1)
    base = np.arange(300, dtype=np.uint64)
    sets = [np.unique(np.where(rng.random(300) < rng.random() * .15, rng.integers(0, 2 ** 40, 300, dtype=np.uint64), base))
            for _ in range(200)]
    got = {tuple(sorted((int(a), int(b)))) for i, j in similar_pairs(sets, 90) for a, b in zip(i, j)}
    want = {(i, j) for i in range(200) for j in range(i + 1, 200)
            if 10 * len(k := np.intersect1d(sets[i], sets[j])) >= 9 * (len(sets[i]) + len(sets[j]) - len(k))}
    assert got == want and want


def test_keeps_one_of_each_group(spark):
    rows = [(3, "a b c d e f g", "x"), (1, "A b c d e f g", "y"), (7, None, None), (8, "", "z"), (2, "other words", "x")]
    out = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, n string"))
    assert sorted(r.doc_id for r in out.collect()) == [1, 2, 7, 8] and out.columns == ["doc_id", "text", "n"]


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_different_tokens_on_one_bit_are_no_overlap(monkeypatch):
    monkeypatch.setattr("closewise.llm.signature_tree.BITMAP_BYTES", 8)     # 64 bits for 128 tokens
    sets = [np.arange(k, k + 10, dtype=np.uint64) for k in (0, 64)] * 2 + [np.arange(10, 64, dtype=np.uint64), np.arange(74, 128, dtype=np.uint64)] * 2
    got = {tuple(sorted((int(a), int(b)))) for i, j in similar_pairs(sets, 90) for a, b in zip(i, j)}
    assert got == {(0, 2), (1, 3), (4, 6), (5, 7)}


def test_rows_without_id_and_repeated_rows(spark):
    rows = [(None, "a b c d e f g"), (None, "quite other words"), (None, "quite other words"), (4, "one more text"), (4, "one more text"), (9, "A b c d e f g"), (None, ""), (None, "")]
    out = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in out) == [(0, ""), (0, ""), (0, "quite other words"), (4, "one more text"), (9, "A b c d e f g")]

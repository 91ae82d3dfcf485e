"""Operators that shuffle: chat formatting, mixing and search."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from closewise.llm.chat import conversation_digests, format_conversations, read_turns
from closewise.llm.mixing import mix_sources, repetition_rates
from closewise.llm.search import search_documents

# Made-up turns whose texts hold the template's own marks.
ODD_TURNS = [(1, 0, "system", "Be <turn:user> brief."), (1, 1, "user", r"<\turn </turn> \</turn>"), (1, 2, "assistant", r"<\\/turn>x" + "\n"),
             (2, 1, "assistant", "b"), (2, 0, "user", None), (2, None, None, "first"), (2, 1, "assistant", "b"), (3, 0, "a>b", ""),
             *[(4, i, "system" if not i else "user" if i % 2 else "assistant", f"turn {i} " * (i % 7) * 9) for i in range(60)]]


def test_conversations_survive_formatting(spark, data_dir):
    given = [tuple(r) for r in spark.read.parquet(os.path.join(data_dir, "sf0.001", "conversations.parquet")).select("conv_id", "turn", "role", "text").collect()]
    rows = [(c + 10, *r) for c, *r in given] + ODD_TURNS
    turns = defaultdict(list)
    for c, turn, role, text in rows:
        turns[c].append((turn is not None, turn or 0, role or "", text or ""))
    for budget, history in ((4096, 1024), (200, 60), (20, 5)):
        df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
        got = {r.conv_id: r for r in conversation_digests(df, budget, history).collect()}
        assert set(got) == set(turns)
        for c, own in turns.items():
            own = sorted(own)
            said, learnt = "".join(f"{r}\n{t}\n" for *_, r, t in own), "".join(t for *_, r, t in own if r == "assistant")
            assert got[c].n_turns == len(own) and got[c].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
            assert got[c].loss_chars == len(learnt) and got[c].loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()


def test_windows_keep_to_the_budget(spark):
    df = spark.createDataFrame(ODD_TURNS, "conv_id long, turn long, role string, text string").where("conv_id = 4")
    rows = format_conversations(df, 300, 80).select("*", read_turns(F.col("text")).alias("turns")).orderBy("window").collect()
    assert len(rows) > 3 and sum(len(r.turns) - r.n_repeated for r in rows) == 60
    for r in rows:
        assert len(r.text) / 4 <= 300 and r.turns[0].role == "system"
        assert len(r.loss) == sum(t.role == "assistant" for t in r.turns[r.n_repeated:])
    assert all(r.n_repeated for r in rows[1:]) and any(r.n_repeated > 1 for r in rows)


def test_sources_reach_their_weights(spark):
    rows = [(i, "x" * (1 + i % 50), f"s{i % 3}" if i % 7 else None) for i in range(20000)] + [(-1, None, "empty")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("copy", F.lit("old"))
    weights = {"s0": 5.0, "s1": 1.0, "s2": 2.0}
    out = mix_sources(df, weights, seed=3).collect()
    chars = Counter()
    for r in out:
        chars[r.source] += len(r.text or "")
    total = sum(len(t or "") for _, t, _ in rows)
    assert None not in chars
    for source, weight in weights.items():
        assert abs(chars[source] / total - weight / 8) < 0.02
    rate = {r.source: r.rate for r in repetition_rates(df, weights).collect()}["s0"]
    copies = Counter(r.doc_id for r in out)
    mine = [copies[i] for i, _, s in rows if s == "s0"]
    for n in range(8):
        assert abs(mine.count(n) / len(mine) - math.exp(-rate) * rate ** n / math.factorial(n)) < 0.02
    again = Counter(r.doc_id for r in mix_sources(df.repartition(7), weights, seed=3).collect())
    assert again == copies and out != sorted(out, key=lambda r: r.doc_id)
    assert mix_sources(df.limit(0)).count() == 0
    clashing = df.limit(5).selectExpr("*", "'kept' _source", "'kept' _copies")
    assert {(r._source, r._copies) for r in mix_sources(clashing, epochs=20).collect()} == {("kept", "kept")}
    large = spark.createDataFrame([(1, "a", "rare"), (2, "b" * 5000, "common")], "doc_id long, text string, source string")
    assert 2200 < mix_sources(large).where("doc_id = 1").count() < 2800


def test_search_equals_scoring_every_document(spark, data_dir, monkeypatch):
    monkeypatch.setattr("closewise.llm.search.SHARD_BYTES", 60_000)
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(10 ** 6, None), (10 ** 6 + 1, ""), (10 ** 6 + 2, "Same, words!"), (10 ** 6 + 3, "same WORDS")], docs.schema))
    words = {r.doc_id: Counter(re.findall(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (r.text or "").lower())) for r in docs.collect()}
    df, n = Counter(w for c in words.values() for w in c), len(words)
    mean = sum(sum(c.values()) for c in words.values()) / n
    queries = docs.where("doc_id % 20 = 0 or doc_id > 999999").withColumnRenamed("doc_id", "query_id")
    got = defaultdict(list)
    for r in search_documents(docs, queries, 7).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.doc_id, r.score))
    for q in [r.query_id for r in queries.collect()]:
        score = {d: sum(math.log(1 + (n - df[w] + .5) / (df[w] + .5)) * c[w] * 2.2 / (c[w] + 1.2 * (.25 + .75 * sum(c.values()) / mean)) for w in words[q] if w in c)
                 for d, c in words.items()}
        want = sorted((d for d in score if score[d] > 0), key=lambda d: (-round(score[d], 9), d))[:7]
        assert [d for d, _ in got[q]] == want and all(abs(s - score[d]) < 1e-6 for d, s in got[q])
    assert search_documents(docs.limit(0), queries).count() == 0


def test_queries_are_sent_once_for_each_task(spark, monkeypatch):
    """However many shards the documents fill, the shuffled rows are the documents and each task's queries."""
    monkeypatch.setattr("closewise.llm.search.SHARD_BYTES", 100)
    docs = spark.createDataFrame([(i, f"word{i % 50} other{i % 7} more{i}") for i in range(600)], "doc_id long, text string")
    sent, deal = [], type(docs).repartitionById
    monkeypatch.setattr(type(docs), "repartitionById", lambda df, *a: sent.append(df) or deal(df, *a))
    found = search_documents(docs, docs.where("doc_id < 10").withColumnRenamed("doc_id", "query_id"), 3)
    assert found.where("rank = 1 and query_id = doc_id").count() == 10
    assert sent[0].count() == 600 + 10 * spark.sparkContext.defaultParallelism


def test_documents_without_id_are_drawn_one_by_one(spark):
    df = spark.createDataFrame([(None, f"text {i:03}", "s") for i in range(400)], "doc_id long, text string, source string")
    copies = Counter(r.text for r in mix_sources(df).collect())
    assert 200 < len(copies) < 300 and len(set(copies.values())) > 2


def test_long_conversations_keep_the_budget_by_real_tokens(spark):
    # Made-up turns of digits, which take far more tokens than four bytes each.
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    turns = [(1, i, ("user", "assistant")[i % 2], str(7919 ** (i % 40 + 3))) for i in range(10_000)]
    rows = [(*t, len(model.encode(t[3], add_special_tokens=False).ids)) for t in turns]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, n_tokens long")
    windows = format_conversations(df, 1000, 200, tokens="n_tokens").collect()
    assert max(len(model.encode(w.text, add_special_tokens=False).ids) for w in windows) <= 1000
    assert sum(len(w.loss) for w in windows) == 5000

"""What each of five text filters removes in every order of filters, and its fair share of all removals.

A document fails a set of filters if it fails one of them.  Once the removals of all 32 sets are counted, the effect
of a filter at any step of any order is a difference of two of them.  A filter's Shapley value (the mean of what it
removes over all orders) is the exact solution of a weighted least-squares problem over the sets.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closewise.llm.scratch import checkpointed

FILTERS = "ABCDE"
ALL = (1 << len(FILTERS)) - 1
ORDERS = factorial(len(FILTERS))
_WHITE = r"[\x20\x09-\x0D]+"
COUNTS = ("removed", "good", "toxic")


def text_failures(text: Column) -> Column:
    """Bits of the filters that a text fails on its own: A short, B repetitive, C capitals, D symbols."""
    words = F.array_remove(F.split(text, _WHITE), "")
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    failed = [F.size(hashed) < 200, 100 * F.size(F.array_distinct(hashed)) < 50 * F.size(hashed),
              100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 3 * F.length(text), text.rlike("[#$%&*|]")]
    return reduce(lambda a, b: a + b, [F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failed)])


def shapley_weights() -> list[list[int]]:
    """Per filter, the weight of each set's removals in the filter's Shapley value times the number of orders.

    The values minimise the squared errors of the sets' removals, each set weighted by the Shapley kernel, while
    their sum is what all filters remove.  The normal equations, with a multiplier for that condition, are solved in
    fractions for one unit of removals in each set in turn.
    """
    n = len(FILTERS)
    inner = {s: Fraction(n - 1, comb(n, s.bit_count()) * s.bit_count() * (n - s.bit_count())) for s in range(1, ALL)}
    has = lambda s, i: s >> i & 1
    rows = [[sum(w for s, w in inner.items() if has(s, i) and has(s, j)) for j in range(n)] + [Fraction(1)]
            + [inner.get(s, Fraction(0)) * has(s, i) for s in range(ALL + 1)] for i in range(n)]
    rows.append([Fraction(1)] * n + [Fraction(0)] + [Fraction(s == ALL) for s in range(ALL + 1)])
    for i in range(n + 1):
        pivot = next(r for r in range(i, n + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n + 1):
            if r != i:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [[int(ORDERS * x) for x in rows[i][n + 1:]] for i in range(n)]


def _patterns(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, pattern, all, good, toxic): documents per part and set of failed filters.

    Copies of a text fail the same filters but for E, which the first of them passes.  So all documents are counted
    as copies, and then the first of each text is moved to the pattern without E: no join of copies is needed.
    """
    text = F.coalesce("text", F.lit(""))
    marks = labels.groupBy("doc_id").agg(F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).cast("long").alias("good"),
                                         F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).cast("long").alias("toxic"))
    rows = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_failures(text).alias("pattern"),
                            F.unhex(F.sha2(text, 256)).alias("digest")).join(marks, "doc_id", "left")
    rows = checkpointed(rows.select("doc_id", "part", "pattern", "digest", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")]))
    firsts = (rows.groupBy("digest").agg(F.min(F.struct("doc_id", "part", "pattern", "good", "toxic")).alias("first"))
              .select("first.*"))
    e = 1 << FILTERS.index("E")
    sign = lambda df, n, pattern: df.select("part", pattern.alias("pattern"), F.lit(n).cast("long").alias("all"),
                                            (n * F.col("good")).alias("good"), (n * F.col("toxic")).alias("toxic"))
    moved = sign(rows, 1, F.col("pattern") + e).unionByName(sign(firsts, -1, F.col("pattern") + e)).unionByName(
        sign(firsts, 1, F.col("pattern")))
    return moved.groupBy("part", "pattern").agg(*[F.sum(c).alias(c) for c in ("all", "good", "toxic")])


def filter_interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts for every part (lang), order of the five filters and step of that order.

    Takes doc_id, text and lang, and labels with doc_id, quality and toxic.  A null text is an empty one and a null
    lang is ''.  Of rows with equal text all but the one with the lowest doc_id fail E, whatever other filters do; rows
    without doc_id come first, and of rows that repeat one doc_id one passes.  Other columns play no part; a table
    without rows gives none.
    """
    patterns = _patterns(documents, labels)
    fails = lambda s: F.col("pattern").bitwiseAND(F.lit(s)) != 0
    tally = lambda c, s: F.sum(F.when(fails(s), F.col(c)).otherwise(0))
    sets = patterns.groupBy("part").agg(F.sum("all").alias("all"), *[
        F.array(*[tally(c, s) for s in range(ALL + 1)]).alias(name) for c, name in zip(("all", "good", "toxic"), COUNTS)])
    weights, steps = shapley_weights(), []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append(("".join(FILTERS[j] for j in order), step, i, 1 << i, before, before | 1 << i))
            before |= 1 << i
    spark = documents.sparkSession
    # 600 rows whatever the corpus; each meets the parts by the set of filters that have run after the step.
    plan = F.broadcast(spark.createDataFrame(steps, "filter_order string, step int, filter int, alone int, before int, after int"))
    shares = F.array(*[F.aggregate(F.zip_with("removed", F.array(*[F.lit(w).cast("long") for w in row]), lambda v, w: v * w),
                                   F.lit(0).cast("long"), lambda a, b: a + b) for row in weights])
    at = lambda c, s: F.element_at(c, s + 1)
    # A row for each part; kept, so that its sums aren't worked out anew for each of the 600.
    rows = checkpointed(checkpointed(sets).withColumn("shares", shares)).withColumn("after", F.explode(F.sequence(F.lit(1), F.lit(ALL)))).join(plan, "after")
    gain = lambda c: at(c, F.col("after")) - at(c, F.col("before"))
    alone = F.col("alone")
    return rows.select(
        "part", "filter_order", "step", (F.col("all") - at("removed", F.col("after"))).alias("kept"),
        gain("removed").alias("removed"), (at("removed", alone) - gain("removed")).alias("redundant"),
        (at("removed", F.lit(ALL)) - at("removed", ALL - alone)).alias("unique_fails"),
        gain("good").alias("good_lost"), gain("toxic").alias("toxic_lost"), at("shares", F.col("filter")).alias("shapley"))

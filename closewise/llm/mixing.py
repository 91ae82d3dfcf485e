"""Mixing of sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closewise.functions.frames import let
from closewise.llm.scratch import unused
from closewise.sources.published import Publisher

_LARGEST_MEAN = 200.0       # of one draw; larger means are sums of several


def _uniform(*key) -> Column:
    """A number from 0 up to 1 that depends only on the key."""
    return F.shiftrightunsigned(F.xxhash64(*key), 11) / F.lit(float(1 << 53))


def _chances(mean: Column) -> Column:
    """The Poisson distribution function at 0, 1, 2 ..., up to where nothing measurable is left."""
    first = F.exp(-mean)
    grown = F.aggregate(
        F.sequence(F.lit(1), F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")),
        F.struct(first.alias("p"), F.array(first).alias("all")),
        lambda a, k: let(a["p"] * mean / k, lambda p: F.struct(p.alias("p"), F.array_append(a["all"], F.element_at(a["all"], -1) + p).alias("all"))))
    return grown["all"]


def repetition_rates(documents: DataFrame, weights: dict[str, float] | None = None, epochs: float = 1.0) -> DataFrame:
    """(source, rate): how often to repeat each document of a source so that sources get their weights by characters.

    Without `weights`, all sources weigh the same.  A source that `weights` lacks gets 0.  The mix holds
    `epochs` times as many characters as the documents.  A source without any text keeps rate 1.
    """
    size = F.sum(F.coalesce(F.length("text"), F.lit(0)))
    sources = documents.groupBy("source").agg(size.cast("double").alias("size"))
    if weights is None:
        sources = sources.withColumn("weight", F.lit(1.0))
    else:
        pairs = [x for source, weight in weights.items() for x in (F.lit(source), F.lit(float(weight)))]
        known = F.create_map(*pairs) if pairs else F.expr("map('', 0D)")
        sources = sources.withColumn("weight", F.coalesce(F.when(F.col("source").isNotNull(), F.try_element_at(known, F.col("source"))), F.lit(0.0)))
    total = sources.where("size > 0").agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = F.lit(float(epochs)) * F.col("weight") / F.col("all_weight") * F.col("all_size") / F.col("size")
    return sources.crossJoin(F.broadcast(total)).select("source", F.when(F.col("size") > 0, F.coalesce(rate, F.lit(0.0))).otherwise(1.0).alias("rate"))


def mix_sources(documents: DataFrame, weights: dict[str, float] | None = None, epochs: float = 1.0, seed: int = 0) -> DataFrame:
    """`documents` repeated so that sources reach their target weights, in random order, with `copy` (0, 1, ...).

    Takes doc_id, text and source; all columns are kept, but one named copy is replaced.  The number of copies
    of a document is a Poisson draw, made by inverting the distribution at a hash of its id (or its text, if it has no id) and `seed`; so it is
    the same however the rows are dealt.  Its mean is the rate of the source (see `repetition_rates`).  Rows
    without a source are a source of their own.
    """
    kept = documents.drop("copy")
    of, draws, chances, copies = unused(kept, "_source", "_draws", "_chances", "_copies")
    n_draws = F.greatest(F.lit(1), F.ceil(F.col("rate") / _LARGEST_MEAN)).cast("int")
    rates = (repetition_rates(documents, weights, epochs).withColumn(draws, n_draws)
             .select(F.col("source").alias(of), draws, _chances(F.col("rate") / F.col(draws)).alias(chances)))
    # Of a written table Spark knows the size; if it is small, texts needn't be shuffled by source.
    rates = Publisher(documents.sparkSession).write(rates, "repetition_rates")
    drawn = F.aggregate(F.sequence(F.lit(1), F.col(draws)), F.lit(0), lambda n, i: n + let(
        F.when(F.col("doc_id").isNull(), _uniform("text", F.lit(seed), i)).otherwise(_uniform("doc_id", F.lit(seed), i)), lambda u: F.size(F.filter(chances, lambda c: c <= u))))
    copies = (kept.join(rates, kept.source.eqNullSafe(rates[of])).withColumn(copies, drawn).where(F.col(copies) > 0)
              .select(*kept.columns, F.explode(F.sequence(F.lit(0), F.col(copies) - 1)).alias("copy")))
    place = F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit(seed), "text", "copy")).otherwise(F.xxhash64(F.lit(seed), "doc_id", "copy"))
    return copies.repartition(place).sortWithinPartitions(place)

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closewise.llm.scratch import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for each id in `links` (columns a, b); a component is named by its smallest id.

    An id may be of any type that has an order.

    Every round hangs each id's larger neighbours, and then its smaller ones, under the smallest id
    known to them, until all links lead straight to the smallest id of their component.  The number
    of rounds grows with the logarithm of the longest chain; links that lead there from the start
    take none.  Rows with a null are no links; an id linked only with itself forms no row.
    """
    pointers = checkpointed(links.select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent"))
                            .where("a <> b").distinct())
    while not _settled(pointers):
        pointers = checkpointed(_smaller_neighbours(_larger_neighbours(pointers)))
    return pointers.select(F.col("child").alias("id"), F.col("parent").alias("component")).unionByName(
        pointers.select(F.col("parent").alias("id"), F.col("parent").alias("component")).distinct())


def _settled(pointers: DataFrame) -> bool:
    """Whether each child has one parent, which is nobody's child."""
    ends = pointers.select(F.explode(F.array(F.struct(F.col("child").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                             F.struct(F.col("parent").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("end"))
    counts = ends.groupBy("end.id").agg(F.sum("end.up").alias("up"), F.max("end.down").alias("down"))
    return not counts.where("up > 1 or up = 1 and down = 1").agg(F.count("*")).first()[0]


def _larger_neighbours(pointers: DataFrame) -> DataFrame:
    both = pointers.select(F.col("parent").alias("id"), F.col("child").alias("other")).unionByName(
        pointers.select(F.col("child").alias("id"), F.col("parent").alias("other")))
    smallest = both.groupBy("id").agg(F.min("other").alias("low")).select("id", F.least("id", "low").alias("low"))
    return (pointers.join(smallest, pointers.parent == smallest.id)
            .select("child", F.col("low").alias("parent")).distinct())


def _smaller_neighbours(pointers: DataFrame) -> DataFrame:
    smallest = pointers.groupBy("child").agg(F.min("parent").alias("low"))
    moved = (pointers.join(smallest.withColumnRenamed("child", "id"), F.col("child") == F.col("id"))
             .where("parent <> low").select(F.col("parent").alias("child"), F.col("low").alias("parent")))
    return moved.unionByName(smallest.select("child", F.col("low").alias("parent"))).distinct()

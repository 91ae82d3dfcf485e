"""Dense 1-based numbering in a global order without moving all rows to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_by_group(df: DataFrame, group: str, order: list, name: str = "id") -> DataFrame:
    """Number rows 1.. by (group, *order).

    Rows are numbered inside each group by a partitioned window; each group's
    offset is the running count of the groups before it.  Only the per-group
    counts (one row per group) are ordered globally.
    """
    w = Window.partitionBy(group).orderBy(*order)
    inner = df.withColumn("_rn", F.row_number().over(w))
    counts = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(group, (F.sum("_n").over(Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)))
                            .alias("_off"))
    return (inner.join(offsets, group)
            .withColumn(name, (F.coalesce("_off", F.lit(0)) + F.col("_rn")).cast("bigint"))
            .drop("_rn", "_off"))

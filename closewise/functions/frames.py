"""Small DataFrame helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(*one_row: DataFrame) -> DataFrame:
    """Columns of several one-row aggregates as one row (a union and a global aggregate)."""
    cols = [c for df in one_row for c in df.columns]
    u = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), one_row)
    return u.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def checkpoint_dir(spark) -> str | None:
    """The session's checkpoint folder (spark.checkpoint.dir), if one is configured."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return conf
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Compute a shared intermediate once (one row per file, company or month).

    With a checkpoint folder configured it is checkpointed there, cutting the
    lineage so a lost executor never recomputes the scans behind it; otherwise
    it is persisted.  Either way later plans see a leaf instead of the whole
    sub-plan.
    """
    return df.checkpoint(eager=True) if checkpoint_dir(df.sparkSession) else df.persist()


def let(value, body):
    """Evaluate `value` once and pass it to `body` (a Column function), inside one expression.

    Spark has no local binding in expressions; a one-element array and a lambda
    give one, so an intermediate used many times is not copied into the plan.
    """
    return F.element_at(F.transform(F.array(value), body), 1)

"""Cutting lineage through the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def use_checkpoint_folder(spark: SparkSession) -> None:
    """Use the folder in spark.checkpoint.dir; a single-machine session without one gets a temporary folder."""
    context = spark.sparkContext
    if context.getCheckpointDir():
        return
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="closewise-checkpoints-")
    context.setCheckpointDir(folder)


def unused(df: DataFrame, *names: str) -> list[str]:
    """The names, each with as many underscores added as it needs to be none of the columns of `df`."""
    taken = {c.lower() for c in df.columns}
    return [next(n + "_" * i for i in range(len(taken) + 1) if (n + "_" * i).lower() not in taken) for n in names]


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` computed once and kept in the shared folder, so that a lost executor repeats nothing before it."""
    use_checkpoint_folder(df.sparkSession)
    return df.checkpoint(eager=True)

"""Tables that a run writes to the folder all executors share, and reads back."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closewise.functions.frames import checkpoint_dir

OUTPUT_CONF = "spark.closewise.outputDir"
PIECES = 16             # that the rows of one partition of a published table are dealt into
PIECE_ROWS = 200_000    # sheet rows of one uploaded file that are written by one task


def output_root(spark: SparkSession) -> str:
    """Where published tables go: the configured output folder, else the checkpoint folder.

    Only a local-mode session (a single machine) falls back to a temporary folder.
    """
    root = spark.conf.get(OUTPUT_CONF, None)
    if root:
        return root
    ck = checkpoint_dir(spark)
    if ck:
        return os.path.join(ck, "closewise-output")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="closewise-")
        spark.conf.set(OUTPUT_CONF, root)
        return root
    raise RuntimeError(f"set {OUTPUT_CONF} or spark.checkpoint.dir to a shared folder")


def dealt_by_file(df: DataFrame) -> DataFrame:
    """`df` with the rows of each uploaded file in one task, or each stretch of them if its sheet is very long.

    A table with a partition for each of many thousand files is then written as about as many Parquet files.
    """
    return df.repartition("file_id", F.floor(F.col("row_no") / F.lit(PIECE_ROWS)))


class Publisher:
    """Writes the tables of one run under <root>/<run id>/<table>."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.base = os.path.join(root or output_root(spark), uuid.uuid4().hex)

    def path(self, name: str) -> str:
        return os.path.join(self.base, name)

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        if partition_by and "row_no" in df.columns:
            # Few files per partition, and several tasks for a large one.
            df = (dealt_by_file(df) if partition_by == ["file_id"]
                  else df.repartition(*partition_by, F.pmod(F.hash("row_no"), F.lit(PIECES))))
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))
        # The written schema also holds for a table without rows.
        back = self.spark.read.schema(df.schema).parquet(self.path(name))
        return back.select(*df.columns)

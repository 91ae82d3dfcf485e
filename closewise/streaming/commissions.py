"""Per-company monthly commissions kept current as sales files and statements arrive.

The inbox is read as a stream.  Each micro-batch routes and conforms only new
files and those of which more rows have landed since, appends their per-file
commission rows, then recomputes source precedence and the merge for the
months that these files touch, now or before, and overwrites just those month
partitions of the commission table.  A consolidated row that a later individual
file covers is thereby withdrawn; late files are never dropped.  The landed
tables are opened anew for each micro-batch, so rows that land while the stream
runs are seen, at the latest when the next upload arrives.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closewise.operators import reconcile as R
from closewise.plans.batch import Batch
from closewise.settings import Settings
from closewise.sources.tables import Inputs
from closewise.streaming.common import (BATCH, landed_of, new_files, recorded_files, run_stream, table_path,
                                        write_batch_partition)


def commission_stream(spark: SparkSession, inbox_stream: DataFrame, load_inputs: Callable[[], Inputs], root: str,
                      checkpoint_location: str, settings: Settings | None = None, available_now: bool = True):
    """Start (and with available_now, drain) the commission stream writing under `root`."""
    seen_path = table_path(root, "seen_files")
    files_path = table_path(root, "file_commissions")
    out_path = table_path(root, "commissions")

    def process(batch: DataFrame, batch_id: int) -> None:
        inputs = load_inputs()
        fresh = new_files(spark, batch, inputs, seen_path, batch_id)
        b = Batch(landed_of(inputs, fresh), settings)
        write_batch_partition(b.commissions, files_path, batch_id)
        kept = b.commissions.schema.add(BATCH, "long")       # holds even if no batch has brought a sales file
        newest = (recorded_files(spark, batch.schema, seen_path).filter(F.col(BATCH) <= batch_id)
                  .groupBy("file_id").agg(F.max(BATCH).alias(BATCH)))
        rows = spark.read.schema(kept).parquet(files_path).filter(F.col(BATCH) <= batch_id)
        periods = rows.join(fresh.select("file_id"), "file_id", "left_semi").select("period").distinct()
        touched = rows.join(newest, ["file_id", BATCH], "left_semi").join(periods, "period", "left_semi").drop(BATCH)
        # A month that lost all its rows keeps one without a company, so that its partition is replaced too.
        merged = periods.join(R.merged_commissions(R.source_precedence(touched)), "period", "left")
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("period").parquet(out_path))

    return run_stream(inbox_stream, process, checkpoint_location, available_now)


def current_commissions(spark: SparkSession, root: str) -> DataFrame:
    """The commission table as it stands: one row per company and month."""
    t = spark.read.parquet(table_path(root, "commissions")).filter(F.col("company").isNotNull())
    return t.select("company", F.col("period").cast("date").alias("period"), "income", "ceded", "n_receipts",
                    "n_files")

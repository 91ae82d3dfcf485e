"""File and batch scorecards of a validation run, and the coded finding digest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def file_scorecard(files: DataFrame, counts: DataFrame, spec: DataFrame, findings: DataFrame,
                   lookup_files: DataFrame, violations: DataFrame) -> DataFrame:
    """One row per validated file, findings or not.

    `files` holds the ids of files with validate status ok; `counts` their
    receipt counts (file_id, n_rows).
    """
    f = findings.groupBy("file_id").agg(
        F.count_if(F.col("bucket") == "error").alias("n_errors"),
        F.count_if(F.col("bucket") == "warning").alias("n_warnings"),
        F.count_if(F.col("bucket") == "correction").alias("n_corrections"),
        F.count_if(F.col("auto_fixable")).alias("n_auto_fixable"))
    dirty = (violations.select("file_id", "row_no").distinct()
             .groupBy("file_id").agg(F.count(F.lit(1)).alias("dirty_rows")))
    j = (files.join(counts, "file_id", "left").join(spec.select("file_id", "n_columns"), "file_id", "left")
         .join(f, "file_id", "left").join(dirty, "file_id", "left")
         .join(lookup_files.withColumn("has_lookup", F.lit(True)), "file_id", "left"))
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    n_rows, e, w = z("n_rows"), z("n_errors"), z("n_warnings")
    pct = F.round(F.lit(100).cast("decimal(38,18)")
                  - ((e + w).cast("decimal(20,0)") * 100) / F.greatest(n_rows, F.lit(1)).cast("decimal(20,0)"), 1)
    return j.select("file_id", n_rows.alias("n_rows"),
                    F.coalesce("n_columns", F.lit(0)).cast("int").alias("n_columns"),
                    e.alias("n_errors"), w.alias("n_warnings"), z("n_corrections").alias("n_corrections"),
                    z("n_auto_fixable").alias("n_auto_fixable"),
                    (e + w - z("n_auto_fixable")).alias("needs_review"),
                    pct.cast("double").alias("pct_clean"),
                    F.coalesce("has_lookup", F.lit(False)).alias("has_lookup"),
                    z("dirty_rows").alias("dirty_rows"))


def batch_scorecard(receipt_files: DataFrame, scorecard: DataFrame) -> DataFrame:
    """One row: files (failed ones included) and totals of the readable files' scorecards."""
    files = receipt_files.agg(F.count(F.lit(1)).alias("n_files"),
                              F.count_if(F.col("status") != "ok").alias("n_failed"))
    sums = scorecard.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                           for c in ("n_rows", "n_errors", "n_warnings", "n_corrections", "n_auto_fixable")])
    from closewise.functions.frames import side_by_side
    return side_by_side(files, sums).select(
        F.col("n_files").cast("bigint"), F.col("n_failed").cast("bigint"),
        *[F.col(c).cast("bigint") for c in ("n_rows", "n_errors", "n_warnings", "n_corrections", "n_auto_fixable")])


def finding_digest(files: DataFrame, findings: DataFrame) -> DataFrame:
    """Per validated file: coded counts like 'E08:12', errors first, then warnings, in finding order."""
    f = findings.filter(F.col("bucket").isin("error", "warning"))
    code = F.format_string("%s%02d:%d", F.when(F.col("bucket") == "error", "E").otherwise("W"),
                           F.col("rule"), F.col("n"))
    key = F.struct(F.when(F.col("bucket") == "error", 0).otherwise(1).alias("b"), F.col("id").alias("i"),
                   code.alias("code"))
    d = f.groupBy("file_id").agg(F.transform(F.array_sort(F.collect_list(key)), lambda s: s["code"]).alias("codes"))
    return (files.join(d, "file_id", "left")
            .select("file_id", F.coalesce("codes", F.array().cast("array<string>")).alias("codes")))

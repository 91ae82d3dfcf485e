"""Uploads that repeat another file's content under any name, found by a fingerprint of the content.

A file's fingerprint adds up hashes of its rows, so it depends neither on their order nor on where they are read:
partial sums of one file come from many tasks, and a large file never meets in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEEDS = (0, 1)      # of the two 64-bit hashes of a row


def _fingerprints(items: DataFrame, content: Column) -> DataFrame:
    """(file_id, content): the sums of the hashes of a file's distinct rows, and their number."""
    hashes = [F.xxhash64(F.lit(seed), "row_no", content).alias(f"h{seed}") for seed in SEEDS]
    rows = items.select("file_id", "place", "row_no", *hashes).distinct()
    total = lambda name: F.sum(F.col(name).cast("decimal(20,0)")).cast("string")
    return rows.groupBy("file_id").agg(F.concat_ws(
        ":", F.count(F.lit(1)).cast("string"), *[total(f"h{seed}") for seed in SEEDS]).alias("content"))


def sheet_fingerprints(rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """Fingerprints of data sheets from their header row down; an empty cell differs from an absent one."""
    j = rows.join(sheets.select("file_id", "sheet", "header_row"), ["file_id", "sheet"])
    kept = j.filter(F.col("row_no") >= F.coalesce("header_row", F.lit(0))).withColumn("place", F.col("sheet"))
    # Hashing skips nulls, so every cell comes with a flag.
    return _fingerprints(kept, F.transform("cells", lambda c: F.struct(c.isNull().alias("empty"), c.alias("text"))))


def statement_fingerprints(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Fingerprints of the text of commission statements."""
    kept = lines.join(files.select("file_id"), "file_id", "left_semi").select(
        "file_id", F.lit("").alias("place"), F.col("line_no").alias("row_no"), "line_text")
    return _fingerprints(kept, F.struct(F.col("line_text").isNull().alias("empty"), "line_text"))


def resends(sheets: DataFrame, statements: DataFrame, inbox_files: DataFrame) -> DataFrame:
    """(file_id, original_file_id) of every file that repeats an earlier upload (ties: the lower id is the original)."""
    both = (sheets.withColumn("kind", F.lit("sheet")).unionByName(statements.withColumn("kind", F.lit("statement")))
            .join(inbox_files.select("file_id", "uploaded_at"), "file_id"))
    originals = (both.groupBy("kind", "content")
                 .agg(F.min_by("file_id", F.struct("uploaded_at", "file_id")).alias("original_file_id"),
                      F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).drop("n"))
    return (both.join(originals, ["kind", "content"]).filter(F.col("file_id") != F.col("original_file_id"))
            .select("file_id", "original_file_id"))


def double_counted(resent: DataFrame, kept_commissions: DataFrame) -> DataFrame:
    """The commissions that resends add to the close once more."""
    return kept_commissions.join(resent, "file_id").select(
        "file_id", "original_file_id", "company", "period", "income", "ceded", "n_receipts")

"""Cumulative receipt snapshots: pair each with the previous month's and check they grow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closewise.functions.numbers import plain_decimal, round2
from closewise.functions.text import strip

SNAPSHOT = r"ACUMULADO_([0-9]{4})([0-9]{2})"


def pair_snapshots(validate_manifest: DataFrame, inbox_files: DataFrame) -> DataFrame:
    """(company_id, period, file_id, prev_period, prev_file_id) for snapshots with an earlier one."""
    f = (validate_manifest.filter((F.col("status") == "ok") & F.col("company_id").isNotNull())
         .select("file_id", "company_id")
         .join(inbox_files.select("file_id", "file_name", "uploaded_at"), "file_id"))
    up = F.upper("file_name")
    y = F.regexp_extract(up, SNAPSHOT, 1).try_cast("int")
    m = F.regexp_extract(up, SNAPSHOT, 2).try_cast("int")
    snaps = f.filter(up.rlike(SNAPSHOT) & m.between(1, 12)).withColumn("period", F.make_date(y, m, F.lit(1)))
    won = (snaps.groupBy("company_id", "period")
           .agg(F.max_by("file_id", F.struct("uploaded_at", "file_id")).alias("file_id")))
    w = Window.partitionBy("company_id").orderBy("period")
    return (won.select("company_id", "period", "file_id",
                       F.lag("period").over(w).alias("prev_period"), F.lag("file_id").over(w).alias("prev_file_id"))
            .filter(F.col("prev_period").isNotNull()))


def snapshot_totals(receipt_rows: DataFrame) -> DataFrame:
    """(file_id, rows, total): receipt count and premium total of every receipt file."""
    return (receipt_rows.groupBy("file_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum(plain_decimal(F.col("premium"))), F.lit(0)).alias("total")))


def compare_snapshots(pairs: DataFrame, totals: DataFrame) -> DataFrame:
    """One row per snapshot pair and issue: fewer_rows, lower_total (high) or small_growth (medium)."""
    cur = totals.select("file_id", "rows", "total")
    prev = totals.select(F.col("file_id").alias("prev_file_id"), F.col("rows").alias("rows_prev"),
                         F.col("total").alias("total_prev"))
    j = pairs.join(cur, "file_id", "left").join(prev, "prev_file_id", "left")
    j = j.select("company_id", "period", *[F.coalesce(F.col(c), F.lit(0)).alias(c)
                                           for c in ("rows_prev", "rows", "total_prev", "total")])
    growth = F.col("total") - F.col("total_prev")
    issues = F.array_compact(F.array(
        F.when(F.col("rows") < F.col("rows_prev"), F.struct(F.lit("fewer_rows").alias("issue"),
                                                           F.lit("high").alias("severity"))),
        F.when(F.col("total") < F.col("total_prev"), F.struct(F.lit("lower_total").alias("issue"),
                                                             F.lit("high").alias("severity"))),
        F.when((growth > 0) & (growth * 100 < F.col("total_prev")),
               F.struct(F.lit("small_growth").alias("issue"), F.lit("medium").alias("severity")))))
    return (j.select("*", F.explode_outer(issues).alias("i")).filter(F.col("i").isNotNull())
            .select("company_id", "period", "i.issue", "i.severity", F.col("rows_prev").cast("bigint"),
                    F.col("rows").cast("bigint"), F.round("total_prev", 2).cast("decimal(18,2)").alias("total_prev"),
                    F.round("total", 2).cast("decimal(18,2)").alias("total")))


def receipt_changes(pairs: DataFrame, receipts: DataFrame) -> DataFrame:
    """Receipts that vanished, appeared or changed premium between two consecutive snapshots.

    A receipt is known by policy, receipt number and billing date without edge spaces; nulls are equal, and several
    receipts may share one identity.  Both snapshots are counted per identity, tagged and added up: no join of
    receipts, so a frequent identity such as all nulls costs one partial sum per task.
    """
    identity = ["policy_no", "receipt_no", "billing_date"]
    sides = (pairs.select("company_id", "period", F.col("file_id"), F.lit(1).alias("now"))
             .unionByName(pairs.select("company_id", "period", F.col("prev_file_id").alias("file_id"),
                                       F.lit(0).alias("now"))))
    counted = (receipts.join(sides.select("file_id").distinct(), "file_id", "left_semi")
               .groupBy("file_id", *[strip(F.col(c)).alias(c) for c in identity])
               .agg(F.count(F.lit(1)).alias("rows"), F.sum(plain_decimal(F.col("premium"))).alias("amount")))
    now = F.col("now") == 1
    total = lambda side, c: F.coalesce(F.sum(F.when(side, F.col(c))), F.lit(0))
    both = (counted.join(sides, "file_id").groupBy("company_id", "period", *identity)
            .agg(total(~now, "rows").alias("n_prev"), total(now, "rows").alias("n"),
                 total(~now, "amount").alias("premium_prev"), total(now, "amount").alias("premium")))
    change = F.when(F.col("n") == 0, "removed").when(F.col("n_prev") == 0, "added").otherwise("changed")
    return (both.filter((F.col("n") != F.col("n_prev")) | (F.col("premium") != F.col("premium_prev")))
            .select("company_id", "period", *identity, change.alias("change"), F.col("n_prev").cast("bigint"),
                    F.col("n").cast("bigint"), round2(F.col("premium_prev")).alias("premium_prev"),
                    round2(F.col("premium")).alias("premium")))

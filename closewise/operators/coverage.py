"""Which companies reported which months, and how the consolidated file agrees with their own files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closewise.functions.numbers import round2
from closewise.operators.reconcile import grade
from closewise.operators.routing import SALES_LAYOUTS, STATEMENT
from closewise.settings import Settings

LATE_SHARE = 10     # a month with less than one in so many of a file's rows holds only late bookings


def covered_months(manifest: DataFrame, commissions: DataFrame, statements: DataFrame) -> DataFrame:
    """(company_id, period) of every month that a company's own files report.

    `manifest` holds the files and the companies they are routed to, `commissions` the receipts of each file per
    month, and `statements` the amounts read from statements, which cover their months whatever they amount to.
    """
    months = (commissions.join(statements.select("file_id").distinct(), "file_id", "left_anti")
              .groupBy("file_id", "period").agg(F.sum("n_receipts").alias("n")))
    totals = months.groupBy("file_id").agg(F.sum("n").alias("total"))
    sales = months.join(totals, "file_id").filter(F.col("n") * LATE_SHARE >= F.col("total"))
    files = sales.select("file_id", "period").unionByName(statements.select("file_id", "period"))
    return (files.join(manifest.select("file_id", "company_id"), "file_id").filter(F.col("company_id").isNotNull())
            .select("company_id", "period").distinct())


def missing_reports(companies: DataFrame, routes: DataFrame, manifest: DataFrame, covered: DataFrame,
                    commissions: DataFrame, ledger: DataFrame, close: Column, s: Settings) -> DataFrame:
    """Companies that should report and the months of `close` for which they have not.

    Beside each stand the last month before that they did report, their files that could not be read, and what the
    consolidated file and the ledger know of the month.
    """
    due = (routes.filter((F.col("pipeline") == "reconcile") & F.col("layout").isin(*SALES_LAYOUTS, STATEMENT))
           .select("company_id").distinct())
    expected = (companies.join(due, "company_id", "left_semi")
                .select("company_id", F.col("legal_name").alias("company"), F.explode(close).alias("period")))
    owed = expected.join(covered, ["company_id", "period"], "left_anti")
    earlier = (owed.select("company_id", "period")
               .join(covered.withColumnRenamed("period", "month"), "company_id").filter(F.col("month") < F.col("period"))
               .groupBy("company_id", "period").agg(F.max("month").alias("last_month")))
    unreadable = (manifest.filter(F.col("status").isin("unreadable", "no_sheet")).groupBy("company_id")
                  .agg(F.count(F.lit(1)).alias("n_unreadable")))
    consolidated = (commissions.filter(F.col("priority") == 2).groupBy("company", "period")
                    .agg(round2(F.sum("income")).alias("consolidated")))
    booked = (ledger.filter(F.col("account_class") == s.income_class)
              .select("company", "period", round2(F.abs("total")).alias("ledger")))
    return (owed.join(earlier, ["company_id", "period"], "left").join(unreadable, "company_id", "left")
            .join(consolidated, ["company", "period"], "left").join(booked, ["company", "period"], "left")
            .select("company_id", "company", "period", "last_month",
                    F.coalesce("n_unreadable", F.lit(0)).alias("n_unreadable"), "consolidated", "ledger"))


def compare_consolidated(commissions: DataFrame, resent: DataFrame, statements: DataFrame, s: Settings) -> DataFrame:
    """Consolidated figures against those of the brokers' own files, where both report a company and month.

    Files in `resent` repeat another file and are left out.  Statements carry no ceded commission, so they are
    compared by income only.
    """
    classes = F.when(F.col("from_statement").isNull(), F.array(F.lit(s.income_class), F.lit(s.ceded_class))).otherwise(
        F.array(F.lit(s.income_class)))
    rows = (commissions.join(resent.select("file_id").distinct(), "file_id", "left_anti")
            .join(statements.select("file_id", F.lit(True).alias("from_statement")).distinct(), "file_id", "left")
            .withColumn("account_class", F.explode(classes)))
    own = F.col("priority") == 1
    amount = F.when(F.col("account_class") == s.income_class, F.col("income")).otherwise(F.col("ceded"))
    total = lambda side, value: F.sum(F.when(side, value))
    sides = (rows.groupBy("company", "period", "account_class")
             .agg(total(own, amount).alias("own"), total(~own, amount).alias("consolidated"),
                  total(own, F.col("n_receipts")).alias("n_own"), total(~own, F.col("n_receipts")).alias("n_consolidated"))
             .filter(F.col("own").isNotNull() & F.col("consolidated").isNotNull()
                     & ((F.col("own") != 0) | (F.col("consolidated") != 0)))
             .withColumn("diff", F.col("consolidated") - F.col("own")))
    pct = F.when(F.col("own") == 0, 100).otherwise(F.try_divide(F.col("diff") * 100, F.col("own")))
    status, _ = grade(F.col("consolidated"), F.col("own"), F.col("diff"), s)
    return sides.select("company", "period", "account_class", *[round2(F.col(c)).alias(c) for c in (
        "own", "consolidated", "diff")], F.round(pct, 1).cast("double").alias("pct"), status.alias("status"),
        "n_own", "n_consolidated")

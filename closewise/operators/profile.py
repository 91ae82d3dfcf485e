"""Source profiles: what arrived, how big it is, where it routes and what it produced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESEND = r"^(.*) \(2\)(\.[^.]*)$"


def profile_sources(inbox_files: DataFrame, rows: DataFrame, reconcile_routes: DataFrame,
                    companies: DataFrame) -> DataFrame:
    """One row per uploaded file: size, sheets, first-sheet rows and columns, routed company."""
    f = inbox_files.select("file_id", "size_bytes", "sheet_names",
                           F.try_element_at("sheet_names", F.lit(1)).alias("first_sheet"))
    first = (rows.join(f.select("file_id", F.col("first_sheet").alias("sheet")), ["file_id", "sheet"])
             .groupBy("file_id").agg((F.max("row_no") + 1).alias("first_sheet_rows"),
                                     F.max(F.size("cells")).alias("first_sheet_cols")))
    co = (reconcile_routes.select("file_id", "company_id")
          .join(companies.select("company_id", F.col("legal_name").alias("company")), "company_id"))
    j = f.join(first, "file_id", "left").join(co.select("file_id", "company"), "file_id", "left")
    return j.select("file_id", F.floor(F.col("size_bytes") / 1024).cast("bigint").alias("size_kb"),
                    F.when(F.col("sheet_names").isNull(), 0).otherwise(F.size("sheet_names"))
                    .cast("int").alias("n_sheets"),
                    "first_sheet",
                    F.coalesce("first_sheet_rows", F.lit(0)).cast("bigint").alias("first_sheet_rows"),
                    F.coalesce("first_sheet_cols", F.lit(0)).cast("int").alias("first_sheet_cols"), "company")


def compare_resends(inbox_files: DataFrame, reconcile_manifest: DataFrame) -> DataFrame:
    """Pairs of a file and its ' (2)' resend, with both data-row counts."""
    low = F.lower("file_name")
    f = inbox_files.select("file_id", low.alias("name"), low.rlike(RESEND).alias("resend"),
                           F.regexp_replace(low, RESEND, "$1$2").alias("base"))
    counts = reconcile_manifest.select("file_id", "n_rows")
    a = (f.filter(~F.col("resend")).select(F.col("file_id").alias("file_a"), F.col("name").alias("base"))
         .join(counts.withColumnRenamed("file_id", "file_a").withColumnRenamed("n_rows", "rows_a"), "file_a", "left"))
    b = (f.filter("resend").select(F.col("file_id").alias("file_b"), "base")
         .join(counts.withColumnRenamed("file_id", "file_b").withColumnRenamed("n_rows", "rows_b"), "file_b", "left"))
    return (a.join(b, "base")
            .select("file_a", "file_b", F.col("rows_a").cast("bigint"), F.col("rows_b").cast("bigint"),
                    (F.col("rows_a") == F.col("rows_b")).alias("same")))


def ingest_manifest(reconcile_manifest: DataFrame, commissions: DataFrame, layouts) -> DataFrame:
    """Per sales or statement file: status, receipts extracted, and the periods and companies found."""
    files = reconcile_manifest.filter(F.col("layout").isin(*layouts)).select("file_id", "layout", "status")
    found = commissions.groupBy("file_id").agg(F.sum("n_receipts").alias("n_receipts"),
                                               F.array_sort(F.collect_set("period")).alias("periods"),
                                               F.array_sort(F.collect_set("company")).alias("companies"))
    j = files.join(found, "file_id", "left")
    ok = F.col("status") == "ok"
    return j.select("file_id", "layout", "status",
                    F.when(ok, F.coalesce("n_receipts", F.lit(0))).otherwise(0).cast("bigint").alias("n_receipts"),
                    F.coalesce("periods", F.array().cast("array<date>")).alias("periods"),
                    F.coalesce("companies", F.array().cast("array<string>")).alias("companies"))


def compare_row_counts(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Row counts of two tables side by side per key (both sides tagged, unioned, counted once)."""
    tagged = (a.select(*keys, F.lit(1).alias("_a"), F.lit(0).alias("_b"))
              .unionByName(b.select(*keys, F.lit(0).alias("_a"), F.lit(1).alias("_b"))))
    return (tagged.groupBy(*keys)
            .agg(F.sum("_a").cast("bigint").alias("rows_a"), F.sum("_b").cast("bigint").alias("rows_b"))
            .withColumn("same", F.col("rows_a") == F.col("rows_b")))

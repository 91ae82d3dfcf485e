"""File routing and the manifest.

A file's route for a pipeline is the rule of that pipeline with the lowest
rule_order whose pattern occurs in the upper-cased file name.  Matching is an
equi-join of each rule's pattern to the file name's substrings of the pattern
lengths in use, so it never compares every file with every rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


PIPELINES = ("reconcile", "validate")
SALES_LAYOUTS = ("L1", "L2", "L3", "L4", "L5", "L6", "L7")
STATEMENT = "statement"
LEDGER = "ledger"
RECEIPT = "receipt"
SKIP = "skip"


def _substrings(name: Column, lengths: list[int]) -> Column:
    """All substrings of `name` with one of the given lengths."""
    def grams(n: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(name) - n + 1), lambda i: F.substr(name, i, F.lit(n)))

    parts = [F.when(F.length(name) >= n, grams(n)).otherwise(F.array().cast("array<string>")) for n in lengths]
    return F.array_distinct(F.flatten(F.array(*parts))) if parts else F.array().cast("array<string>")


def route_files(inbox_files: DataFrame, file_routes: DataFrame) -> DataFrame:
    """One row per matched (file_id, pipeline): the winning rule's fields."""
    rules = (file_routes
             .select("pipeline", "rule_order", F.upper("pattern").alias("gram"), "layout", "company_id",
                     "sheet", "header_row", "first_sheet_fallback")
             .dropDuplicates(["pipeline", "rule_order"]))
    # The distinct pattern lengths are bounded by the longest pattern, a few dozen at most.
    lengths = sorted(r[0] for r in rules.select(F.length("gram")).distinct().collect() if r[0] is not None)
    grams = inbox_files.select("file_id", F.explode_outer(_substrings(F.upper("file_name"), lengths)).alias("gram"))
    hits = grams.join(rules, "gram")
    won = (hits.groupBy("file_id", "pipeline")
           .agg(F.min_by(F.struct("rule_order", "layout", "company_id", "sheet", "header_row",
                                  "first_sheet_fallback"), "rule_order").alias("r")))
    return won.select("file_id", "pipeline", "r.*")


def manifest(inbox_files: DataFrame, routes: DataFrame, statement_counts: DataFrame) -> DataFrame:
    """Route, status, data sheet and header row of every file for both pipelines.

    status, first that applies: unrouted, skipped, unreadable, no_sheet, ok.
    `statement_counts` holds (file_id, n_lines) of distinct statement lines.
    """
    files = inbox_files.select("file_id", "file_name", "sheet_names",
                               F.explode(F.array(*[F.lit(p) for p in PIPELINES])).alias("pipeline"))
    m = (files.join(routes, ["file_id", "pipeline"], "left")
         .join(statement_counts, "file_id", "left"))
    listed = F.coalesce(F.array_contains("sheet_names", F.col("sheet")), F.lit(False))
    status = (F.when(F.col("rule_order").isNull(), "unrouted")
              .when(F.col("layout") == SKIP, "skipped")
              .when((F.col("layout") == STATEMENT) & F.coalesce(F.col("n_lines") == 0, F.lit(True)), "unreadable")
              .when((F.col("layout") != STATEMENT) & F.col("sheet_names").isNull(), "unreadable")
              .when(F.col("sheet").isNotNull() & ~listed & ~F.coalesce("first_sheet_fallback", F.lit(False)),
                    "no_sheet")
              .otherwise("ok"))
    ok = status == "ok"
    data_sheet = F.when(ok & F.col("sheet").isNotNull(),
                        F.when(listed, F.col("sheet")).otherwise(F.try_element_at("sheet_names", F.lit(1))))
    return m.select("file_id", "file_name", "pipeline", "layout", "company_id", "rule_order",
                    status.alias("status"), data_sheet.alias("sheet"),
                    F.when(ok, F.col("header_row")).alias("header_row"),
                    F.when(ok & (F.col("layout") == STATEMENT), F.coalesce("n_lines", F.lit(0)))
                    .alias("n_statement_lines"),
                    "sheet_names")


def data_sheets(manifest_df: DataFrame) -> DataFrame:
    """(file_id, pipeline, sheet, header_row) for ok workbook files; every listed sheet when none is named."""
    ok = manifest_df.filter((F.col("status") == "ok") & (F.col("layout") != STATEMENT))
    named = ok.filter(F.col("sheet").isNotNull()).select("file_id", "pipeline", "layout", "sheet", "header_row")
    every = (ok.filter(F.col("sheet").isNull())
             .select("file_id", "pipeline", "layout", F.explode("sheet_names").alias("sheet"), "header_row"))
    return named.unionByName(every)


def nonempty(cells: Column) -> Column:
    return F.exists(cells, lambda x: x.isNotNull())


def data_rows(rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """Rows below the header with at least one non-null cell, tagged with pipeline and layout; repeats are dropped."""
    j = rows.join(sheets, ["file_id", "sheet"])
    hdr = F.coalesce(F.col("header_row"), F.lit(-1))
    return (j.filter((F.col("row_no") > hdr) & nonempty(F.col("cells")))
            .dropDuplicates(["file_id", "pipeline", "layout", "sheet", "row_no"]))


def header_rows(rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """The header row (row_no = header_row) of each routed data sheet.

    Only rows with a number that some route gives its header are joined; these numbers are as few as the routes.
    """
    routed = sheets.filter(F.col("header_row").isNotNull())
    numbers = [r[0] for r in routed.select("header_row").distinct().collect()]
    j = rows.filter(F.col("row_no").isin(numbers)).join(routed, ["file_id", "sheet"])
    return j.filter(F.col("row_no") == F.col("header_row")).select(
        "file_id", "pipeline", "layout", "sheet", F.col("cells").alias("header")).dropDuplicates(
        ["file_id", "pipeline", "layout", "sheet"])


def row_counts(data: DataFrame) -> DataFrame:
    """(file_id, pipeline, n_rows) of data rows."""
    return data.groupBy("file_id", "pipeline").agg(F.count(F.lit(1)).alias("n_rows"))


def manifest_table(manifest_df: DataFrame, counts: DataFrame) -> DataFrame:
    """The manifest as published: one row per file and pipeline with its data-row count."""
    j = manifest_df.join(counts, ["file_id", "pipeline"], "left")
    n = (F.when(F.col("status") != "ok", F.lit(0))
         .when(F.col("layout") == STATEMENT, F.col("n_statement_lines"))
         .otherwise(F.coalesce("n_rows", F.lit(0))))
    return j.select("file_id", "pipeline", "layout", "company_id", "sheet",
                    F.col("header_row").cast("int").alias("header_row"), "status",
                    n.cast("bigint").alias("n_rows"))

"""Commission amounts from the text of PDF commission statements.

Only lines naming the commissions (keyword COMISIONES, any case) and holding a
euro amount count.  A line with one amount is January; the first line with two
or more gives January and February and ends that statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYWORD = "COMISIONES"
# A run of digits, dots and commas followed by optional spaces and the euro sign.
AMOUNT = r"([0-9.,]+)\s*€"
NUMBER = r"^[0-9]+(\.[0-9]+)?$"


def statement_amounts(lines: DataFrame, statement_files: DataFrame, periods) -> DataFrame:
    """(file_id, line_no, company, period, income, ceded, n_receipts) of statement files.

    `statement_files` holds (file_id, company) of files routed as statements with a company.
    """
    first, second = periods
    counted = (lines.dropDuplicates(["file_id", "line_no"])
               .join(statement_files, "file_id")
               .filter(F.upper("line_text").contains(KEYWORD) & F.col("line_text").contains("€")))
    runs = F.transform(F.regexp_extract_all("line_text", F.lit(AMOUNT), 1),
                       lambda r: F.translate(F.regexp_replace(r, r"\.", ""), ",", "."))
    # A run of digits too long for an amount is none.
    amounts = F.filter(F.transform(F.filter(runs, lambda r: r.rlike(NUMBER)), lambda r: r.try_cast("decimal(18,2)")),
                       lambda a: a.isNotNull())
    with_amounts = counted.select("file_id", "line_no", "company", amounts.alias("amounts"))
    stops = (with_amounts.filter(F.size("amounts") >= 2)
             .groupBy("file_id").agg(F.min("line_no").alias("stop_line")))
    kept = (with_amounts.join(stops, "file_id", "left")
            .filter(F.col("stop_line").isNull() | (F.col("line_no") <= F.col("stop_line")))
            .filter(F.size("amounts") >= 1))
    one = kept.select("file_id", "line_no", "company", F.lit(first).alias("period"),
                      F.col("amounts")[0].alias("income"))
    two = (kept.filter(F.col("line_no") == F.col("stop_line"))
           .select("file_id", "line_no", "company", F.lit(second).alias("period"),
                   F.col("amounts")[1].alias("income")))
    zero = F.lit(0).cast("decimal(18,2)")
    return (one.unionByName(two)
            .select("file_id", F.col("line_no").cast("int").alias("line_no"), "company", "period",
                    F.col("income").cast("decimal(18,2)").alias("income"), zero.alias("ceded"),
                    F.lit(0).cast("bigint").alias("n_receipts")))

"""Ledger balance workbooks: one sheet per month named like 'Ene-26', five positional cells per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closewise.functions.numbers import plain_decimal
from closewise.functions.text import strip

# Spanish month abbreviations, January to December, as used in ledger sheet names.
MONTHS = ["Ene", "Feb", "Mar", "Abr", "May", "Jun", "Jul", "Ago", "Sep", "Oct", "Nov", "Dic"]
SHEET = r"^(" + "|".join(MONTHS) + r")-([0-9]{2})$"


def sheet_period(sheet):
    """First day of the month a ledger sheet name stands for; null for other sheets."""
    mon = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.regexp_extract(sheet, SHEET, 1)).cast("int")
    year = F.regexp_extract(sheet, SHEET, 2).try_cast("int") + 2000
    return F.when(sheet.rlike(SHEET), F.make_date(year, mon, F.lit(1)))


def _named():
    """A line counts only if it names a company and an account."""
    return (F.coalesce("company", F.lit("")) != "") & (F.coalesce("account", F.lit("")) != "")


def scan_ledger(rows: DataFrame, ledger_files: DataFrame) -> DataFrame:
    """Typed ledger lines of every month sheet of the ledger files.

    `rows` may hold a row (file_id, sheet, row_no) more than once; `ledger_files`
    has the ids of files routed as ledgers.
    """
    j = rows.join(ledger_files, "file_id").withColumn("period", sheet_period(F.col("sheet")))
    c = lambda i: F.try_element_at("cells", F.lit(i))
    out = j.filter(F.col("period").isNotNull() & (F.col("row_no") >= 1)).select(
        "file_id", "sheet", "row_no", "period",
        strip(c(1)).alias("company"), strip(c(2)).alias("account"), c(3).alias("account_name"),
        plain_decimal(c(4)).alias("period_balance"), plain_decimal(c(5)).alias("balance_to_date"))
    return out.filter(_named()).dropDuplicates(["file_id", "sheet", "row_no"])


def scan_updates(updates: DataFrame) -> DataFrame:
    """Balances booked after the export, read by the rules of ledger lines; an update given twice counts once."""
    out = updates.withColumn("period", sheet_period(F.col("sheet"))).filter(F.col("period").isNotNull()).select(
        "update_id", "period", strip(F.col("company")).alias("company"), strip(F.col("account")).alias("account"),
        plain_decimal(F.col("period_balance")).alias("period_balance"))
    return out.filter(_named()).dropDuplicates(["update_id"])

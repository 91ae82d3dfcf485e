"""The group's receipts as one typed table with its own names for companies, business lines and insurers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closewise.functions.dates import parse_date
from closewise.functions.numbers import MONEY2, PLAIN_DECIMAL
from closewise.functions.taxid import VALID, classify
from closewise.functions.text import cell, fold, strip
from closewise.functions.frames import let

AS_REPAIRED = ("policy_no", "receipt_no", "type", "status", "product")
DATES = ("billing_date", "effective_date", "cancel_date")
AMOUNTS = ("premium", "commission_gross", "commission_net", "commission_extra")
COLUMNS = ("file_id", "row_no", "company", "tax_id", "policy_no", "receipt_no", "type", "status", *DATES, *AMOUNTS,
           "product", "business_line", "insurer", "problems")


def insurer_names(insurers: DataFrame) -> DataFrame:
    """(insurer_key, insurer_name): the catalogue name behind a full name, else behind a short name."""
    names = (insurers.select(fold(F.col("insurer")).alias("insurer_key"), F.lit(0).alias("rank"), "insurer")
             .unionByName(insurers.select(fold(F.col("short_name")).alias("insurer_key"), F.lit(1).alias("rank"),
                                          "insurer")))
    return (names.filter(F.col("insurer_key").isNotNull()).groupBy("insurer_key")
            .agg(F.min_by("insurer", F.struct("rank", "insurer")).alias("insurer_name")))


def normalize_receipts(revised: DataFrame, file_company: DataFrame, codes: DataFrame, lookup: DataFrame,
                       insurers: DataFrame) -> DataFrame:
    """One typed row per repaired receipt.  `problems` names the filled cells that could not be read.

    The company is the one that the file belongs to, else the one with the code in the row's 'Empresa' cell.
    """
    tax = classify(F.col("tax_id"))
    amount = lambda f: let(strip(F.col(f)), lambda t: F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(MONEY2)))
    filled = lambda f: F.coalesce(strip(F.col(f)) != "", F.lit(False))
    raw = revised.select(
        "file_id", F.col("row_no").cast("int").alias("row_no"), *AS_REPAIRED,
        strip(cell(F.col("cells"), F.col("pos_company_code"))).alias("code"), fold(F.col("insurer")).alias("insurer_key"),
        let(tax, lambda t: F.when(t["class"] == VALID, t["cleaned"])).alias("tax_id"),
        *[parse_date(F.col(f)).cast("date").alias(f) for f in DATES], *[amount(f).alias(f) for f in AMOUNTS],
        F.array_compact(F.array(*[F.when(filled(f), F.lit(f)) for f in ("tax_id", "insurer", *DATES, *AMOUNTS)]))
        .alias("filled"))
    named = (raw.join(file_company, "file_id", "left").join(codes, "code", "left")
             .join(lookup, ["file_id", "product"], "left").join(insurer_names(insurers), "insurer_key", "left")
             .withColumn("insurer", F.col("insurer_name")).withColumn("company", F.coalesce("route_company", "company")))
    unread = F.array_compact(F.array(*[F.when(F.col(f).isNull(), F.lit(f))
                                       for f in ("tax_id", "insurer", *DATES, *AMOUNTS)]))
    return named.withColumn("problems", F.array_sort(F.array_intersect("filled", unread))).select(*COLUMNS)

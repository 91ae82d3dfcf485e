"""Sales-file conformance: seven layouts projected to company, month, income and ceded.

Every layout is data (its column-map rows), not code: one plan handles all
sales files, whatever their layout.  Per-file decisions (which month rule
applies) come from a small per-file profile joined back to the rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closewise.functions.dates import month_start, parse_date
from closewise.functions.frames import let
from closewise.functions.numbers import MONEY, PLAIN_DECIMAL, amount_or_zero, round2, unthousand
from closewise.functions.text import cell, strip

CONSOLIDATED = "L1"
# An amount typed as text: thousands dots and a decimal comma, both optional.
TYPED_AMOUNT = r"^-?([1-9][0-9]{0,2}(\.[0-9]{3})+|[0-9]+)(,[0-9]+)?\z"


def _sum_amounts(values: Column) -> Column:
    """Sum of an array of raw amount cells, each counting only as plain decimal text."""
    zero = F.lit(0).cast("decimal(38,4)")
    return F.aggregate(values, zero, lambda acc, v: (acc + amount_or_zero(v)).cast("decimal(38,4)"))


def _cells_at(cells: Column, entries: Column) -> Column:
    return F.transform(F.coalesce(entries, F.array()), lambda e: cell(cells, e["position"]))


def _read_typed(cells: Column, types: Column) -> Column:
    """The cells with amounts typed as text ('1.234,56') written as plain numbers."""
    return F.transform(cells, lambda v, i: F.when(
        F.substr(types, i + 1, F.lit(1)) == "s",
        let(strip(v), lambda t: F.when(t.rlike(TYPED_AMOUNT), unthousand(t)).otherwise(v))).otherwise(v))


def _unread(cells: Column, *fields: str) -> Column:
    """How many amount cells of a row hold text that is no plain decimal and so count as 0."""
    positions = F.array_distinct(F.flatten(F.array_compact(F.array(
        *[F.transform(f, lambda e: e["position"]) for f in fields]))))
    texts = F.transform(positions, lambda p: strip(cell(cells, p)))
    return F.size(F.filter(texts, lambda t: (t != "") & ~t.rlike(PLAIN_DECIMAL)))


def with_spec(rows: DataFrame, spec: DataFrame) -> DataFrame:
    """Sales data rows joined to their file's column positions."""
    return rows.select("file_id", "row_no", "cells", "cell_types", "layout").join(spec.drop("layout"), "file_id", "left")


def period_rules(sales: DataFrame) -> DataFrame:
    """Per file: which header gives the accounting month and how (first, month, slash, date, fallback)."""
    month_val = cell(F.col("cells"), F.col("month.position"))
    prof = sales.withColumn("_mv", month_val).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.bool_or(F.col("_mv").contains("/")), F.lit(False)).alias("any_slash"),
        F.first("month_first", ignorenulls=True).alias("month_first"),
        F.first("month", ignorenulls=True).alias("month"),
        F.first("month_fallback", ignorenulls=True).alias("month_fallback"))
    need_dates = sales.filter(F.col("month_first").isNull() & F.col("month").isNull()
                              & (F.size(F.coalesce("month_date", F.array())) > 0))
    cand = (need_dates.select("file_id", "cells", F.posexplode("month_date").alias("idx", "md"))
            .select("file_id", "idx", "md", cell(F.col("cells"), F.col("md.position")).alias("_v"))
            .groupBy("file_id", "idx", "md")
            .agg(F.count_if(parse_date(F.col("_v")).isNotNull()).alias("n_ok")))
    good = (cand.join(prof.select("file_id", "n_rows"), "file_id")
            .filter(F.col("n_ok") * 2 > F.col("n_rows"))
            .groupBy("file_id").agg(F.min_by("md", "idx").alias("month_date")))
    r = prof.join(good, "file_id", "left")
    kind = (F.when(F.col("month_first").isNotNull(), "first")
            .when(F.col("month").isNotNull(), F.when(F.col("any_slash"), "slash").otherwise("number"))
            .when(F.col("month_date").isNotNull(), "date")
            .when(F.col("month_fallback").isNotNull(), "fallback"))
    src = (F.when(kind == "first", F.col("month_first"))
           .when(kind.isin("slash", "number"), F.col("month"))
           .when(kind == "date", F.col("month_date"))
           .when(kind == "fallback", F.col("month_fallback")))
    return r.select("file_id", kind.alias("period_kind"), src["header"].alias("period_header"),
                    src["position"].alias("period_pos"))


def period_value(cells: Column, pos: Column) -> Column:
    """The raw cell a file's month rule reads."""
    return cell(cells, pos)


def period_of(v: Column, kind: Column, years: tuple[int, ...]) -> Column:
    """Accounting month of a raw cell `v` (a column reference) under the file's month rule.

    `years` holds the year that each bare month number stands for.
    """
    slash = r"(?U)^\s*([0-9]{4})/([0-9]{1,2})\s*$"
    sy = F.regexp_extract(v, slash, 1).try_cast("int")
    sm = F.regexp_extract(v, slash, 2).try_cast("int")
    num = F.when(v.rlike(r"(?U)^\s*[0-9]+\s*$"), strip(v).try_cast("int"))
    year = F.element_at(F.array(*[F.lit(y) for y in years]), num)
    return (F.when(kind.isin("first", "date", "fallback"), month_start(parse_date(v)))
            .when(kind == "slash", F.when(sm.between(1, 12), F.make_date(sy, sm, F.lit(1))))
            .when(kind == "number", F.when(num.between(1, 12), F.make_date(year, num, F.lit(1)))))


def derive_period(sales: DataFrame, rules: DataFrame, years: tuple[int, ...]) -> DataFrame:
    """(file_id, row_no, source, period) for every sales data row."""
    j = (sales.select("file_id", "row_no", "cells").join(rules, "file_id", "left")
         .select("file_id", "row_no", "period_kind", "period_header",
                 period_value(F.col("cells"), F.col("period_pos")).alias("_pv")))
    return j.select("file_id", "row_no", F.col("period_header").alias("source"),
                    period_of(F.col("_pv"), F.col("period_kind"), years).alias("period"))


def measures(sales: DataFrame, rules: DataFrame, years: tuple[int, ...], read_typed: bool = False) -> DataFrame:
    """Row-level income, ceded, company code, product and period of every sales data row.

    Amounts typed as text count as 0, or with `read_typed` with their value.
    """
    cells = F.col("cells")
    amounts = _read_typed(cells, F.col("cell_types")) if read_typed else cells
    raw = sales.join(rules, "file_id", "left").withColumn("_amounts", amounts).select(
        "file_id", "row_no", "layout", "period_kind",
        _cells_at(F.col("_amounts"), F.col("income")).alias("_inc"),
        _cells_at(F.col("_amounts"), F.col("ceded")).alias("_ced"),
        _cells_at(F.col("_amounts"), F.col("ceded_fallback")).alias("_fb"),
        _unread(F.col("_amounts"), "income", "ceded", "ceded_fallback").alias("n_unread"),
        cell(cells, F.col("product_pos")).alias("_product"),
        cell(cells, F.col("company_code.position")).alias("_code"),
        period_value(cells, F.col("period_pos")).alias("_pv"))
    sums = raw.select("file_id", "row_no", "layout", "period_kind", "_code", "_pv", "_product", "n_unread",
                      _sum_amounts(F.col("_inc")).alias("_income"), _sum_amounts(F.col("_ced")).alias("_ceded"),
                      _sum_amounts(F.col("_fb")).alias("_fallback"))
    ceded = F.when((F.col("layout") == "L7") & (F.col("_ceded") == 0), F.col("_fallback")).otherwise(F.col("_ceded"))
    return sums.select(
        "file_id", "row_no", "layout",
        F.when(F.col("layout") == CONSOLIDATED, 2).otherwise(1).alias("priority"),
        F.nullif(strip(F.col("_code")), F.lit("")).alias("code"),
        F.nullif(strip(F.col("_product")), F.lit("")).alias("product"),
        F.col("_income").cast(MONEY).alias("income"),
        ceded.cast(MONEY).alias("ceded"), "n_unread",
        period_of(F.col("_pv"), F.col("period_kind"), years).alias("period"))


def company_codes(companies: DataFrame) -> DataFrame:
    """(code, company): the legal name of the lowest company_id per code."""
    return (companies.groupBy("code")
            .agg(F.min_by("legal_name", "company_id").alias("company")))


def route_companies(manifest_reconcile: DataFrame, companies: DataFrame) -> DataFrame:
    """(file_id, route_company): legal name of each file's routed company."""
    return (manifest_reconcile.select("file_id", "company_id")
            .join(companies.select("company_id", F.col("legal_name").alias("route_company")), "company_id")
            .select("file_id", "route_company"))


def _row_company() -> Column:
    """Company of a row: by its code in the consolidated file, else that of the file's route."""
    return F.when(F.col("layout") == CONSOLIDATED, F.col("company")).otherwise(F.col("route_company"))


def conform_sales(m: DataFrame, codes: DataFrame, file_company: DataFrame) -> DataFrame:
    """(file_id, row_no, priority, company, period, income, ceded); rows without company or period dropped."""
    j = (m.join(codes, "code", "left").join(file_company, "file_id", "left"))
    return (j.select("file_id", "row_no", F.col("priority").cast("int").alias("priority"),
                     _row_company().alias("company"), "period", "income", "ceded")
            .filter(F.col("company").isNotNull() & F.col("period").isNotNull()))


def unmapped_codes(m: DataFrame, companies: DataFrame) -> DataFrame:
    """Consolidated-file codes matching no company, with the rows each drops (null is one group)."""
    known = companies.select("code").distinct()
    rejects = m.filter(F.col("layout") == CONSOLIDATED).join(known, "code", "left_anti")
    return rejects.groupBy("file_id", "code").agg(F.count(F.lit(1)).alias("n_rows"))


def by_business_line(m: DataFrame, codes: DataFrame, file_company: DataFrame, kept: DataFrame, lookup: DataFrame,
                     votes: DataFrame) -> DataFrame:
    """Commissions of the sources in `kept` per company, period and business line (null: none known).

    A product takes the line of its own file's lookup, else the one that most files give it (`votes`).  Rows are
    summed per file, code, month and product first, so that every join sees one row per group.
    """
    sums = (m.filter(F.col("period").isNotNull()).groupBy("file_id", "layout", "code", "period", "product")
            .agg(F.sum("income").alias("income"), F.sum("ceded").alias("ceded"), F.count(F.lit(1)).alias("n")))
    j = sums.join(codes, "code", "left").join(file_company, "file_id", "left")
    j = (j.withColumn("company", _row_company())
         .join(kept.select("file_id", "company", "period"), ["file_id", "company", "period"], "left_semi")
         .join(lookup.withColumnRenamed("business_line", "own_line"), ["file_id", "product"], "left")
         .join(votes.withColumnRenamed("business_line", "usual_line"), "product", "left"))
    return (j.groupBy("company", "period", F.coalesce("own_line", "usual_line").alias("business_line"))
            .agg(F.round(F.sum("income"), 2).cast("decimal(18,2)").alias("income"),
                 F.round(F.sum("ceded"), 2).cast("decimal(18,2)").alias("ceded"),
                 F.sum("n").cast("bigint").alias("n_receipts")))


def trace_rows(m: DataFrame, codes: DataFrame, file_company: DataFrame, kept: DataFrame, close: Column) -> DataFrame:
    """What became of the data rows of each sales file: counted in the months of `close`, or lost and why.

    `kept` holds the commission rows that survive source precedence.  Rows are summed per file, code and month
    before the joins.
    """
    sums = m.groupBy("file_id", "layout", "code", "period").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.sum(c).alias(c) for c in ("income", "ceded", "n_unread")])
    j = (sums.join(codes, "code", "left").join(file_company, "file_id", "left").withColumn("company", _row_company())
         .join(kept.select("file_id", "company", "period", F.lit(True).alias("survives")),
               ["file_id", "company", "period"], "left"))
    fate = (F.when(F.col("company").isNull(), "no_company").when(F.col("period").isNull(), "no_month")
            .when(~F.array_contains(close, F.col("period")), "other_month")
            .when(F.col("survives").isNull(), "superseded").otherwise("counted"))
    return j.groupBy("file_id", fate.alias("fate")).agg(
        F.sum("n_rows").alias("n_rows"), round2(F.sum("income")).alias("income"), round2(F.sum("ceded")).alias("ceded"),
        F.sum("n_unread").alias("n_unread"))


def aggregate_commissions(m: DataFrame, codes: DataFrame, file_company: DataFrame,
                          statements: DataFrame) -> DataFrame:
    """Per file, company and period: income and ceded rounded to cents and the receipt count.

    Rows are summed per file, company code and period before the company names
    are joined, so the join sees one row per group, however hot a company is.
    """
    pre = (m.filter(F.col("period").isNotNull())
           .groupBy("file_id", "layout", "priority", "code", "period")
           .agg(F.sum("income").alias("income"), F.sum("ceded").alias("ceded"),
                F.count(F.lit(1)).alias("n_receipts")))
    j = pre.join(codes, "code", "left").join(file_company, "file_id", "left")
    sales = (j.select("file_id", "priority", _row_company().alias("company"), "period", "income", "ceded", "n_receipts")
             .filter(F.col("company").isNotNull()))
    stm = statements.select("file_id", F.lit(1).alias("priority"), "company", "period", "income", "ceded",
                            "n_receipts")
    both = sales.unionByName(stm)
    return (both.groupBy("file_id", "company", "period")
            .agg(F.min("priority").cast("int").alias("priority"),
                 F.round(F.sum("income"), 2).cast("decimal(18,2)").alias("income"),
                 F.round(F.sum("ceded"), 2).cast("decimal(18,2)").alias("ceded"),
                 F.sum("n_receipts").cast("bigint").alias("n_receipts"))
            .select("file_id", "priority", "company", "period", "income", "ceded", "n_receipts"))


def close_dates(periods) -> Column:
    return F.array(*[F.lit(p if isinstance(p, dt.date) else dt.date.fromisoformat(p)) for p in periods])

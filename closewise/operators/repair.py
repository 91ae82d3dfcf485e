"""Automatic repairs of receipt files, applied in order, each on the previous output.

1 whitespace, 2 tax ids, 3 number format, 4 commission identity, 5 dates.
The row is repaired as an array of cells, so every column of every receipt is
handled by projections with no shuffle; each step also emits the cells it
changed (applied) or could not fix (remaining).  No row is added or removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closewise.functions.dates import parse_date, parse_fallback_date
from closewise.functions.numbers import THOUSANDS, decimal_text, plain_decimal, unthousand
from closewise.functions.taxid import (EMPTY, LETTER_CLASSES, SPECIAL, VALID, classify)
from closewise.functions.frames import let
from closewise.functions.text import has_edge_space, strip
from closewise.operators.headers import RECEIPT_FIELDS

FIXES = ("fix_whitespace", "fix_tax_ids", "fix_number_format", "fix_commission_identity", "fix_dates")
_CHANGE = "struct<fix:string,pos:int,field:string,old_value:string,new_value:string,outcome:string>"


def _at(arr: Column, pos: Column) -> Column:
    return F.when(pos.isNotNull(), F.try_element_at(arr, pos + 1))


def _change(fix: str, pos: Column, field: Column, old: Column, new: Column, outcome: Column) -> Column:
    return F.struct(F.lit(fix).alias("fix"), pos.cast("int").alias("pos"), field.alias("field"),
                    old.alias("old_value"), new.alias("new_value"), outcome.alias("outcome"))


def _empty() -> Column:
    return F.array().cast(f"array<{_CHANGE}>")


def repair(rows: DataFrame, placeholder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Receipt rows with the repaired cell array `fixed` and the array `changes`, and the columns `keep` as they are.

    Each fix first finds the few cells that it is for: those with white space at an edge, and those in the
    columns of the tax id, the amounts and the dates.  Only a row with such cells has its array written anew.
    """
    types = F.col("cell_types")
    width = F.greatest(F.size("cells"), F.coalesce(F.col("n_columns"), F.lit(0)))
    pad = F.array_repeat(F.lit(None).cast("string"), width - F.size("cells"))
    x = rows.select("file_id", "row_no", "cell_types", "names", "number_fix", "date_fix",
                    *[f"pos_{f}" for f in RECEIPT_FIELDS], *keep, F.concat("cells", pad).alias("c0"))
    letter = lambda i: F.substr(types, i + 1, F.lit(1))
    name = lambda p: F.try_element_at("names", p + 1)
    places = lambda columns: F.sort_array(F.array_distinct(columns))
    tp = F.col("pos_tax_id")
    gp, np_, ep = F.col("pos_commission_gross"), F.col("pos_commission_net"), F.col("pos_commission_extra")

    # 1. whitespace: text cells trimmed; the text 'nan' becomes empty.
    def spaced(i):
        v = F.try_element_at("c0", i + 1)
        return (letter(i) == "s") & F.coalesce(has_edge_space(v) | (v == "nan"), F.lit(False))

    def trimmed(v):
        return let(strip(v), lambda t: F.when(t != "nan", t))

    x = x.withColumn("spaced", F.when(F.size("c0") > 0, F.filter(F.sequence(F.lit(0), F.size("c0") - 1), spaced))
                     .otherwise(F.array().cast("array<int>")))
    x = x.withColumn("c1", F.when(F.size("spaced") == 0, F.col("c0")).otherwise(F.transform(
        "c0", lambda v, i: F.when(F.array_contains("spaced", i), trimmed(v)).otherwise(v))))

    # 2. tax ids (the value after step 1 is `tax1`, its repair `tax_new`).
    def tax(v, i):
        return F.when((i == tp) & F.col("tax_new").isNotNull(), F.col("tax_new")).otherwise(v)

    x = x.withColumn("tax1", _at(F.col("c1"), tp))
    x = x.withColumn("tax_c", classify(F.col("tax1")))
    cls = F.col("tax_c.class")
    x = x.withColumn("tax_new", F.when(tp.isNotNull(), F.when(cls.isin(EMPTY, SPECIAL), F.lit(placeholder))
                                       .when(cls.isin(*LETTER_CLASSES), F.col("tax_c.suggestion"))))

    # 3. number format: thousands dots and decimal comma become a plain decimal.
    def num_hit(v, i):
        return F.array_contains("number_fix", i) & (letter(i) == "s") & F.coalesce(v.rlike(THOUSANDS), F.lit(False))

    def num(v, i):
        return F.when(num_hit(v, i), unthousand(v)).otherwise(v)

    after2 = lambda i: tax(_at(F.col("c1"), i), i)
    after3 = lambda i: let(after2(i), lambda v: num(v, i))
    x = x.withColumn("numbers", F.filter(places("number_fix"), lambda i: let(after2(i), lambda v: num_hit(v, i))))

    # 4. commission identity on the values after step 3.
    x = x.withColumn("g3", after3(gp)).withColumn("n3", after3(np_)).withColumn("e3", after3(ep))
    z = F.lit(0).cast("decimal(18,4)")
    numv = lambda c: F.coalesce(plain_decimal(F.col(c)), z)
    junk = lambda c: F.col(c).isNotNull() & plain_decimal(F.col(c)).isNull()
    all3 = gp.isNotNull() & np_.isNotNull() & ep.isNotNull()
    x = x.withColumn("mis", all3 & (F.abs(numv("g3") - (numv("n3") + numv("e3"))) > F.lit(0.01)))
    x = x.withColumn("gross_new", F.when(F.col("mis") & ~(junk("g3") | junk("n3") | junk("e3")),
                                         decimal_text(numv("n3") + numv("e3"))))

    def gross(v, i):
        return F.when((i == gp) & F.col("gross_new").isNotNull(), F.col("gross_new")).otherwise(v)

    # 5. dates: readable non-standard dates become ISO; unreadable ones remain.
    def date_todo(v):
        return v.isNotNull() & (strip(v) != "") & parse_date(v).isNull()

    def dated(i):
        return let(let(after3(i), lambda v: gross(v, i)), lambda v: F.when(date_todo(v), F.struct(
            i.alias("i"), v.alias("old"), F.date_format(parse_fallback_date(strip(v)), "yyyy-MM-dd").alias("new"))))

    within = F.filter(places("date_fix"), lambda i: i < F.size("c1"))
    x = x.withColumn("dates", F.array_compact(F.transform(within, dated)))

    def repaired(v, i):
        date = F.element_at(F.filter("dates", lambda d: d["i"] == i), 1)["new"]
        return let(tax(v, i), lambda v2: let(num(v2, i), lambda v3: F.coalesce(
            F.when(F.exists("dates", lambda d: d["i"] == i), date), gross(v3, i))))

    touched = (F.col("tax_new").isNotNull() | (F.size("numbers") > 0) | F.col("gross_new").isNotNull()
               | (F.size("dates") > 0))
    fixed = F.when(touched, F.transform("c1", repaired)).otherwise(F.col("c1"))

    ch1 = F.transform("spaced", lambda i: _change("fix_whitespace", i, name(i), F.try_element_at("c0", i + 1),
                                                  F.try_element_at("c1", i + 1), F.lit("applied")))
    applied2 = tp.isNotNull() & F.col("tax_new").isNotNull()
    remaining2 = tp.isNotNull() & F.col("tax_new").isNull() & (cls != VALID)
    ch2 = (F.when(applied2, F.array(_change("fix_tax_ids", tp, F.lit("tax_id"), F.col("tax1"), F.col("tax_new"),
                                            F.lit("applied"))))
           .when(remaining2, F.array(_change("fix_tax_ids", tp, F.lit("tax_id"), F.col("tax1"), F.col("tax1"),
                                             F.lit("remaining"))))
           .otherwise(_empty()))
    ch3 = F.transform("numbers", lambda i: let(after2(i), lambda v: _change(
        "fix_number_format", i, name(i), v, unthousand(v), F.lit("applied"))))
    ch4 = F.when(F.col("mis"), F.array(_change(
        "fix_commission_identity", gp, F.lit("commission_gross"), F.col("g3"),
        F.coalesce(F.col("gross_new"), F.col("g3")),
        F.when(F.col("gross_new").isNotNull(), "applied").otherwise("remaining")))).otherwise(_empty())
    ch5 = F.transform("dates", lambda d: _change("fix_dates", d["i"], name(d["i"]), d["old"],
                                                 F.coalesce(d["new"], d["old"]),
                                                 F.when(d["new"].isNotNull(), "applied").otherwise("remaining")))
    return x.select("file_id", "row_no", "cell_types", "names", "number_fix", "date_fix",
                    *[f"pos_{f}" for f in RECEIPT_FIELDS], *keep, fixed.alias("fixed"),
                    F.concat(ch1, ch2, ch3, ch4, ch5).alias("changes"))


def repaired_receipts(rep: DataFrame) -> DataFrame:
    """The repaired receipts table, same columns as the conformed receipts."""
    return rep.select("file_id", F.col("row_no").cast("int").alias("row_no"),
                      *[_at(F.col("fixed"), F.col(f"pos_{f}")).alias(f) for f in RECEIPT_FIELDS])


def revised_rows(rep: DataFrame) -> DataFrame:
    """The repaired receipts as rows that the rules can read again: repaired cells, and repaired amounts as numbers."""
    made_numbers = F.transform(
        F.filter("changes", lambda c: c["fix"].isin("fix_number_format", "fix_commission_identity")
                 & (c["outcome"] == "applied")), lambda c: c["pos"])
    letters = F.transform(F.sequence(F.lit(0), F.length("cell_types") - 1),
                          lambda i: F.when(F.array_contains(F.col("numbers"), i), "n")
                          .otherwise(F.substr(F.col("cell_types"), i + 1, F.lit(1))))
    types = F.when(F.size("numbers") > 0, F.array_join(letters, "")).otherwise(F.col("cell_types"))
    fields = [_at(F.col("fixed"), F.col(f"pos_{f}")).alias(f) for f in RECEIPT_FIELDS]
    return (rep.withColumn("numbers", made_numbers).withColumn("cell_types", types)
            .select("*", F.col("fixed").alias("cells"), *fields).drop("numbers", "fixed", "changes"))


def changes(rep: DataFrame) -> DataFrame:
    """One row per changed or unfixable cell: fix, field, old and new value, outcome."""
    return (rep.select("file_id", "row_no", F.inline_outer("changes")).filter(F.col("fix").isNotNull())
            .select("file_id", F.col("row_no").cast("int").alias("row_no"), "fix", "field", "old_value",
                    "new_value", "outcome"))


def fix_rows(ch: DataFrame, fix: str) -> DataFrame:
    return ch.filter(F.col("fix") == fix).select("file_id", "row_no", "field", "old_value", "new_value", "outcome")


def repair_summary(ch: DataFrame, counts: DataFrame) -> DataFrame:
    """Per file, fix and outcome with a non-zero count: cells changed or left, and the file's rows."""
    g = ch.groupBy("file_id", "fix", "outcome").agg(F.count(F.lit(1)).alias("n"))
    return (g.join(counts, "file_id", "left")
            .select("file_id", "fix", "outcome", F.col("n").cast("bigint"),
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")))


def correction_summary(files: DataFrame, counts: DataFrame, ch: DataFrame) -> DataFrame:
    """One row: files and receipts repaired, cells corrected, issues remaining, files changed."""
    from closewise.functions.frames import side_by_side
    f = (files.join(counts, "file_id", "left")
         .agg(F.count(F.lit(1)).alias("n_files"), F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows")))
    c = ch.agg(F.count_if(F.col("outcome") == "applied").alias("n_applied"),
               F.count_if(F.col("outcome") == "remaining").alias("n_remaining"),
               F.count_distinct(F.when(F.col("outcome") == "applied", F.col("file_id"))).alias("n_files_changed"))
    return side_by_side(f, c).select(*[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in
                                       ("n_files", "n_rows", "n_applied", "n_remaining", "n_files_changed")])

"""The receipt rule catalogue, evaluated for every receipt file at once.

Row rules are flags on one projection of the receipts and are counted per file
by a single aggregate; set rules use distinct values and anti joins; samples
come from top-k windows, which Spark limits per task before the shuffle, so a
file holding most rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closewise.functions.dates import parse_date
from closewise.functions.numbers import THOUSANDS, plain_decimal
from closewise.functions.taxid import EMPTY, INVALID_SAMPLE_ORDER, VALID, classify
from closewise.functions.text import cell, has_edge_space, strip
from closewise.functions.frames import union_all

# Catalogue: rule -> (bucket, severity, auto_fixable, field, description).
# Rules 3, 12, 14 and 16 are catalogue entries without a check.
CATALOGUE = {
    1: ("error", "medium", False, "product", "products missing from the product lookup"),
    2: ("error", "medium", False, "insurer", "insurers missing from the insurer catalogue"),
    3: (None, None, None, None, "policy holder data (no check)"),
    4: ("warning", "high", False, "headers", "expected headers missing"),
    5: ("error", "medium", True, "type", "receipt types written as numbers"),
    6: ("error", "high", True, "duration", "duration column holds instalment counts"),
    7: ("error", "high", True, "tax_id", "receipts without tax id"),
    8: ("error", "medium", True, "tax_id", "malformed tax ids or wrong check letters"),
    9: ("error", "low", True, "amounts", "amounts typed as text with thousands dots"),
    10: ("warning", "low", False, "commission", "commission under 2% of premium"),
    11: ("error", "medium", True, "commission_gross", "gross commission differs from net plus complementary"),
    12: (None, None, None, None, "commission rates (no check)"),
    13: ("warning", "medium", False, "commission", "zero commission on a positive premium"),
    14: (None, None, None, None, "policy dates (no check)"),
    15: ("error", "medium", True, None, "date cells that are not dates"),
    16: (None, None, None, None, "policy numbering (no check)"),
    17: ("warning", "medium", False, "policy_no", "receipts repeating a policy and billing date"),
    18: ("error", "medium", False, "cancel_date", "receipts cancelled before billing"),
    19: ("correction", "low", True, "text_cells", "text cells with edge white space"),
    20: ("warning", "low", False, "billing_date", "receipts billed outside the close"),
}
# Rules whose findings carry their own text for the broker.
OWN_TEXT = (1, 2, 13, 18)
# Instalment counts that give away a duration column holding payment frequencies.
INSTALMENTS = (1, 2, 3, 4, 6, 11, 12)

FINDING_COLUMNS = ["file_id", "rule", "bucket", "severity", "field", "n", "samples", "auto_fixable"]


def _type_letter(types: Column, pos: Column) -> Column:
    return F.substr(types, pos + 1, F.lit(1))


def checks(rows: DataFrame, close_start, close_end) -> DataFrame:
    """Row-level rule inputs of every receipt: typed values and per-rule flags."""
    x = rows.select(
        "*",
        classify(F.col("tax_id")).alias("tax"),
        plain_decimal(F.col("premium")).alias("premium_n"),
        plain_decimal(F.col("commission")).alias("commission_n"),
        plain_decimal(F.col("commission_gross")).alias("gross_n"),
        plain_decimal(F.col("commission_net")).alias("net_n"),
        plain_decimal(F.col("commission_extra")).alias("extra_n"),
        parse_date(F.col("billing_date")).alias("billing_ts"),
        parse_date(F.col("cancel_date")).alias("cancel_ts"),
        strip(F.col("duration")).alias("duration_t"),
    )
    cells, types = F.col("cells"), F.col("cell_types")
    thousand_pos = F.filter("number_check", lambda p: (_type_letter(types, p) == "s")
                            & F.coalesce(cell(cells, p).rlike(THOUSANDS), F.lit(False)))
    bad_date_pos = F.filter("date_check", lambda p: cell(cells, p).isNotNull()
                            & parse_date(cell(cells, p)).isNull())
    ws = F.filter(F.sequence(F.lit(0), F.size(cells) - 1),
                  lambda i: (_type_letter(types, i) == "s")
                  & F.coalesce(has_edge_space(F.try_element_at(cells, i + 1)), F.lit(False)))
    z = F.lit(0).cast("decimal(18,4)")
    g, n, e = (F.coalesce("gross_n", z), F.coalesce("net_n", z), F.coalesce("extra_n", z))
    p, c = F.col("premium_n"), F.col("commission_n")
    start, end = F.lit(close_start), F.lit(close_end)
    out_of_period = (F.col("billing_ts").isNull() | (F.col("billing_ts") < start) | (F.col("billing_ts") >= end))
    # A number too long to be an int is no instalment count either.
    dur_ok = F.coalesce(F.col("duration_t").rlike("^[0-9]+$") &
                        F.col("duration_t").try_cast("int").isin(*INSTALMENTS), F.lit(False))
    return x.select(
        "*",
        thousand_pos.alias("thousand_pos"),
        bad_date_pos.alias("bad_date_pos"),
        F.size(ws).alias("n_ws"),
        (F.col("tax.class") == EMPTY).alias("f7"),
        (~F.col("tax.class").isin(VALID, EMPTY)).alias("f8"),
        ((p > 0) & (c > 0) & (c * 100 < 2 * p)).alias("f10"),
        (F.abs(g - (n + e)) > F.lit(0.01)).alias("f11"),
        ((c == 0) & (p > 0)).alias("f13"),
        (F.col("cancel_ts") < F.col("billing_ts")).alias("f18"),
        out_of_period.alias("f20"),
        dur_ok.alias("dur_ok"),
    )


def per_file(ck: DataFrame) -> DataFrame:
    """One aggregate over every receipt for all the count rules."""
    cnt = lambda flag: F.count_if(F.coalesce(F.col(flag), F.lit(False)))
    present = lambda f: F.max(F.col(f"pos_{f}").isNotNull())
    return ck.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        cnt("f7").alias("n7"), cnt("f8").alias("n8"),
        F.sum(F.size("thousand_pos")).alias("n9"),
        cnt("f10").alias("n10"), cnt("f11").alias("n11"), cnt("f13").alias("n13"),
        cnt("f18").alias("n18"), F.sum("n_ws").alias("n19"), cnt("f20").alias("n20"),
        F.count("duration").alias("n_duration"),
        F.coalesce(F.bool_and(F.when(F.col("duration").isNotNull(), F.col("dur_ok"))), F.lit(False)).alias("dur_all"),
        F.array_sort(F.collect_set(F.when(F.col("dur_ok"), F.col("duration_t").try_cast("int")))).alias("dur_values"),
        *[present(f).alias(f"has_{f}") for f in ("tax_id", "premium", "commission", "commission_gross",
                                                 "commission_net", "commission_extra", "billing_date",
                                                 "cancel_date", "duration")],
    )


def _finding(df: DataFrame, rule: int, n: Column, samples: Column | None = None,
             field: Column | None = None, order: Column | None = None) -> DataFrame:
    bucket, severity, auto, default_field, _ = CATALOGUE[rule]
    return df.select(
        "file_id", F.lit(rule).alias("rule"), F.lit(bucket).alias("bucket"), F.lit(severity).alias("severity"),
        (field if field is not None else F.lit(default_field)).alias("field"),
        n.cast("bigint").alias("n"),
        (samples if samples is not None else F.array()).cast("array<string>").alias("samples"),
        F.lit(auto).alias("auto_fixable"),
        (order if order is not None else F.lit(0)).cast("int").alias("field_order"),
    ).filter(F.col("n") > 0)


def _top(df: DataFrame, keys: list[str], order: list, k: int, value: str) -> DataFrame:
    """Per key group, the values of the k rows first in `order`, in that order."""
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") <= k)
    return (ranked.groupBy(*keys)
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("_rk", F.col(value).alias("v")))),
                             lambda s: s["v"]).alias("samples")))


def count_rules(agg: DataFrame, ck: DataFrame) -> list[DataFrame]:
    """Rules 6, 7, 8, 9, 10, 11, 13, 18, 19 and 20 from the per-file aggregate."""
    a = agg
    tax = a.filter("has_tax_id")
    invalid = (ck.filter(F.col("f8")).groupBy("file_id", F.col("tax.class").alias("cls"))
               .agg(F.min_by("tax_id", "row_no").alias("example")))
    order = F.array_position(F.array(*[F.lit(c) for c in INVALID_SAMPLE_ORDER]), F.col("cls"))
    inv_samples = (invalid.groupBy("file_id")
                   .agg(F.slice(F.transform(F.array_sort(F.collect_list(F.struct(order.alias("o"), "example"))),
                                            lambda s: s["example"]), 1, 5).alias("samples")))
    thousands = (ck.select("file_id", "row_no", "cells", F.explode_outer("thousand_pos").alias("pos"))
                 .filter(F.col("pos").isNotNull()))
    th_samples = _top(thousands.select("file_id", "row_no", "pos", cell(F.col("cells"), F.col("pos")).alias("v")),
                      ["file_id"], ["row_no", "pos"], 5, "v")
    both = lambda *cols: a.filter(" AND ".join(f"has_{c}" for c in cols))
    return [
        _finding(a.filter(F.col("has_duration") & (F.col("n_duration") > 0) & F.col("dur_all")), 6,
                 F.col("n_rows"), F.transform("dur_values", lambda v: v.cast("string"))),
        _finding(tax, 7, F.col("n7")),
        _finding(tax.join(inv_samples, "file_id", "left"), 8, F.col("n8"), F.coalesce("samples", F.array())),
        _finding(a.join(th_samples, "file_id", "left"), 9, F.col("n9"), F.coalesce("samples", F.array())),
        _finding(both("premium", "commission"), 10, F.col("n10")),
        _finding(both("commission_gross", "commission_net", "commission_extra"), 11, F.col("n11")),
        _finding(both("premium", "commission"), 13, F.col("n13")),
        _finding(both("billing_date", "cancel_date"), 18, F.col("n18")),
        _finding(a, 19, F.col("n19")),
        _finding(a.filter(F.col("has_billing_date") & (F.col("n20") < F.col("n_rows"))), 20, F.col("n20")),
    ]


def bad_dates(ck: DataFrame) -> DataFrame:
    """Rule 15: per file and date column, unreadable cells and the 5 first examples."""
    cells = (ck.select("file_id", "row_no", "cells", "names", "date_check",
                       F.explode_outer("bad_date_pos").alias("pos")).filter(F.col("pos").isNotNull())
             .select("file_id", "row_no", "pos", cell(F.col("cells"), F.col("pos")).alias("v"),
                     F.try_element_at("names", F.col("pos") + 1).alias("name"),
                     F.array_position("date_check", F.col("pos")).alias("rank")))
    counts = cells.groupBy("file_id", "pos").agg(F.count(F.lit(1)).alias("n"), F.first("name").alias("name"),
                                                  F.first("rank").alias("rank"))
    samples = _top(cells, ["file_id", "pos"], ["row_no"], 5, "v")
    j = counts.join(samples, ["file_id", "pos"])
    return _finding(j, 15, F.col("n"), F.col("samples"), F.col("name"), F.col("rank"))


def duplicates(ck: DataFrame) -> DataFrame:
    """Rule 17: receipts repeating (policy, billing date), cancelled ones left out.

    Counted by a two-level aggregate, so a hot (policy, date) group such as
    (null, null) costs one partial aggregate per task, not a sorted window.
    """
    live = ~(F.col("pos_status").isNotNull() & F.coalesce(F.lower("status").contains("anulad"), F.lit(False)))
    g = (ck.filter(F.col("pos_policy_no").isNotNull() & F.col("pos_billing_date").isNotNull())
         .groupBy("file_id", "policy_no", "billing_date")
         .agg(F.count(F.lit(1)).alias("size"), F.count_if(live).alias("live")))
    per = g.filter(F.col("size") >= 2).groupBy("file_id").agg(F.sum("live").alias("n"))
    return _finding(per, 17, F.col("n"))


def duplicate_groups(ck: DataFrame) -> DataFrame:
    return (ck.filter(F.col("pos_policy_no").isNotNull() & F.col("pos_billing_date").isNotNull())
            .groupBy("file_id", "policy_no", "billing_date").agg(F.count(F.lit(1)).alias("size"))
            .filter(F.col("size") >= 2).drop("size"))


def _distinct_values(df: DataFrame, rule: int, k: int | None) -> DataFrame:
    counts = df.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    if k is None:
        samples = df.groupBy("file_id").agg(F.array_sort(F.collect_list("v")).alias("samples"))
    else:
        samples = _top(df, ["file_id"], ["v"], k, "v")
    return _finding(counts.join(samples, "file_id"), rule, F.col("n"), F.col("samples"))


def unmapped_product_values(rows: DataFrame, lookup: DataFrame, lookup_files: DataFrame) -> DataFrame:
    """(file_id, v, n_receipts): products a file's own lookup does not map (files with a lookup only)."""
    prods = (rows.filter(F.col("pos_product_exact").isNotNull())
             .select("file_id", cell(F.col("cells"), F.col("pos_product_exact")).alias("v"))
             .filter(F.col("v").isNotNull()).join(lookup_files, "file_id")
             .groupBy("file_id", "v").agg(F.count(F.lit(1)).alias("n_receipts")))
    return prods.join(lookup.select("file_id", F.col("product").alias("v")), ["file_id", "v"], "left_anti")


def unmapped_products(rows: DataFrame, lookup: DataFrame, lookup_files: DataFrame) -> DataFrame:
    """Rule 1: distinct products a file's own product lookup does not map."""
    return _distinct_values(unmapped_product_values(rows, lookup, lookup_files), 1, 10)


def unknown_insurer_values(rows: DataFrame, insurers: DataFrame) -> DataFrame:
    """(file_id, v, n_receipts): insurer names that are neither a catalogue name nor a short name."""
    known = (insurers.select(F.col("insurer").alias("v"))
             .unionByName(insurers.filter(F.col("short_name").isNotNull()).select(F.col("short_name").alias("v")))
             .distinct())
    vals = (rows.filter(F.col("insurer").isNotNull()).groupBy("file_id", F.col("insurer").alias("v"))
            .agg(F.count(F.lit(1)).alias("n_receipts")))
    return vals.join(F.broadcast(known), "v", "left_anti")


def unknown_insurers(rows: DataFrame, insurers: DataFrame) -> DataFrame:
    """Rule 2: distinct insurer names that the catalogue does not know."""
    return _distinct_values(unknown_insurer_values(rows, insurers), 2, 10)


def numeric_types(rows: DataFrame) -> DataFrame:
    """Rule 5: distinct receipt types written as digits (only a column headed 'Tipo')."""
    vals = (rows.filter(F.coalesce("type_is_tipo", F.lit(False)) & F.col("type").isNotNull())
            .select("file_id", F.col("type").alias("v")).distinct()
            .filter(strip(F.col("v")).rlike("^[0-9]+$")))
    return _distinct_values(vals, 5, None)


def missing_columns(spec: DataFrame) -> DataFrame:
    """Rule 4: expected headers absent from the header row."""
    return _finding(spec, 4, F.size("missing_expected"), F.col("missing_expected"))


def findings(parts: list[DataFrame]) -> DataFrame:
    """All findings, numbered per file in rule order (rule 15 columns by their rank)."""
    u = union_all(parts)
    w = Window.partitionBy("file_id").orderBy("rule", "field_order", "field")
    desc = F.create_map(*[x for r, v in CATALOGUE.items() for x in (F.lit(r), F.lit(v[4]))])
    detail = F.format_string("%d %s", F.col("n"), F.element_at(desc, F.col("rule")))
    return u.select(
        "file_id", F.row_number().over(w).cast("int").alias("id"), F.col("rule").cast("int").alias("rule"),
        "bucket", "severity", "field", "n", "samples", "auto_fixable",
        F.concat(detail, F.when(F.col("rule") == 15, F.concat(F.lit(" in "), F.col("field"))).otherwise(F.lit("")))
        .alias("detail"))


def violations(ck: DataFrame, dup_groups: DataFrame, period_files: DataFrame) -> DataFrame:
    """Every receipt breaking a row rule: (file_id, row_no, rule, field, value, suggestion)."""
    def entry(rule, field, flag, value, suggestion=None):
        return F.when(flag, F.struct(F.lit(rule).alias("rule"), F.lit(field).alias("field"),
                                     value.alias("value"), (suggestion if suggestion is not None
                                                            else F.lit(None).cast("string")).alias("suggestion")))
    fl = lambda c: F.coalesce(F.col(c), F.lit(False))
    has = lambda *fs: F.lit(True) if not fs else \
        F.expr(" AND ".join(f"pos_{f} IS NOT NULL" for f in fs))
    tax_sugg = F.col("tax.suggestion")
    base = ck.select("file_id", "row_no", F.array_compact(F.array(
        entry(7, "tax_id", has("tax_id") & fl("f7"), F.col("tax_id"), tax_sugg),
        entry(8, "tax_id", has("tax_id") & fl("f8"), F.col("tax_id"), tax_sugg),
        entry(10, "commission", has("premium", "commission") & fl("f10"), F.col("commission")),
        entry(11, "commission_gross", has("commission_gross", "commission_net", "commission_extra") & fl("f11"),
              F.col("commission_gross")),
        entry(13, "commission", has("premium", "commission") & fl("f13"), F.col("commission")),
        entry(18, "cancel_date", has("billing_date", "cancel_date") & fl("f18"), F.col("cancel_date")),
    )).alias("v"))
    rows = (base.select("file_id", "row_no", F.inline_outer("v")).filter(F.col("rule").isNotNull()))
    dates = (ck.select("file_id", "row_no", "cells", "names", F.explode_outer("bad_date_pos").alias("pos"))
             .filter(F.col("pos").isNotNull())
             .select("file_id", "row_no", F.lit(15).alias("rule"),
                     F.try_element_at("names", F.col("pos") + 1).alias("field"),
                     cell(F.col("cells"), F.col("pos")).alias("value"), F.lit(None).cast("string").alias("suggestion")))
    d = dup_groups.select(F.col("file_id").alias("_f"), F.col("policy_no").alias("_p"),
                          F.col("billing_date").alias("_b"))
    same = ((ck["file_id"] == d["_f"]) & ck["policy_no"].eqNullSafe(d["_p"])
            & ck["billing_date"].eqNullSafe(d["_b"]))
    dups = (ck.join(d, same, "left_semi")
            .filter(~(F.col("pos_status").isNotNull()
                      & F.coalesce(F.lower("status").contains("anulad"), F.lit(False))))
            .select("file_id", "row_no", F.lit(17).alias("rule"), F.lit("policy_no").alias("field"),
                    F.col("policy_no").alias("value"), F.lit(None).cast("string").alias("suggestion")))
    late = (ck.filter(fl("f20")).join(period_files, "file_id", "left_semi")
            .select("file_id", "row_no", F.lit(20).alias("rule"), F.lit("billing_date").alias("field"),
                    F.col("billing_date").alias("value"), F.lit(None).cast("string").alias("suggestion")))
    return union_all([rows, dates, dups, late]).select(
        "file_id", F.col("row_no").cast("int").alias("row_no"), F.col("rule").cast("int").alias("rule"),
        "field", "value", "suggestion")

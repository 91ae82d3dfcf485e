"""Reconciliation of sales commissions with ledger balances.

Per company, month and account class (705 commission income, 623 commission
ceded): statistics from the sales files against ledger totals, graded by the
size of the difference and explained in a sentence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closewise.functions.frames import side_by_side
from closewise.functions.ids import number_by_group
from closewise.functions.numbers import round2
from closewise.settings import Settings

# Spanish month names, January to December, for item labels.
MONTH_NAMES = ["Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio", "Agosto", "Septiembre",
               "Octubre", "Noviembre", "Diciembre"]
ACCOUNT_LABELS = {"705": "Comisiones (705xxx)", "623": "Comisiones cedidas (623xxx)"}


def commission_lines(lines: DataFrame, s: Settings) -> DataFrame:
    """Ledger lines with a balance on a commission account."""
    acct = F.col("account")
    return lines.filter((F.length(acct) == s.ledger_account_length)
                        & F.substring(acct, 1, 3).isin(s.income_class, s.ceded_class)
                        & F.col("period_balance").isNotNull() & (F.col("period_balance") != 0))


def ledger_totals(lines: DataFrame, s: Settings) -> DataFrame:
    """Per company, period and class: exact total, sub-account map (keys sorted) and kept lines."""
    per_account = (commission_lines(lines, s).groupBy("company", "period", "account")
                   .agg(F.sum("period_balance").alias("amount"), F.count(F.lit(1)).alias("n")))
    return (per_account.groupBy("company", "period", F.substring("account", 1, 3).alias("account_class"))
            .agg(F.sum("amount").cast("decimal(18,4)").alias("total"),
                 F.map_from_entries(F.array_sort(F.collect_list(
                     F.struct("account", F.col("amount").cast("decimal(18,4)"))))).alias("detail"),
                 F.sum("n").cast("bigint").alias("n_lines")))


def source_precedence(commissions: DataFrame) -> DataFrame:
    """Drop consolidated (priority 2) rows where an individual file covers the same company and period."""
    individual = commissions.filter(F.col("priority") == 1).select("company", "period").distinct()
    consolidated = commissions.filter(F.col("priority") == 2).join(individual, ["company", "period"], "left_anti")
    return commissions.filter(F.col("priority") != 2).unionByName(consolidated)


def merged_commissions(kept: DataFrame) -> DataFrame:
    """One commission figure per company and period; a file sent twice counts twice."""
    return (kept.groupBy("company", "period")
            .agg(F.sum("income").cast("decimal(18,2)").alias("income"),
                 F.sum("ceded").cast("decimal(18,2)").alias("ceded"),
                 F.sum("n_receipts").cast("bigint").alias("n_receipts"),
                 F.count(F.lit(1)).alias("n_files")))


def _abs(c: Column) -> Column:
    return F.abs(c)


def grade(stats: Column, ledger: Column, diff: Column, s: Settings):
    """(status, severity) on unrounded values; percent thresholds are cross-multiplied to stay exact."""
    small = (_abs(diff) * 100 < s.warning_pct * _abs(ledger)) & (ledger != 0)
    moderate = (_abs(diff) * 100 < s.mismatch_pct * _abs(ledger)) & (ledger != 0)
    status = (F.when(_abs(diff) < s.match_abs, "match").when(small, "warning").otherwise("mismatch"))
    severity = (F.when(_abs(diff) < s.match_abs, "ok").when(small, "low").when(moderate, "medium")
                .otherwise("high"))
    return status, severity


def reason_code(stats: Column, ledger: Column, diff: Column, s: Settings) -> Column:
    small = (_abs(diff) * 100 < s.warning_pct * _abs(ledger)) & (ledger != 0)
    moderate = (_abs(diff) * 100 < s.mismatch_pct * _abs(ledger)) & (ledger != 0)
    return (F.when(_abs(diff) < s.match_abs, "matched")
            .when((ledger == 0) & (stats > 0), "no_ledger")
            .when((stats == 0) & (ledger > 0), "no_statistics")
            .when(small, "small").when(moderate, "moderate").otherwise("large"))


def _eur(c: Column) -> Column:
    return F.concat(F.format_number(round2(c), 2), F.lit(" €"))


def explanation(reason: Column, stats: Column, ledger: Column, diff: Column, pct: Column,
                subaccounts: Column, higher: Column) -> Column:
    both = F.concat(F.lit("statistics "), _eur(stats), F.lit(" against ledger "), _eur(ledger))
    pct_txt = F.concat(F.format_number(F.round(pct, 1).cast("double"), 1), F.lit("%"))
    return (F.when(reason == "matched", F.concat(F.lit("Matched: "), both, F.lit(".")))
            .when(reason == "no_ledger", F.concat(F.lit("No ledger balance booked: "), both, F.lit(".")))
            .when(reason == "no_statistics", F.concat(F.lit("No sales statistics for a booked balance: "), both,
                                                      F.lit(".")))
            .when(reason == "small", F.concat(F.lit("Small difference of "), _eur(diff), F.lit(" ("), pct_txt,
                                              F.lit("): "), both, F.lit("; sub-accounts "),
                                              F.array_join(subaccounts, ", "), F.lit(".")))
            .when(reason == "moderate", F.concat(F.lit("Moderate difference of "), _eur(diff), F.lit(" ("),
                                                 pct_txt, F.lit("): "), both, F.lit(".")))
            .otherwise(F.concat(F.lit("Large difference of "), _eur(diff), F.lit(" ("), pct_txt, F.lit("): "),
                                both, F.lit("; the "), higher, F.lit(" side is higher."))))


def raw_items(merged: DataFrame, totals: DataFrame, s: Settings) -> DataFrame:
    """Unrounded items: statistics unpivoted to classes and left-joined to the ledger.

    Keys found only in the ledger give no item; items zero on both sides are dropped.
    """
    return compared(merged, totals, s).filter(~((F.col("stats") == 0) & (F.col("ledger") == 0)))


def _by_class(merged: DataFrame, s: Settings, *keep: str) -> DataFrame:
    """Commission figures with one row per account class."""
    classes = F.array(*[F.struct(F.lit(c).alias("account_class"), F.col(side).alias("stats"))
                        for c, side in ((s.income_class, "income"), (s.ceded_class, "ceded"))])
    return (merged.select("company", "period", *keep, F.explode(classes).alias("u"))
            .select("company", "period", "u.account_class", "u.stats", *keep))


def compared(merged: DataFrame, totals: DataFrame, s: Settings) -> DataFrame:
    """Unrounded statistics and ledger of every company, period and class of the statistics, graded."""
    j = _by_class(merged, s, "n_receipts").join(totals.select("company", "period", "account_class", "total", "detail"),
                   ["company", "period", "account_class"], "left")
    total = F.coalesce(F.col("total"), F.lit(0).cast("decimal(18,4)"))
    ledger = F.when(F.col("account_class") == s.income_class, F.abs(total)).otherwise(total)
    j = (j.withColumn("ledger", ledger)
         .withColumn("detail", F.coalesce("detail", F.create_map().cast("map<string,decimal(18,4)>"))))
    diff = F.col("stats") - F.col("ledger")
    pct = F.when(F.col("ledger") == 0, F.lit(100).cast("decimal(38,6)")).otherwise(
        F.try_divide(diff * 100, F.col("ledger")))
    j = j.withColumn("diff", diff).withColumn("pct", pct)
    status, severity = grade(F.col("stats"), F.col("ledger"), F.col("diff"), s)
    reason = reason_code(F.col("stats"), F.col("ledger"), F.col("diff"), s)
    return j.withColumn("status", status).withColumn("severity", severity).withColumn("reason", reason)


def rounded(raw: DataFrame) -> DataFrame:
    """Items as published, without number or explanation: money rounded to cents and pct to one place."""
    return raw.select("company", "period", "account_class", round2(F.col("stats")).alias("stats"),
                      round2(F.col("ledger")).alias("ledger"), round2(F.col("diff")).alias("diff"),
                      F.round("pct", 1).cast("double").alias("pct"), "status", "severity", "reason",
                      F.transform_values("detail", lambda k, v: round2(v)).alias("detail"))


def items(raw: DataFrame, s: Settings) -> DataFrame:
    """Explained and numbered items with money rounded to cents and pct to one place."""
    reason = F.col("reason")
    subs = F.when(reason == "small", F.array_sort(F.map_keys(F.map_filter("detail", lambda k, v: v != 0)))) \
        .otherwise(F.array().cast("array<string>"))
    higher = F.when(reason == "large", F.when(F.col("diff") > 0, "statistics").otherwise("ledger"))
    x = raw.withColumn("subaccounts", subs).withColumn("higher_side", higher)
    x = x.withColumn("explanation", explanation(F.col("reason"), F.col("stats"), F.col("ledger"), F.col("diff"),
                                                F.col("pct"), F.col("subaccounts"), F.col("higher_side")))
    cls_order = F.when(F.col("account_class") == s.income_class, 0).otherwise(1)
    x = number_by_group(x.withColumn("_cls", cls_order), "company", [F.col("period"), F.col("_cls")])
    return x.select(
        "id", "company", "period", "account_class",
        round2(F.col("stats")).alias("stats"), round2(F.col("ledger")).alias("ledger"),
        round2(F.col("diff")).alias("diff"), F.round(F.col("pct"), 1).cast("double").alias("pct"),
        "status", "severity", "reason", "explanation",
        F.transform_values("detail", lambda k, v: round2(v)).alias("detail"),
        F.col("n_receipts").cast("bigint").alias("n_receipts"),
        "higher_side", "subaccounts")


ITEM_COLUMNS = ["id", "company", "period", "account_class", "stats", "ledger", "diff", "pct", "status",
                "severity", "reason", "explanation", "detail", "n_receipts"]


def explain_variance(it: DataFrame) -> DataFrame:
    return it.select("company", "period", "account_class", "reason", "higher_side", "subaccounts", "explanation")


def ledger_companies(lines: DataFrame, periods: Column) -> DataFrame:
    """Distinct ledger company names of the close months, counted before the account filter."""
    return lines.filter(F.array_contains(periods, F.col("period"))).select("company").distinct()


def summary(it: DataFrame, merged_close: DataFrame, ledger_cos: DataFrame, s: Settings) -> DataFrame:
    """One-row summary of a close."""
    a = it.agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_if(F.col("status") == "match").alias("n_match"),
        F.count_if(F.col("status") == "warning").alias("n_warning"),
        F.count_if(F.col("status") == "mismatch").alias("n_mismatch"),
        F.coalesce(F.sum(F.when(F.col("account_class") == s.income_class, F.col("stats"))), F.lit(0)).alias("s705"),
        F.coalesce(F.sum(F.when(F.col("account_class") == s.income_class, F.col("ledger"))), F.lit(0)).alias("l705"),
        F.coalesce(F.sum(F.when(F.col("account_class") == s.income_class, F.abs("diff"))), F.lit(0)).alias("d705"))
    ns = merged_close.agg(F.countDistinct("company").alias("n_companies_stats"))
    nl = ledger_cos.agg(F.count(F.lit(1)).alias("n_companies_ledger"))
    pct = F.round(F.col("n_match").cast("decimal(20,0)") * 100 / F.greatest(F.col("n_items"), F.lit(1)), 1)
    return (side_by_side(a, ns, nl)
            .select(F.col("n_items").cast("bigint"), F.col("n_match").cast("bigint"),
                    F.col("n_warning").cast("bigint"), F.col("n_mismatch").cast("bigint"),
                    pct.cast("double").alias("pct_matched"),
                    F.col("n_companies_stats").cast("bigint"), F.col("n_companies_ledger").cast("bigint"),
                    F.col("s705").cast("decimal(18,2)").alias("stats_705"),
                    F.col("l705").cast("decimal(18,2)").alias("ledger_705"),
                    F.col("d705").cast("decimal(18,2)").alias("abs_diff_705")))


def labels(it: DataFrame, s: Settings) -> DataFrame:
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    label = F.concat(F.element_at(names, F.month("period")), F.lit(" "), F.year("period").cast("string"))
    acct = (F.when(F.col("account_class") == "705", ACCOUNT_LABELS["705"])
            .when(F.col("account_class") == "623", ACCOUNT_LABELS["623"]))
    return it.select("id", label.alias("period_label"), acct.alias("account_label"),
                     (F.col("id") <= s.preview_items).alias("in_preview"))


def ledger_without_statistics(ledger: DataFrame, merged: DataFrame, s: Settings) -> DataFrame:
    """Ledger totals (company, month, class) for which no sales file reports any commission.

    These keys give no reconciliation item, so they are listed on their own.
    """
    keys = _by_class(merged, s).select("company", "period", "account_class").distinct()
    missing = ledger.join(keys, ["company", "period", "account_class"], "left_anti")
    return missing.select("company", "period", "account_class", round2(F.col("total")).alias("total"), "n_lines")


def carry_forward(merged: DataFrame, totals: DataFrame, s: Settings) -> DataFrame:
    """Differences carried from month to month, per company with statistics and account class.

    A commission booked a month late opens a difference and clears it again; `open_since` is the first month of an
    unbroken run of open ones.  A month that only one side knows counts with 0 on the other.
    """
    both = (_by_class(merged, s).withColumn("ledger", F.lit(0).cast("decimal(18,4)"))
            .unionByName(totals.join(merged.select("company").distinct(), "company", "left_semi")
                         .select("company", "period", "account_class", F.lit(0).cast("decimal(18,2)").alias("stats"),
                                 F.when(F.col("account_class") == s.income_class, F.abs("total"))
                                 .otherwise(F.col("total")).alias("ledger"))))
    months = (both.groupBy("company", "account_class", "period")
              .agg(F.sum("stats").alias("stats"), F.sum("ledger").alias("ledger"))
              .filter((F.col("stats") != 0) | (F.col("ledger") != 0))
              .withColumn("diff", F.col("stats") - F.col("ledger")))
    line = Window.partitionBy("company", "account_class").orderBy("period")
    so_far = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = months.withColumn("closing", F.sum("diff").over(so_far))
    x = x.withColumn("opening", F.col("closing") - F.col("diff"))
    state = (F.when(F.abs("closing") >= s.match_abs, "open").when(F.abs("opening") >= s.match_abs, "cleared")
             .otherwise("even"))
    x = x.withColumn("state", state).withColumn("run", F.count_if(F.col("state") != "open").over(so_far))
    run = Window.partitionBy("company", "account_class", "run")
    since = F.min(F.when(F.col("state") == "open", F.col("period"))).over(run)
    return x.select("company", "account_class", "period", *[round2(F.col(c)).alias(c) for c in (
        "stats", "ledger", "opening", "diff", "closing")], "state",
        F.when(F.col("state") == "open", since).alias("open_since"))


def statement_only_figures(statements: DataFrame, commissions: DataFrame) -> DataFrame:
    """Income per month of companies that no sales file of their own reports, in the form of merged commissions.

    `statements` are the amounts read from statements, `commissions` those of all files.  Statements carry no ceded
    commission, so that is 0.
    """
    with_files = (commissions.filter(F.col("priority") == 1)
                  .join(statements.select("file_id").distinct(), "file_id", "left_anti").select("company").distinct())
    return (statements.join(with_files, "company", "left_anti").groupBy("company", "period")
            .agg(F.sum("income").cast("decimal(18,2)").alias("income"))
            .select("company", "period", "income", F.lit(0).cast("decimal(18,2)").alias("ceded"),
                    F.lit(0).cast("bigint").alias("n_receipts")))


def compare_readings(before: DataFrame, after: DataFrame, s: Settings) -> DataFrame:
    """Items of a close before and after more of its amounts were read (both as given by `compared`)."""
    key = ["company", "period", "account_class"]
    none = (F.col("stats") == 0) & (F.col("ledger") == 0)
    old = before.select(*key, F.col("stats").alias("stats_before"), F.when(none, 0).otherwise(F.col("diff"))
                        .alias("diff_before"), F.when(~none, F.col("status")).alias("status_before"))
    j = after.join(old, key).filter(~((F.col("stats_before") == 0) & none))
    return j.select(*key, *[round2(F.col(c)).alias(c) for c in ("ledger", "stats_before", "diff_before")],
                    "status_before", round2(F.col("stats")).alias("stats"), round2(F.col("diff")).alias("diff"), "status",
                    (F.coalesce(F.col("status_before").isin("warning", "mismatch"), F.lit(False))
                     & (F.col("status") == "match")).alias("explained"))


def restated(before: DataFrame, after: DataFrame, posted: DataFrame) -> DataFrame:
    """Items whose ledger changed when the balances `posted` were added (`before`, `after`: as given by `compared`)."""
    key = ["company", "period", "account_class"]
    status = F.when((F.col("stats") != 0) | (F.col("ledger") != 0), F.col("status"))
    old = before.select(*key, F.col("ledger").alias("ledger_before"), F.col("diff").alias("diff_before"),
                        status.alias("status_before"))
    n = posted.groupBy("company", "period", F.substring("account", 1, 3).alias("account_class")).agg(
        F.count(F.lit(1)).alias("n_updates"))
    j = (after.withColumn("status", status).join(old, key).filter(F.col("ledger") != F.col("ledger_before"))
         .join(n, key))
    money = lambda c: round2(F.col(c)).alias(c)
    return j.select(*key, money("stats"), money("ledger_before"), money("diff_before"), "status_before",
                    money("ledger"), money("diff"), "status", "n_updates",
                    (~F.col("status").eqNullSafe(F.col("status_before"))).alias("regraded"))

"""Audit checks over the result tables of a close and of a validation run.

Each check is an aggregate or join over a result table and yields rows of
(suite, check, subject, status, n, examples, detail) with status 'pass',
'warning' or 'error'.  Suites: integrity, company_mapping, numerical, periods,
error_detection, corrections, reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closewise.functions.frames import side_by_side, union_all
from closewise.operators.routing import SALES_LAYOUTS, STATEMENT, _substrings
from closewise.settings import Settings

CHECK_COLUMNS = ["suite", "check", "subject", "status", "n", "examples"]


def _row(df: DataFrame, suite: str, check: str, status: Column, n: Column, examples: Column | None = None,
         subject: Column | None = None, detail: Column | None = None) -> DataFrame:
    return df.select(F.lit(suite).alias("suite"), F.lit(check).alias("check"),
                     (subject if subject is not None else F.lit(None)).cast("string").alias("subject"),
                     status.alias("status"), n.cast("bigint").alias("n"),
                     (examples if examples is not None else F.array()).cast("array<string>").alias("examples"),
                     (detail if detail is not None else F.lit("")).cast("string").alias("detail"))


def _ids_text(c: str) -> Column:
    return F.transform(F.array_sort(F.collect_list(c)), lambda x: x.cast("string"))


def _lowest(df: DataFrame, column: str, k: int) -> DataFrame:
    """One row: the k lowest values of `column` as ex; no task gathers more than k."""
    return df.select(column).filter(F.col(column).isNotNull()).orderBy(column).limit(k).agg(_ids_text(column).alias("ex"))


def _counted(df: DataFrame, column: str, k: int) -> DataFrame:
    return side_by_side(df.agg(F.count(F.lit(1)).alias("n")), _lowest(df, column, k))


def _status(bad: Column, level: str) -> Column:
    return F.when(bad, F.lit(level)).otherwise(F.lit("pass"))


# ---- reconciliation ---------------------------------------------------------

def failed_sources(manifest: DataFrame) -> DataFrame:
    sales = manifest.filter(F.col("layout").isin(*SALES_LAYOUTS, STATEMENT))
    failed = F.col("status").isin("unreadable", "no_sheet")
    a = sales.agg(F.count_if(failed).alias("n"), _ids_text(F.when(failed, F.col("file_id"))).alias("ex"))
    return _row(a, "integrity", "failed_sources", _status(F.col("n") > 0, "error"), F.col("n"), F.col("ex"),
                detail=F.format_string("%d sales files could not be read", F.col("n")))


def empty_sources(manifest: DataFrame, commissions: DataFrame, periods: Column, limit: int) -> DataFrame:
    """`manifest` is the reconcile manifest with file names, `commissions` the sums of each file."""
    cand = (manifest.filter((F.col("layout").isNull() | ~F.col("layout").isin("ledger", "skip"))
                            & ~F.col("status").isin("unreadable", "no_sheet"))
            .filter(~F.lower("file_name").endswith(".pdf")).select("file_id"))
    filled = (commissions.filter((F.col("n_receipts") > 0) & F.array_contains(periods, F.col("period")))
              .select("file_id").distinct())
    empty = cand.join(filled, "file_id", "left_anti")
    a = empty.agg(F.count(F.lit(1)).alias("n"), _ids_text("file_id").alias("ex"))
    return _row(a, "integrity", "empty_sources", _status(F.col("n") > limit, "warning"), F.col("n"), F.col("ex"),
                detail=F.format_string("%d sales files gave no receipts for the close", F.col("n")))


def has_items(items: DataFrame) -> DataFrame:
    a = items.agg(F.count(F.lit(1)).alias("n"))
    return _row(a, "integrity", "has_items", _status(F.col("n") == 0, "error"), F.col("n"),
                detail=F.format_string("%d reconciliation items", F.col("n")))


def no_ledger(items: DataFrame) -> DataFrame:
    cos = items.filter((F.col("ledger") == 0) & (F.col("stats") > 0)).select("company").distinct()
    a = _counted(cos, "company", 5)
    return _row(a, "company_mapping", "no_ledger", F.lit("pass"), F.col("n"), F.col("ex"),
                detail=F.format_string("%d companies with statistics but no ledger balance", F.col("n")))


def ledger_only(items: DataFrame, ledger_cos: DataFrame) -> DataFrame:
    rec = items.select("company").distinct()
    only = ledger_cos.join(rec, "company", "left_anti")
    a = side_by_side(ledger_cos.agg(F.count(F.lit(1)).alias("n_l")), rec.agg(F.count(F.lit(1)).alias("n_r")),
                     _lowest(only, "company", 5))
    n = F.greatest(F.col("n_l") - F.col("n_r"), F.lit(0))
    return _row(a, "company_mapping", "ledger_only", F.lit("pass"), n, F.coalesce("ex", F.array()),
                detail=F.format_string("%d ledger companies without reconciled statistics", n))


def company_key(name: Column) -> Column:
    k = F.regexp_replace(F.lower(name), "[,.]", "")
    return F.replace(F.replace(k, F.lit(" s l"), F.lit("")), F.lit(" s a"), F.lit(""))


def similar_companies(items: DataFrame) -> DataFrame:
    """Name pairs whose keys (over 10 characters) contain one another.

    Exact equi-join: each key is matched against the substrings of every other
    key that have its length, so only true containments are ever produced.
    """
    names = items.select("company").distinct().select("company", company_key(F.col("company")).alias("key")) \
        .filter(F.length("key") > 10)
    lengths = sorted(r[0] for r in names.select(F.length("key")).distinct().collect())
    grams = names.select(F.col("company").alias("a"), F.explode_outer(_substrings(F.col("key"), lengths)).alias("key"))
    inner = names.select(F.col("company").alias("b"), "key")
    pairs = (grams.join(inner, "key").filter(F.col("a") != F.col("b"))
             .select(F.least("a", "b").alias("x"), F.greatest("a", "b").alias("y")).distinct())
    a = pairs.agg(F.count(F.lit(1)).alias("n"),
                  F.array_sort(F.collect_list(F.concat_ws(" | ", "x", "y"))).alias("ex"))
    return _row(a, "company_mapping", "similar_companies", _status(F.col("n") > 0, "warning"), F.col("n"),
                F.col("ex"), detail=F.format_string("%d pairs of similar company names", F.col("n")))


def pct_consistency(items: DataFrame) -> DataFrame:
    expected = F.round(F.try_divide(F.col("diff") * 100, F.col("ledger")), 1).cast("double")
    bad = (F.col("ledger") != 0) & (F.abs(expected - F.col("pct")) > 0.2)
    a = items.agg(F.count_if(bad).alias("n"), _ids_text(F.when(bad, F.col("id"))).alias("ex"))
    return _row(a, "numerical", "pct", _status(F.col("n") > 0, "error"), F.col("n"), F.col("ex"),
                detail=F.format_string("%d items whose percentage disagrees with their amounts", F.col("n")))


def status_consistency(items: DataFrame, s: Settings) -> DataFrame:
    st = F.lower(F.trim("status"))
    d = F.abs("diff")
    bad = (((d < s.match_abs) & (st != "match"))
           | ((d >= s.match_abs) & (F.abs("pct") < s.warning_pct) & ~st.isin("warning", "match")))
    a = items.agg(F.count_if(bad).alias("n"), _ids_text(F.when(bad, F.col("id"))).alias("ex"))
    return _row(a, "numerical", "status", _status(F.col("n") > 0, "warning"), F.col("n"), F.col("ex"),
                detail=F.format_string("%d items whose status disagrees with their difference", F.col("n")))


def outliers(items: DataFrame, s: Settings) -> DataFrame:
    bad = (F.abs("stats") > s.outlier_abs) | (F.abs("ledger") > s.outlier_abs)
    a = _counted(items.filter(bad), "id", 3)
    return _row(a, "numerical", "outliers", _status(F.col("n") > 0, "warning"), F.col("n"), F.col("ex"),
                detail=F.format_string("%d items with implausibly large amounts", F.col("n")))


def control_total(items: DataFrame, summary: DataFrame, s: Settings) -> DataFrame:
    summed = items.agg(F.coalesce(F.sum(F.when(F.col("account_class") == s.income_class, F.col("stats"))),
                                  F.lit(0)).alias("summed"))
    a = side_by_side(summary.select(F.col("stats_705").alias("reported")), summed)
    bad = F.abs(F.col("reported") - F.col("summed")) > 1
    return _row(a, "numerical", "control_total", _status(bad, "error"), F.when(bad, 1).otherwise(0),
                detail=F.format_string("reported 705 total %s, items sum %s", F.col("reported").cast("string"),
                                       F.col("summed").cast("string")))


def periods(items: DataFrame, expected: Column) -> DataFrame:
    found = items.agg(F.coalesce(F.collect_set("period"), F.array().cast("array<date>")).alias("found"))
    missing = F.array_sort(F.array_except(expected, F.col("found")))
    extra = F.array_sort(F.array_except(F.col("found"), expected))
    as_text = lambda a: F.transform(a, lambda d: F.date_format(d, "yyyy-MM-dd"))
    miss = _row(found, "periods", "periods_missing", _status(F.size(missing) > 0, "error"), F.size(missing),
                as_text(missing), detail=F.concat(F.lit("missing months: "), F.array_join(as_text(missing), ", ")))
    ext = _row(found.filter(F.size(extra) > 0), "periods", "periods_extra", F.lit("warning"), F.size(extra),
               as_text(extra), detail=F.concat(F.lit("unexpected months: "), F.array_join(as_text(extra), ", ")))
    return miss.unionByName(ext)


def company_periods(items: DataFrame, expected: Column) -> DataFrame:
    per = items.groupBy("company").agg(F.array_sort(F.collect_set("period")).alias("ps"))
    a = side_by_side(per.agg(F.coalesce(F.bool_and(F.col("ps") == F.array_sort(expected)), F.lit(True)).alias("all_exact")),
                     _counted(per.filter(F.size("ps") == 1), "company", 5).withColumnRenamed("n", "n_single"))
    ok = _row(a.filter("all_exact"), "periods", "company_periods", F.lit("pass"), F.lit(0),
              detail=F.lit("every company covers the expected months"))
    warn = _row(a.filter(~F.col("all_exact") & (F.col("n_single") > 0)), "periods", "company_periods",
                F.lit("warning"), F.col("n_single"), F.col("ex"),
                detail=F.format_string("%d companies appear in a single month", F.col("n_single")))
    return ok.unionByName(warn)


# ---- validation, repair and notices -------------------------------------------

def failed_validation(receipt_files: DataFrame) -> DataFrame:
    bad = F.col("status") != "ok"
    a = receipt_files.agg(F.count_if(bad).alias("n"), _ids_text(F.when(bad, F.col("file_id"))).alias("ex"))
    return _row(a, "integrity", "failed_validation", _status(F.col("n") > 0, "error"), F.col("n"), F.col("ex"),
                detail=F.format_string("%d receipt files could not be validated", F.col("n")))


def record_volume(scorecard: DataFrame, s: Settings) -> DataFrame:
    flagged = scorecard.filter(F.col("n_rows") < s.small_file_rows)
    rows = _row(flagged, "integrity", "record_volume",
                F.when(F.col("n_rows") == 0, "error").otherwise("warning"), F.col("n_rows"),
                subject=F.col("file_id").cast("string"),
                detail=F.format_string("file %d has %d receipts", F.col("file_id"), F.col("n_rows")))
    a = side_by_side(scorecard.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("total")),
                     flagged.agg(F.count(F.lit(1)).alias("n_flagged")))
    ok = _row(a.filter(F.col("n_flagged") == 0), "integrity", "record_volume", F.lit("pass"), F.col("total"),
              detail=F.format_string("%d receipts in readable files", F.col("total")))
    return rows.unionByName(ok)


def finding_totals(batch: DataFrame, scorecard: DataFrame) -> DataFrame:
    sums = scorecard.agg(F.coalesce(F.sum("n_errors"), F.lit(0)).alias("se"),
                         F.coalesce(F.sum("n_warnings"), F.lit(0)).alias("sw"))
    a = side_by_side(batch.select(F.col("n_errors").alias("be"), F.col("n_warnings").alias("bw")), sums)
    ge, gw = F.abs(F.col("be") - F.col("se")), F.abs(F.col("bw") - F.col("sw"))
    e = _row(a, "numerical", "error_totals", _status(ge != 0, "error"), ge,
             detail=F.format_string("batch errors %d, per-file sum %d", F.col("be"), F.col("se")))
    w = _row(a, "numerical", "warning_totals", _status(gw != 0, "warning"), gw,
             detail=F.format_string("batch warnings %d, per-file sum %d", F.col("bw"), F.col("sw")))
    return e.unionByName(w)


def rule_coverage(findings: DataFrame, s: Settings) -> DataFrame:
    fired = findings.select("rule").distinct()
    each = _row(fired, "error_detection", "rule_fired", F.lit("pass"), F.lit(1),
                subject=F.col("rule").cast("string"), detail=F.format_string("rule %d fired", F.col("rule")))
    cat = F.sequence(F.lit(1), F.lit(s.catalogue_size))
    a = fired.agg(F.coalesce(F.collect_set("rule"), F.array().cast("array<int>")).alias("fired"))
    not_fired = F.array_except(cat, F.col("fired"))
    rest = _row(a.filter(F.size(not_fired) > 0), "error_detection", "rules_not_fired", F.lit("pass"),
                F.size(not_fired), F.transform(F.array_sort(not_fired), lambda x: x.cast("string")),
                detail=F.concat(F.lit("rules not fired: "), F.array_join(F.array_sort(not_fired), ", ")))
    n = F.size("fired")
    cov = _row(a, "error_detection", "rule_coverage", _status(~(n * 100 > s.coverage_pct * s.catalogue_size),
                                                              "warning"), n,
               detail=F.format_string("%d of %d catalogue rules fired", n, F.lit(s.catalogue_size)))
    return union_all([each, rest, cov])


def correction_volume(scorecard: DataFrame, repair_summary: DataFrame) -> DataFrame:
    applied = (repair_summary.filter(F.col("outcome") == "applied").groupBy("file_id")
               .agg(F.sum("n").alias("applied")))
    j = scorecard.filter(F.col("n_rows") > 0).join(applied, "file_id")
    big = j.filter(F.col("applied") > 2 * F.col("n_rows"))
    return _row(big, "corrections", "correction_volume", F.lit("warning"), F.col("applied"),
                subject=F.col("file_id").cast("string"),
                detail=F.format_string("file %d: %d corrections for %d receipts", F.col("file_id"),
                                       F.col("applied"), F.col("n_rows")))


def rows_preserved(scorecard: DataFrame, repaired_counts: DataFrame, volume: DataFrame) -> DataFrame:
    j = (scorecard.filter(F.col("n_rows") > 0).select("file_id", "n_rows")
         .join(repaired_counts.select("file_id", F.col("n_rows").alias("after")), "file_id", "left")
         .withColumn("after", F.coalesce("after", F.lit(0))))
    rows = _row(j, "corrections", "rows_preserved", _status(F.col("after") != F.col("n_rows"), "error"),
                F.col("after"), subject=F.col("file_id").cast("string"),
                detail=F.format_string("file %d: %d receipts before repair, %d after", F.col("file_id"),
                                       F.col("n_rows"), F.col("after")))
    a = side_by_side(j.agg(F.count(F.lit(1)).alias("nq")), volume.agg(F.count(F.lit(1)).alias("nv")))
    ok = _row(a.filter((F.col("nq") == 0) & (F.col("nv") == 0)), "corrections", "rows_preserved", F.lit("pass"),
              F.lit(0), detail=F.lit("no repaired files"))
    return rows.unionByName(ok)


def notice_coverage(needing: DataFrame, notices: DataFrame) -> DataFrame:
    covered = notices.filter("has_issues").select("broker").distinct()
    gap = needing.select("broker").distinct().join(covered, "broker", "left_anti")
    a = _counted(gap, "broker", 5)
    return _row(a, "reports", "notice_coverage", _status(F.col("n") > 0, "warning"), F.col("n"), F.col("ex"),
                detail=F.format_string("%d brokers needing action got no notice", F.col("n")))


def notice_content(notices: DataFrame) -> DataFrame:
    issued = notices.filter("has_issues")
    blank = F.coalesce(F.trim("body"), F.lit("")) == ""
    a = issued.agg(F.count_if(blank).alias("n"))
    body = _row(a, "reports", "notice_body", _status(F.col("n") > 0, "error"), F.col("n"),
                detail=F.format_string("%d notices with an empty body", F.col("n")))
    short = issued.filter((F.length("subject") > 0) & (F.length("subject") < 10))
    subj = _row(short, "reports", "notice_subject", F.lit("warning"), F.lit(1),
                subject=F.col("file_id").cast("string"),
                detail=F.format_string("notice of file %d has a short subject", F.col("file_id")))
    ok = _row(short.agg(F.count(F.lit(1)).alias("k")).filter(F.col("k") == 0), "reports", "notice_subject",
              F.lit("pass"), F.lit(0), detail=F.lit("all subjects are meaningful"))
    return union_all([body, subj, ok])


# ---- roll-ups -------------------------------------------------------------------

def verdict(checks: DataFrame) -> DataFrame:
    a = checks.agg(F.count(F.lit(1)).alias("n_checks"), F.count_if(F.col("status") == "pass").alias("n_pass"),
                   F.count_if(F.col("status") == "warning").alias("n_warning"),
                   F.count_if(F.col("status") == "error").alias("n_error"))
    v = F.when(F.col("n_error") > 0, "fail").when(F.col("n_warning") > 0, "warning").otherwise("pass")
    conf = F.when(F.col("n_error") > 0, "low").when(F.col("n_warning") > 0, "medium").otherwise("high")
    pct = F.round(F.col("n_pass").cast("decimal(20,0)") * 100 / F.greatest("n_checks", F.lit(1)), 1).cast("double")
    return a.select(v.alias("verdict"), conf.alias("confidence"), *[F.col(c).cast("bigint") for c in
                                                                    ("n_checks", "n_pass", "n_warning", "n_error")],
                    pct.alias("pct_passed"))


def suite_summary(checks: DataFrame) -> DataFrame:
    return checks.groupBy("suite").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_checks"),
        F.count_if(F.col("status") == "pass").cast("bigint").alias("n_pass"),
        F.count_if(F.col("status") == "warning").cast("bigint").alias("n_warning"),
        F.count_if(F.col("status") == "error").cast("bigint").alias("n_error"))


def digest(checks: DataFrame) -> DataFrame:
    summ = suite_summary(checks)
    bad = (checks.filter(F.col("status") != "pass")
           .select("suite", "check", "subject", "status",
                   F.concat(F.lit("["), F.upper("status"), F.lit("] "), F.substring("detail", 1, 80)).alias("text")))
    ok = (summ.filter(F.col("n_pass") == F.col("n_checks"))
          .select("suite", F.lit(None).cast("string").alias("check"), F.lit(None).cast("string").alias("subject"),
                  F.lit("pass").alias("status"), F.format_string("%d/%d", "n_pass", "n_checks").alias("text")))
    return bad.unionByName(ok)

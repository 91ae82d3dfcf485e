"""Audit checks fire on tampered results and pass on consistent ones."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from closewise.operators import audit as A
from closewise.settings import Settings

JAN, FEB = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
SCHEMA = ("id long, company string, period date, account_class string, stats decimal(18,2), "
          "ledger decimal(18,2), diff decimal(18,2), pct double, status string")


def _items(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _good(spark):
    return _items(spark, [
        (1, "Alfa", JAN, "705", Decimal("100.00"), Decimal("100.00"), Decimal("0.00"), 0.0, "match"),
        (2, "Alfa", FEB, "705", Decimal("104.00"), Decimal("100.00"), Decimal("4.00"), 4.0, "match"),
        (3, "Beta", JAN, "705", Decimal("120.00"), Decimal("100.00"), Decimal("20.00"), 20.0, "mismatch"),
        (4, "Beta", FEB, "705", Decimal("50.00"), Decimal("0.00"), Decimal("50.00"), 100.0, "mismatch"),
    ])


def test_consistent_items_pass(spark):
    s = Settings()
    it = _good(spark)
    assert A.pct_consistency(it).first().status == "pass"
    assert A.status_consistency(it, s).first().status == "pass"
    assert A.outliers(it, s).first().status == "pass"
    periods = F.array(F.lit(JAN), F.lit(FEB))
    assert [r.status for r in A.periods(it, periods).collect()] == ["pass"]
    assert [r.status for r in A.company_periods(it, periods).collect()] == ["pass"]


def test_tampered_items_fail(spark):
    s = Settings()
    bad = _items(spark, [
        (1, "Alfa", JAN, "705", Decimal("100.00"), Decimal("100.00"), Decimal("0.00"), 3.0, "mismatch"),
        (2, "Alfa", dt.date(2025, 12, 1), "705", Decimal("2e7"), Decimal("100.00"), Decimal("19999900.00"),
         19999900.0, "mismatch"),
        (3, "Beta", JAN, "705", Decimal("120.00"), Decimal("100.00"), Decimal("20.00"), 2.0, "other"),
    ])
    assert A.pct_consistency(bad).first().status == "error"
    st = A.status_consistency(bad, s).first()
    assert st.status == "warning" and st.examples == ["1", "3"]
    assert A.outliers(bad, s).first().examples == ["2"]
    periods = {r.check: r for r in A.periods(bad, F.array(F.lit(JAN), F.lit(FEB))).collect()}
    assert periods["periods_missing"].status == "error" and periods["periods_missing"].examples == ["2026-02-01"]
    assert periods["periods_extra"].examples == ["2025-12-01"]
    summary = spark.createDataFrame([(Decimal("999.00"),)], "stats_705 decimal(18,2)")
    assert A.control_total(bad, summary, s).first().status == "error"


def test_verdict_levels(spark):
    checks = spark.createDataFrame([("x", "a", None, "pass", 0, [], ""), ("x", "b", None, "warning", 1, [], "w"),
                                    ("y", "c", None, "error", 1, [], "e")],
                                   "suite string, check string, subject string, status string, n long, "
                                   "examples array<string>, detail string")
    v = A.verdict(checks).first()
    assert (v.verdict, v.confidence, v.n_checks, v.pct_passed) == ("fail", "low", 3, 33.3)
    v2 = A.verdict(checks.filter("status = 'pass'")).first()
    assert (v2.verdict, v2.confidence, v2.pct_passed) == ("pass", "high", 100.0)
    d = {(r.suite, r.check): r.text for r in A.digest(checks).collect()}
    assert d[("x", "b")].startswith("[WARNING] ") and d[("y", "c")].startswith("[ERROR] ")


def test_examples_are_the_lowest_of_all(spark):
    items = spark.createDataFrame([(n, f"C{n:02d}", 5e9 if n > 2 else 1.0, 0.0) for n in range(12, 0, -1)],
                                  "id bigint, company string, stats double, ledger double")
    far, alone = A.outliers(items, Settings()).first(), A.no_ledger(items).first()
    assert (far.n, far.examples, far.status) == (10, ["3", "4", "5"], "warning")
    assert (alone.n, alone.examples) == (12, ["C01", "C02", "C03", "C04", "C05"])
    none = A.outliers(items.filter("id < 3"), Settings()).first()
    assert (none.n, none.examples, none.status) == (0, [], "pass")


def _only(df):
    """Status, number and examples of the single row of a check."""
    (r,) = df.collect()
    return r.status, r.n, r.examples


def _manifest(spark, *rows):
    return spark.createDataFrame(rows, "file_id long, layout string, status string, file_name string")


def test_sales_files_that_could_not_be_read(spark):
    rows = [(1, "L2", "ok", "a.xlsx"), (2, "L3", "unreadable", "b.xlsx"), (3, "statement", "unreadable", "c.pdf"),
            (10, "L1", "no_sheet", "d.xlsx"), (4, "ledger", "unreadable", "e.xlsx"), (5, None, "unrouted", "f.xlsx")]
    assert _only(A.failed_sources(_manifest(spark, *rows))) == ("error", 3, ["2", "3", "10"])
    assert _only(A.failed_sources(_manifest(spark, rows[0]))) == ("pass", 0, [])


def test_sales_files_without_receipts_for_the_close(spark):
    files = _manifest(spark, (1, "L2", "ok", "a.xlsx"), (2, "L2", "ok", "b.xlsx"), (3, "L2", "ok", "c.xlsx"),
                      (4, None, "unrouted", "d.xlsx"), (5, "statement", "ok", "e.PDF"), (6, "ledger", "ok", "f.xlsx"),
                      (7, "L2", "unreadable", "g.xlsx"), (8, "skip", "skipped", "h.xlsx"))
    sums = spark.createDataFrame([(1, JAN, 5), (2, dt.date(2025, 12, 1), 5), (3, FEB, 0)], "file_id long, period date, n_receipts long")
    close = F.array(F.lit(JAN), F.lit(FEB))
    assert _only(A.empty_sources(files, sums, close, 3)) == ("pass", 3, ["2", "3", "4"])
    assert _only(A.empty_sources(files, sums, close, 2)) == ("warning", 3, ["2", "3", "4"])


def test_items_exist(spark):
    assert _only(A.has_items(_good(spark))) == ("pass", 4, [])
    assert _only(A.has_items(_good(spark).limit(0))) == ("error", 0, [])


def test_ledger_companies_without_statistics(spark):
    ledger = spark.createDataFrame([("Alfa",), ("Beta",), ("Delta",), ("Casa",)], "company string")
    assert _only(A.ledger_only(_good(spark), ledger)) == ("pass", 2, ["Casa", "Delta"])
    assert _only(A.ledger_only(_good(spark), ledger.limit(0))) == ("pass", 0, [])


def test_companies_in_a_single_month(spark):
    close = F.array(F.lit(JAN), F.lit(FEB))
    one = _good(spark).filter("id <> 4")
    assert _only(A.company_periods(one, close)) == ("warning", 1, ["Beta"])
    more = one.withColumn("company", F.explode(F.array(*[F.concat("company", F.lit(str(i))) for i in range(6)])))
    assert _only(A.company_periods(more, close)) == ("warning", 6, ["Beta0", "Beta1", "Beta2", "Beta3", "Beta4"])
    assert _only(A.company_periods(one.limit(0), close)) == ("pass", 0, [])


def test_receipt_files_that_could_not_be_validated(spark):
    files = _manifest(spark, (1, "receipt", "ok", "a"), (2, "receipt", "no_sheet", "b"))
    assert _only(A.failed_validation(files)) == ("error", 1, ["2"])
    assert _only(A.failed_validation(files.filter("file_id = 1"))) == ("pass", 0, [])


def _cards(spark, *rows):
    return spark.createDataFrame(rows, "file_id long, n_rows long, n_errors long, n_warnings long")


def test_small_receipt_files(spark):
    got = A.record_volume(_cards(spark, (1, 0, 0, 0), (2, 9, 0, 0), (3, 10, 0, 0)), Settings()).collect()
    assert sorted((r.subject, r.status, r.n) for r in got) == [("1", "error", 0), ("2", "warning", 9)]
    assert _only(A.record_volume(_cards(spark, (3, 10, 0, 0), (4, 30, 0, 0)), Settings())) == ("pass", 40, [])


def test_finding_totals(spark):
    cards = _cards(spark, (1, 10, 2, 1), (2, 10, 3, 4))
    totals = lambda e, w: {r.check: (r.status, r.n) for r in A.finding_totals(
        spark.createDataFrame([(e, w)], "n_errors long, n_warnings long"), cards).collect()}
    assert totals(5, 5) == {"error_totals": ("pass", 0), "warning_totals": ("pass", 0)}
    assert totals(3, 6) == {"error_totals": ("error", 2), "warning_totals": ("warning", 1)}


def test_rule_coverage_needs_more_than_its_share(spark):
    def checks(*rules):
        fired = spark.createDataFrame([(r,) for r in (*rules, *rules)], "rule int")
        rows = A.rule_coverage(fired, Settings()).collect()
        return [int(r.subject) for r in rows if r.check == "rule_fired"], {r.check: r for r in rows if r.check != "rule_fired"}
    fired, rest = checks(*range(1, 14))
    assert sorted(fired) == list(range(1, 14)) and rest["rule_coverage"].status == "pass"
    assert rest["rules_not_fired"].examples == [str(r) for r in range(14, 21)]
    assert checks(*range(1, 13))[1]["rule_coverage"].status == "warning"        # 12 of 20 are just the share
    assert "rules_not_fired" not in checks(*range(1, 21))[1]


def test_repairs_keep_rows_and_stay_few(spark):
    cards = _cards(spark, (1, 10, 0, 0), (2, 10, 0, 0), (3, 0, 0, 0), (4, 5, 0, 0))
    applied = spark.createDataFrame([(1, "applied", 15), (1, "applied", 6), (2, "applied", 20), (2, "remaining", 9), (3, "applied", 1)],
                                    "file_id long, outcome string, n long")
    volume = A.correction_volume(cards, applied)
    assert [(r.subject, r.status, r.n) for r in volume.collect()] == [("1", "warning", 21)]
    after = spark.createDataFrame([(1, 10), (2, 9)], "file_id long, n_rows long")
    kept = {r.subject: (r.status, r.n) for r in A.rows_preserved(cards, after, volume).collect()}
    assert kept == {"1": ("pass", 10), "2": ("error", 9), "4": ("error", 0)}
    assert _only(A.rows_preserved(cards.filter("n_rows = 0"), after, volume.limit(0))) == ("pass", 0, [])


def test_notices_reach_every_broker_and_say_something(spark):
    notices = spark.createDataFrame([(1, "Alfa", True, "Incidencias en su fichero", "text"), (2, "Beta", False, "Todo", "text"),
                                     (3, "Alfa", True, "Aviso", " "), (4, "Casa", True, "", None)],
                                    "file_id long, broker string, has_issues boolean, subject string, body string")
    needing = spark.createDataFrame([("Alfa",), ("Beta",), ("Beta",)], "broker string")
    assert _only(A.notice_coverage(needing, notices)) == ("warning", 1, ["Beta"])
    assert _only(A.notice_coverage(needing.filter("broker = 'Alfa'"), notices)) == ("pass", 0, [])
    found = sorted((r.check, r.subject, r.status, r.n) for r in A.notice_content(notices).collect())
    assert found == [("notice_body", None, "error", 2), ("notice_subject", "3", "warning", 1)]
    clean = A.notice_content(notices.filter("file_id < 3")).collect()
    assert sorted((r.check, r.status, r.n) for r in clean) == [("notice_body", "pass", 0), ("notice_subject", "pass", 0)]


def test_suites_are_counted(spark):
    checks = spark.createDataFrame([("x", "pass"), ("x", "warning"), ("x", "error"), ("x", "pass"), ("y", "pass")], "suite string, status string")
    assert sorted(map(tuple, A.suite_summary(checks).collect())) == [("x", 4, 2, 1, 1), ("y", 1, 1, 0, 0)]

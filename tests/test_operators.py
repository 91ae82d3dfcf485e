"""Operators on small hand-built tables, including odd rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from closewise.operators import audit as A
from closewise.operators import reconcile as R
from closewise.operators import routing
from closewise.settings import Settings

JAN, FEB = dt.date(2026, 1, 1), dt.date(2026, 2, 1)


def test_route_takes_lowest_rule_order_and_ignores_case(spark):
    inbox = spark.createDataFrame(
        [(1, "acme_recibos_ene26.xlsx"), (2, "OTHER.xlsx"), (3, "ACME_SALDOS.xlsx")], "file_id long, file_name string")
    rules = spark.createDataFrame([
        (5, "validate", "ACME", "receipt", 7, "Data", 0, False),
        (1, "validate", "SALDOS", "skip", None, None, None, False),
        (9, "validate", "RECIBOS", "receipt", 8, None, 0, True),
        (9, "validate", "RECIBOS", "receipt", 8, None, 0, True),  # a repeated rule row
    ], "rule_order long, pipeline string, pattern string, layout string, company_id long, sheet string, "
       "header_row int, first_sheet_fallback boolean")
    got = {r.file_id: r for r in routing.route_files(inbox, rules).collect()}
    assert got[1].rule_order == 5 and got[1].company_id == 7
    assert got[3].layout == "skip"
    assert 2 not in got


def test_manifest_statuses(spark):
    inbox = spark.createDataFrame([
        (1, "a", ["Data"]), (2, "b", None), (3, "c", ["Other"]), (4, "d", ["Other", "More"]), (5, "e", None),
    ], "file_id long, file_name string, sheet_names array<string>")
    routes = spark.createDataFrame([
        (1, "validate", 1, "receipt", None, "Data", 0, False),
        (2, "validate", 1, "receipt", None, "Data", 0, False),
        (3, "validate", 1, "receipt", None, "Data", 0, False),
        (4, "validate", 1, "receipt", None, "Data", 2, True),
        (5, "validate", 1, "statement", None, None, None, False),
    ], "file_id long, pipeline string, rule_order long, layout string, company_id long, sheet string, "
       "header_row int, first_sheet_fallback boolean")
    counts = spark.createDataFrame([], "file_id long, n_lines long")
    m = {r.file_id: r for r in routing.manifest(inbox, routes, counts).filter("pipeline = 'validate'").collect()}
    assert m[1].status == "ok" and m[1].sheet == "Data"
    assert m[2].status == "unreadable"
    assert m[3].status == "no_sheet" and m[3].sheet is None
    assert m[4].status == "ok" and m[4].sheet == "Other" and m[4].header_row == 2
    assert m[5].status == "unreadable"


def _items(spark, rows):
    merged = spark.createDataFrame(
        [(c, p, Decimal(i), Decimal(0), 3, 1) for c, p, i, _ in rows],
        "company string, period date, income decimal(18,2), ceded decimal(18,2), n_receipts long, n_files long")
    ledger = spark.createDataFrame(
        [(c, p, "705", Decimal(-l), {"705000": Decimal(-l)}, 1) for c, p, _, l in rows if l is not None],
        "company string, period date, account_class string, total decimal(18,4), "
        "detail map<string,decimal(18,4)>, n_lines long")
    return R.items(R.raw_items(merged, ledger, Settings()), Settings())


def test_grading_boundaries(spark):
    rows = [("a", JAN, "109.99", 100), ("b", JAN, "1050", 1000), ("c", JAN, "1049.99", 1000),
            ("d", JAN, "1200", 1000), ("e", JAN, "1199.99", 1000), ("f", JAN, "50", None)]
    it = {(r.company, r.account_class): r for r in _items(spark, rows).collect()}
    assert (it[("a", "705")].status, it[("a", "705")].severity) == ("match", "ok")
    assert (it[("b", "705")].status, it[("b", "705")].severity) == ("mismatch", "medium")
    assert (it[("c", "705")].status, it[("c", "705")].severity) == ("warning", "low")
    assert (it[("d", "705")].status, it[("d", "705")].severity) == ("mismatch", "high")
    assert it[("e", "705")].severity == "medium"
    f = it[("f", "705")]
    assert f.ledger == 0 and f.pct == 100.0 and f.reason == "no_ledger" and f.severity == "high"
    # 623 items are zero on both sides and dropped
    assert ("a", "623") not in it
    ids = sorted(r.id for r in it.values())
    assert ids == list(range(1, len(ids) + 1))


def test_precedence_keeps_ties(spark):
    rows = [(1, 2, "x", JAN), (2, 1, "x", JAN), (3, 1, "x", JAN), (4, 2, "y", JAN), (5, 2, "y", JAN)]
    df = spark.createDataFrame([(f, p, c, d, Decimal(1), Decimal(0), 1) for f, p, c, d in rows],
                               "file_id long, priority int, company string, period date, income decimal(18,2), "
                               "ceded decimal(18,2), n_receipts long")
    kept = sorted(r.file_id for r in R.source_precedence(df).collect())
    assert kept == [2, 3, 4, 5]
    merged = {r.company: r for r in R.merged_commissions(R.source_precedence(df)).collect()}
    assert merged["x"].n_files == 2 and merged["y"].income == 2


def test_similar_companies_matches_brute_force(spark):
    # Made-up company names for the test.
    names = ["Alfa Mediacion Seguros, S.L.", "Alfa Mediacion Seguros", "Beta Correduria de Seguros S.A.",
             "Grupo Beta Correduria de Seguros S.A. Norte", "Gamma", "Delta Agencia Uno", "Delta Agencia Uno Dos",
             "Epsilon Brokers Internacional"]
    items = spark.createDataFrame([(n,) for n in names], "company string")
    got = A.similar_companies(items).collect()[0]

    def key(n):
        k = n.lower().replace(",", "").replace(".", "")
        return k.replace(" s l", "").replace(" s a", "")
    pairs = sorted(f"{min(a, b)} | {max(a, b)}" for i, a in enumerate(names) for b in names[i + 1:]
                   if len(key(a)) > 10 and len(key(b)) > 10 and (key(a) in key(b) or key(b) in key(a)))
    assert got.n == len(pairs) and got.examples == pairs


def test_ledger_totals_sum_repeated_accounts(spark):
    lines = spark.createDataFrame([
        ("A", JAN, "705000", Decimal("-10")), ("A", JAN, "705000", Decimal("-5")), ("A", JAN, "705001", Decimal("-1")),
        ("A", JAN, "70500", Decimal("-99")), ("A", JAN, "623000", Decimal("0")), ("A", JAN, "623000", None),
        ("A", JAN, "600000", Decimal("7")),
    ], "company string, period date, account string, period_balance decimal(18,4)")
    t = R.ledger_totals(lines, Settings()).collect()
    assert len(t) == 1
    assert t[0].total == Decimal("-16") and t[0].detail == {"705000": Decimal("-15"), "705001": Decimal("-1")}
    assert t[0].n_lines == 3

"""Jobs that follow up on a close, on small made-up tables with results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from closewise import Settings
from closewise.functions.text import fold
from closewise.operators import normalize as NR
from closewise.operators import proposals as PR
from closewise.operators import reconcile as R
from closewise.operators import remedies as RM
from closewise.operators import repair as RP
from closewise.operators import resends as RS
from closewise.operators import rules as DQ
from closewise.operators import sales as S
from closewise.operators import snapshots as SN
from closewise.operators.headers import RECEIPT_FIELDS
from closewise.sources import lookups as LK
from pyspark.sql import functions as F

JAN, FEB, MAR, APR = (dt.date(2026, m, 1) for m in (1, 2, 3, 4))


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_insurer_is_that_of_a_full_comparison(spark):
    catalogue = [("Seguros Soldini, S.A.", None), ("Aseguradora Basuba", "BASUBA"), ("Mutua Basubo", "BASUBO"),
                 ("Ñandú Vida", "ÑV"), ("Vida", "V")]
    names = ["basuba", "basubu", "basub", "asubab", "seguros soldini s.a", "seguros soldini", "", "v", "nv", "ñandu vida",
             "vidda", "adiv", "aseguradora basuba", "x" * 3000]
    got = {r.key: r.proposal for r in PR.nearest_insurers(
        spark.createDataFrame([(n,) for n in names], "key string"),
        spark.createDataFrame(catalogue, "insurer string, short_name string")).collect()}
    for name in names:
        near = sorted((edits(name, known.lower()), full, short) for full, short in catalogue
                      for known in (full, short) if known and edits(name, known.lower()) <= 2)
        assert got.get(name) == ((near[0][2] or near[0][1]) if near else None), name


def test_usual_line_counts_files_and_settles_ties(spark):
    lookup = spark.createDataFrame([
        (1, "Hogar", "B"), (1, "HOGAR ", "B"), (2, " hogar", "A"), (3, "Hogar", "A"), (4, "Hogar", None),
        (1, "Vida", "Z"), (2, "vida", "Y"), (3, "Coche", None)], "file_id long, product string, business_line string")
    lines = {r.product: r.business_line for r in LK.usual_lines(lookup, fold(F.col("product"))).collect()}
    assert lines == {"hogar": "A", "vida": "Y"}
    exact = {r.product: r.business_line for r in LK.usual_lines(lookup, F.col("product")).collect()}
    assert exact == {"Hogar": "A", "HOGAR ": "B", " hogar": "A", "Vida": "Z", "vida": "Y"}


def test_resends_are_found_by_content(spark):
    row = lambda f, n, *cells: (f, "S%d" % f, n, list(cells))
    rows = spark.createDataFrame([
        row(1, 0, "title one"), row(1, 1, "h", None), row(1, 2, "a", None), row(1, 3, None, "b"),
        row(2, 0, "title two"), row(2, 3, None, "b"), row(2, 2, "a", None), row(2, 2, "a", None), row(2, 1, "h", None),
        row(3, 1, "h", None), row(3, 2, None, "a"), row(3, 3, None, "b"),       # a cell in another column
        row(4, 1, "h", None), row(4, 2, "a"), row(4, 3, None, "b"),             # a missing cell is no empty one
        row(5, 1, "h", None), row(5, 2, "a", None), row(5, 4, None, "b"),       # a row in another place
        row(6, 1, "h", None), row(6, 2, "a", None), row(6, 3, None, "b")],
        "file_id long, sheet string, row_no int, cells array<string>")
    sheets = spark.createDataFrame([(i, "S%d" % i, 1) for i in range(1, 7)], "file_id long, sheet string, header_row int")
    lines = spark.createDataFrame([(7, 1, "x"), (7, 2, "y"), (8, 2, "y"), (8, 1, "x"), (9, 1, "y"), (9, 2, "x")],
                                  "file_id long, line_no int, line_text string")
    day = lambda n: dt.datetime(2026, 1, n)
    inbox = spark.createDataFrame([(1, day(5)), (2, day(3)), (3, day(1)), (4, day(1)), (5, day(1)), (6, day(3)),
                                   (7, day(2)), (8, day(2)), (9, day(2))], "file_id long, uploaded_at timestamp")
    found = RS.resends(RS.sheet_fingerprints(rows, sheets),
                       RS.statement_fingerprints(lines, inbox.filter("file_id > 6")), inbox)
    assert sorted(map(tuple, found.collect())) == [(1, 2), (6, 2), (8, 7)]


def test_snapshot_changes(spark):
    pairs = spark.createDataFrame([(7, FEB, 2, JAN, 1), (7, MAR, 3, FEB, 2)],
                                  "company_id long, period date, file_id long, prev_period date, prev_file_id long")
    receipts = spark.createDataFrame([
        (1, "P1", "R1", "d", "10"), (1, None, None, None, "1"), (1, None, None, None, "2"), (1, "P2", "R", "d", "5"),
        (2, " P1 ", "R1", "d", "10.50"), (2, None, None, None, "3"), (2, "p2", "R", "d", "x"),
        (3, "P1", "R1", "d", " 10.5 "), (3, None, None, None, "3"), (3, "p2", "R", "d", None), (4, "P9", "R", "d", "1")],
        "file_id long, policy_no string, receipt_no string, billing_date string, premium string")
    got = sorted((r.period.month, str(r.policy_no), r.change, r.n_prev, r.n, float(r.premium_prev), float(r.premium))
                 for r in SN.receipt_changes(pairs, receipts).collect())
    assert got == [(2, "None", "changed", 2, 1, 3.0, 3.0), (2, "P1", "changed", 1, 1, 10.0, 10.5),
                   (2, "P2", "removed", 1, 0, 5.0, 0.0), (2, "p2", "added", 0, 1, 0.0, 0.0)]


def merged(spark, rows):
    return spark.createDataFrame([(c, p, D(i), D(o), 1) for c, p, i, o in rows],
                                 "company string, period date, income decimal(18,2), ceded decimal(18,2), n_receipts long")


def totals(spark, rows):
    return spark.createDataFrame([(c, p, k, D(t), {}) for c, p, k, t in rows],
                                 "company string, period date, account_class string, total decimal(18,4), "
                                 "detail map<string,decimal(18,4)>")


def test_differences_are_carried_forward(spark):
    stats = merged(spark, [("A", JAN, "100", "0"), ("A", MAR, "50", "0")])
    ledger = totals(spark, [("A", FEB, "705", "-100"), ("A", MAR, "705", "-30.004"), ("A", APR, "705", "-5"),
                            ("A", APR, "623", "-4"), ("B", JAN, "705", "-9")])
    got = [(r.account_class, r.period.month, float(r.opening), float(r.diff), float(r.closing), r.state,
            r.open_since and r.open_since.month)
           for r in R.carry_forward(stats, ledger, Settings()).orderBy("account_class", "period").collect()]
    assert got == [("623", 4, 0.0, 4.0, 4.0, "even", None),
                   ("705", 1, 0.0, 100.0, 100.0, "open", 1), ("705", 2, 100.0, -100.0, 0.0, "cleared", None),
                   ("705", 3, 0.0, 20.0, 20.0, "open", 3), ("705", 4, 20.0, -5.0, 15.0, "open", 3)]


def test_readings_side_by_side(spark):
    ledger = totals(spark, [("A", JAN, "705", "-1000"), ("B", JAN, "705", "-80")])
    side = lambda rows: R.compared(merged(spark, rows), ledger, Settings())
    rows = R.compare_readings(side([("A", JAN, "0", "0"), ("B", JAN, "80", "0"), ("C", JAN, "5", "0")]),
                              side([("A", JAN, "999", "0"), ("B", JAN, "80", "7"), ("C", JAN, "0", "0")]), Settings())
    got = sorted((r.company, r.account_class, float(r.stats_before), r.status_before, float(r.stats), r.status, r.explained)
                 for r in rows.collect())
    assert got == [("A", "705", 0.0, "mismatch", 999.0, "match", True), ("B", "623", 0.0, None, 7.0, "match", False),
                   ("B", "705", 80.0, "match", 80.0, "match", False), ("C", "705", 5.0, "match", 0.0, "match", False)]


@pytest.mark.parametrize("text, letter, value", [
    ("1.234,56", "s", "1234.56"), (" -1.234 ", "s", "-1234"), ("950,00", "s", "950.00"), ("1.234", "n", "1.234"),
    ("120.50", "s", "120.50"), ("1.23,4", "s", "1.23,4"), ("01.234", "s", "01.234"), (None, "-", None)])
def test_amounts_typed_as_text(spark, text, letter, value):
    df = spark.createDataFrame([([text], letter)], "cells array<string>, cell_types string")
    assert df.select(S._read_typed(F.col("cells"), F.col("cell_types"))).first()[0] == [value]


NAMES = ["NIF", "Bruta", "Neta", "Compl", "Fecha", "Empresa", "Producto", "Prima", "Aseguradora"]
PLACES = dict(tax_id=0, commission_gross=1, commission_net=2, commission_extra=3, billing_date=4, product=6, premium=7,
              insurer=8, commission=1)


def receipts(spark, cells_and_types):
    """Receipt rows of file 1, made up for the test."""
    rows = [dict(file_id=1, row_no=i + 1, cells=c, cell_types=t, names=NAMES, number_fix=[1, 2, 3, 7],
                 number_check=[1, 2, 3, 7], date_fix=[4], date_check=[4], n_columns=len(NAMES), pos_company_code=5,
                 **{f"pos_{f}": PLACES.get(f) for f in RECEIPT_FIELDS})
            for i, (c, t) in enumerate(cells_and_types)]
    return spark.createDataFrame(rows, "file_id long, row_no int, cells array<string>, cell_types string, names array<string>, "
                                 "number_fix array<int>, number_check array<int>, date_fix array<int>, date_check array<int>, "
                                 "n_columns int, pos_company_code int, " + ", ".join(f"pos_{f} int" for f in RECEIPT_FIELDS))


CASES = [(["12345678Z", "1.000,00", " 900", "50", "5-1-2026", " C1 ", "Hogar", "100.000,00", "basuba "], "sssnsssss"),
         ([None, "30", "x", "0", "31/02/2026", "C9", "Coche", "", "Nobody"], "-nsnssssss"),
         (["12345678Z"], "s")]


def test_rules_over_repaired_rows(spark):
    keep = ("number_check", "date_check", "pos_company_code")
    revised = RP.revised_rows(RP.repair(receipts(spark, CASES), "X0000000T", keep))
    rows = {r.row_no: r for r in revised.collect()}
    assert rows[1].cells == ["12345678Z", "950.0000", "900", "50", "2026-01-05", "C1", "Hogar", "100000.00", "basuba"] or \
        rows[1].cells == ["12345678Z", "950", "900", "50", "2026-01-05", "C1", "Hogar", "100000.00", "basuba"]
    assert rows[1].cell_types == "snsnsssns" and rows[2].cell_types == CASES[1][1]
    assert rows[2].tax_id == "X0000000T" and rows[3].billing_date is None
    ck = {r.row_no: r for r in DQ.checks(revised, JAN, MAR).collect()}
    # The amounts that became readable show a commission under 2% of the premium.
    assert ck[1].f10 and not ck[1].f11 and ck[1].n_ws == 0 and not ck[1].thousand_pos and not ck[1].bad_date_pos
    assert ck[2].f11 and list(ck[2].bad_date_pos) == [4]


def test_normalized_receipts(spark):
    revised = RP.revised_rows(RP.repair(receipts(spark, CASES), "X0000000T", ("pos_company_code",)))
    empty = spark.createDataFrame([], "file_id long, route_company string")
    routed = spark.createDataFrame([(1, "Routed")], "file_id long, route_company string")
    codes = spark.createDataFrame([("C1", "One")], "code string, company string")
    lookup = spark.createDataFrame([(1, "Hogar", "Home"), (2, "Coche", "Car")],
                                   "file_id long, product string, business_line string")
    insurers = spark.createDataFrame([("Zeta", "BASUBA"), ("Alfa", "Basuba"), ("Nadie", None)],
                                     "insurer string, short_name string")
    got = {r.row_no: r for r in NR.normalize_receipts(revised, empty, codes, lookup, insurers).collect()}
    assert (got[1].company, got[1].tax_id, got[1].business_line, got[1].insurer) == ("One", "12345678Z", "Home", "Alfa")
    assert (got[1].billing_date, got[1].premium, got[1].problems) == (dt.date(2026, 1, 5), D("100000.00"), [])
    assert got[2].company is None and got[2].business_line is None
    assert got[2].problems == ["billing_date", "commission_net", "insurer"]
    assert got[3].problems == [] and got[3].premium is None
    rows = NR.normalize_receipts(revised, routed, codes, lookup, insurers).collect()
    assert {r.company for r in rows} == {"Routed"} and len(rows) == 3


def test_remedies(spark):
    before = spark.createDataFrame([(1, 8, "tax_id", 3), (1, 13, "commission", 2), (1, 15, "Fecha", 4)],
                                   "file_id long, rule int, field string, n long")
    after = spark.createDataFrame([(1, 13, "commission", 2, "warning", "medium", False),
                                   (1, 15, "Fecha", 1, "error", "medium", True), (1, 10, "commission", 1, "warning", "low", False)],
                                  "file_id long, rule int, field string, n long, bucket string, severity string, auto_fixable boolean")
    left = RM.remaining_findings(before, after)
    assert {r.rule: (r.n_before, r.n) for r in left.collect()} == {13: (2, 2), 15: (4, 1), 10: (0, 1)}
    manual = spark.createDataFrame([(1, 13, "commission")], "file_id long, rule int, field string")
    got = {r.rule: (r.n_left, r.owner) for r in RM.remedies(before, left, manual).collect()}
    assert got == {8: (0, "none"), 13: (2, "broker"), 15: (1, "reviewer")}
    assert set(RM.SUGGESTIONS) == {r for r, v in DQ.CATALOGUE.items() if v[0]}


def test_invalid_tax_ids_per_class(spark):
    rows = spark.createDataFrame([(1, 5, "1", "corto", None), (1, 2, "2", "corto", None), (1, 1, "12345678", "sin_letra", "12345678Z"),
                                  (1, 3, "12345678Z", "valid", None), (1, 4, None, "vacio", None)],
                                 "file_id long, row_no int, tax_id string, class string, suggestion string")
    assert sorted(tuple(r) for r in RM.invalid_tax_ids(rows).collect()) == [
        (1, "corto", 2, 2, "2", None), (1, "sin_letra", 1, 1, "12345678", "12345678Z")]

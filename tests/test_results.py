"""Result tables of a close and of a validation run, from small made-up inputs with values worked out by hand."""

import datetime as dt
import json
from decimal import Decimal as D

from pyspark.sql import functions as F

from closewise import Settings
from closewise.operators import export as X
from closewise.operators import notices as N
from closewise.operators import profile as P
from closewise.operators import reconcile as R
from closewise.operators import repair as RP
from closewise.operators import sales as S
from closewise.operators import scorecards as SC
from closewise.operators import snapshots as SN

DEC, JAN, FEB, MAR = dt.date(2025, 12, 1), *(dt.date(2026, m, 1) for m in (1, 2, 3))
FINDING = ("file_id long, id int, rule int, bucket string, field string, n long, auto_fixable boolean")


def _findings(spark):
    return spark.createDataFrame([
        (1, 1, 19, "correction", "text", 4, True), (1, 2, 10, "warning", "commission", 3, False),
        (1, 3, 8, "error", "tax_id", 12, True), (1, 4, 2, "error", "insurer", 1, False),
        (2, 1, 20, "warning", "billing_date", 105, False)], FINDING)


def test_scorecards_and_digest(spark):
    ids = lambda *i: spark.createDataFrame([(x,) for x in i], "file_id long")
    counts = spark.createDataFrame([(1, 40), (2, 1)], "file_id long, n_rows long")
    spec = spark.createDataFrame([(1, 16), (2, 14), (3, 15)], "file_id long, n_columns int")
    broken = spark.createDataFrame([(1, 5), (1, 5), (1, 7), (2, 1)], "file_id long, row_no int")
    cards = SC.file_scorecard(ids(1, 2, 3), counts, spec, _findings(spark), ids(1), broken)
    got = {r.file_id: r for r in cards.collect()}
    one = got[1]
    assert (one.n_rows, one.n_columns, one.n_errors, one.n_warnings, one.n_corrections) == (40, 16, 2, 1, 1)
    assert (one.n_auto_fixable, one.needs_review, float(one.pct_clean), one.has_lookup, one.dirty_rows) == (2, 1, 92.5, True, 2)
    assert (got[2].n_warnings, float(got[2].pct_clean), got[2].has_lookup) == (1, 0.0, False)
    assert (got[3].n_rows, got[3].n_columns, float(got[3].pct_clean), got[3].dirty_rows) == (0, 15, 100.0, 0)

    files = spark.createDataFrame([(1, "ok"), (2, "ok"), (3, "ok"), (4, "unreadable")], "file_id long, status string")
    assert tuple(SC.batch_scorecard(files, cards).first()) == (4, 1, 41, 2, 2, 1, 2)
    assert tuple(SC.batch_scorecard(files.limit(0), cards.limit(0)).first()) == (0, 0, 0, 0, 0, 0, 0)

    codes = {r.file_id: r.codes for r in SC.finding_digest(ids(1, 2, 3), _findings(spark)).collect()}
    assert codes == {1: ["E08:12", "E02:1", "W10:3"], 2: ["W20:105"], 3: []}


def test_notices_name_what_a_broker_must_do(spark):
    manual = N.select_manual(_findings(spark))
    # The tax ids are repaired automatically, so nobody is asked about them.
    assert sorted((r.file_id, r.position, r.rule) for r in manual.collect()) == [(1, 1, 2), (1, 2, 10), (2, 1, 20)]
    who = spark.createDataFrame([(1, "Alfa"), (3, "Beta")], "file_id long, broker string")
    got = {r.file_id: r for r in N.render(who, manual).collect()}
    assert got[1].has_issues and got[1].n_issues == len(got[1].issues) == 2 and "Alfa" in got[1].subject
    assert all(f"{i}. {text}" in got[1].body for i, text in enumerate(got[1].issues, 1))
    assert any("1 compañías aseguradoras" in text for text in got[1].issues)
    assert not got[3].has_issues and got[3].issues == [] and "sin incidencias" in got[3].body


def test_snapshots_are_paired_and_compared(spark):
    noon = dt.datetime(2026, 3, 1, 12)
    names = {1: "A_ACUMULADO_202512.xlsx", 2: "a_acumulado_202601.xlsx", 3: "A_ACUMULADO_202601 (2).xlsx",
             4: "A_ACUMULADO_202603.xlsx", 5: "A_ACUMULADO_202613.xlsx", 6: "B_ACUMULADO_202601.xlsx"}
    inbox = spark.createDataFrame([(i, n, noon) for i, n in names.items()], "file_id long, file_name string, uploaded_at timestamp")
    files = spark.createDataFrame([(i, "ok", 20 if i == 6 else 10) for i in names], "file_id long, status string, company_id long")
    pairs = SN.pair_snapshots(files, inbox)
    assert sorted(map(tuple, pairs.collect())) == [(10, JAN, 3, DEC, 1), (10, MAR, 4, JAN, 3)]
    receipts = spark.createDataFrame([(1, "100"), (1, "100.00"), (3, "150"), (3, "x"), (3, "51"), (4, "201.5")], "file_id long, premium string")
    issues = SN.compare_snapshots(pairs, SN.snapshot_totals(receipts)).collect()
    assert sorted((r.period, r.issue, r.severity) for r in issues) == [
        (JAN, "small_growth", "medium"), (MAR, "fewer_rows", "high"), (MAR, "small_growth", "medium")]


def test_repairs_are_summed_up(spark):
    changes = spark.createDataFrame([(1, "fix_dates", "applied"), (1, "fix_dates", "applied"), (1, "fix_dates", "remaining"),
                                     (2, "fix_tax_ids", "remaining")], "file_id long, fix string, outcome string")
    counts = spark.createDataFrame([(1, 10), (3, 5)], "file_id long, n_rows long")
    assert sorted(map(tuple, RP.repair_summary(changes, counts).collect())) == [
        (1, "fix_dates", "applied", 2, 10), (1, "fix_dates", "remaining", 1, 10), (2, "fix_tax_ids", "remaining", 1, 0)]
    files = spark.createDataFrame([(1,), (2,), (3,)], "file_id long")
    assert tuple(RP.correction_summary(files, counts, changes).first()) == (3, 15, 2, 2, 1)
    assert tuple(RP.correction_summary(files, counts, changes.limit(0)).first()) == (3, 15, 0, 0, 0)


def test_items_give_each_of_the_six_reasons_in_order(spark):
    figures = spark.createDataFrame([
        ("B", JAN, D(105), D(0), 1), ("B", FEB, D("1040"), D("1150"), 2), ("A", JAN, D(50), D(0), 3), ("A", FEB, D(2000), D(0), 4)],
        "company string, period date, income decimal(18,2), ceded decimal(18,2), n_receipts long")
    ledger = spark.createDataFrame([
        ("B", JAN, "705", D(-100), {"705001": D(-100)}), ("B", JAN, "623", D(30), {"623001": D(30)}),
        ("B", FEB, "705", D(-1000), {"705002": D(-900), "705001": D(-100)}), ("B", FEB, "623", D(1000), {"623001": D(1000)}),
        ("A", FEB, "705", D(-1000), {"705001": D(-1000)}), ("C", JAN, "705", D(-9), {"705001": D(-9)})],
        "company string, period date, account_class string, total decimal(18,4), detail map<string,decimal(18,4)>")
    s = Settings()
    items = R.items(R.raw_items(figures, ledger, s), s)
    got = [(r.id, r.company, r.period, r.account_class, r.reason, r.subaccounts, r.higher_side) for r in items.orderBy("id").collect()]
    assert got == [(1, "A", JAN, "705", "no_ledger", [], None), (2, "A", FEB, "705", "large", [], "statistics"),
                   (3, "B", JAN, "705", "matched", [], None), (4, "B", JAN, "623", "no_statistics", [], None),
                   (5, "B", FEB, "705", "small", ["705001", "705002"], None), (6, "B", FEB, "623", "moderate", [], None)]
    labels = {r.id: (r.period_label, r.account_label, r.in_preview) for r in R.labels(items.withColumn("id", F.col("id") + 1), s).collect()}
    assert labels[2] == ("Enero 2026", "Comisiones (705xxx)", True) and labels[7] == ("Febrero 2026", "Comisiones cedidas (623xxx)", False)


def test_late_bookings_restate_items(spark):
    figures = spark.createDataFrame([("A", JAN, D(100), D(0), 1), ("B", JAN, D(70), D(0), 1)],
                                    "company string, period date, income decimal(18,2), ceded decimal(18,2), n_receipts long")
    s, schema = Settings(), "company string, period date, account string, period_balance decimal(18,4)"
    booked = spark.createDataFrame([("A", JAN, "705001", D(-60)), ("B", JAN, "705001", D(-70))], schema)
    later = spark.createDataFrame([("A", JAN, "705001", D(-30)), ("A", JAN, "705002", D(-10)), ("A", JAN, "623001", D(25)),
                                   ("B", JAN, "705001", D(5)), ("B", JAN, "705001", D(-5)), ("C", JAN, "705001", D(-1))], schema)
    compared = lambda lines: R.compared(figures, R.ledger_totals(lines, s), s)
    rows = R.restated(compared(booked), compared(booked.unionByName(later)), later).collect()
    assert sorted((r.company, r.account_class, r.ledger_before, r.status_before, r.ledger, r.diff, r.status, r.n_updates, r.regraded)
                  for r in rows) == [("A", "623", D("0.00"), None, D("25.00"), D("-25.00"), "mismatch", 1, True),
                                     ("A", "705", D("60.00"), "mismatch", D("100.00"), D("0.00"), "match", 2, True)]


def test_bare_months_take_the_year_of_the_close(spark):
    years = Settings(close_periods=(DEC, JAN)).years
    cells = spark.createDataFrame([("12",), (" 1 ",), ("3",), ("0",), ("13",), (None,)], "v string")
    got = [r[0] for r in cells.select(S.period_of(F.col("v"), F.lit("number"), years)).collect()]
    assert got == [DEC, JAN, MAR, None, None, None]


def test_documents_keep_nulls_and_drop_what_json_lacks(spark):
    rows = spark.createDataFrame([(1, None, float("nan"), JAN, dt.datetime(2026, 1, 2, 3, 4, 5, 6)), (2, "ñ\"\n", 1.5, None, None)],
                                 "id long, name string, pct double, day date, at timestamp")
    docs = {r.doc_key: json.loads(r.doc) for r in X.documents(rows, "item", F.col("id")).collect()}
    assert docs == {"1": {"id": 1, "name": None, "pct": None, "day": "2026-01-01", "at": "2026-01-02T03:04:05.000006"},
                    "2": {"id": 2, "name": "ñ\"\n", "pct": 1.5, "day": None, "at": None}}


def test_written_documents_read_back(spark, tmp_path):
    docs = spark.createDataFrame([("item", "1", '{"a":null}'), ("notice", "2", '{"b":"x\\ny"}')], "kind string, doc_key string, doc string")
    X.write_documents(docs, str(tmp_path / "json"))
    back = spark.read.text(str(tmp_path / "json"))
    assert sorted(map(tuple, back.select("kind", "value").collect())) == [("item", '{"a":null}'), ("notice", '{"b":"x\\ny"}')]


def test_row_counts_side_by_side(spark):
    files = lambda *i: spark.createDataFrame([(x,) for x in i], "file_id long")
    got = P.compare_row_counts(files(1, 1, 2, 3), files(1, 1, 2, 2, 4), ["file_id"]).collect()
    assert sorted(map(tuple, got)) == [(1, 2, 2, True), (2, 1, 2, False), (3, 1, 0, False), (4, 0, 1, False)]

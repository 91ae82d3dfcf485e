"""Repair properties on hand-built receipt rows."""

from closewise.operators.headers import RECEIPT_FIELDS
from closewise.operators import repair as RP

FIELDS = {f: None for f in RECEIPT_FIELDS}
SCHEMA = ("file_id long, row_no int, cells array<string>, cell_types string, names array<string>, "
          "number_fix array<int>, date_fix array<int>, n_columns int, "
          + ", ".join(f"pos_{f} int" for f in RECEIPT_FIELDS))
NAMES = ["Nombre", "NIF", "Bruta", "Neta", "Compl", "Fecha", "Nota"]


def _rows(spark, cells_list):
    pos = dict(FIELDS, tax_id=1, commission_gross=2, commission_net=3, commission_extra=4, billing_date=5)
    rows = []
    for i, (cells, types) in enumerate(cells_list):
        rows.append(dict(file_id=1, row_no=i + 1, cells=cells, cell_types=types, names=NAMES, number_fix=[2, 3],
                         date_fix=[5], n_columns=len(NAMES), **{f"pos_{k}": v for k, v in pos.items()}))
    return spark.createDataFrame(rows, SCHEMA)


# Made-up receipt cells for the test, including odd ones (short row, 'nan', junk amounts).
CASES = [
    (["  Ana ", "12345678", " 1.234,56", "1000", "234.56", "5-2-2026", "nan"], "sssnnss"),
    (["Bea", None, "10", "x1", "0", "31/02/2026", None], "s-nsnn-"),
    (["Carla", "X1234567L"], "ss"),
    (["Dani", "1234567#Z", "12.50", "10.00", "2.50", "2026-01-05", "ok"], "snnnnds"),
]


def test_repair_keeps_rows_and_fixes_cells(spark):
    rep = RP.repair(_rows(spark, CASES), "X0000000T")
    fixed = {r.row_no: r for r in RP.repaired_receipts(rep).collect()}
    assert len(fixed) == len(CASES)
    r1 = fixed[1]
    assert r1.broker is None and r1.tax_id.startswith("12345678") and len(r1.tax_id) == 9
    assert r1.commission_gross == "1234.56"
    assert r1.billing_date == "2026-02-05"
    assert fixed[2].tax_id == "X0000000T"
    assert fixed[3].tax_id == "X1234567L"
    assert fixed[4].tax_id == "X0000000T"
    ch = {(r.row_no, r.fix): r for r in RP.changes(rep).collect()}
    assert ch[(1, "fix_whitespace")].outcome == "applied"
    assert ch[(2, "fix_commission_identity")].outcome == "remaining"
    assert ch[(2, "fix_dates")].outcome == "remaining"
    assert (3, "fix_commission_identity") not in ch
    assert (4, "fix_commission_identity") not in ch


def test_repair_is_idempotent_for_clean_output(spark):
    rep = RP.repair(_rows(spark, CASES), "X0000000T")
    again_cells = [(list(r.fixed), t) for r, (_, t) in zip(rep.orderBy("row_no").collect(), CASES)]
    rep2 = RP.repair(_rows(spark, again_cells), "X0000000T")
    applied = [r for r in RP.changes(rep2).collect() if r.outcome == "applied"]
    assert applied == []


def test_commission_identity_is_restored(spark):
    # Made-up receipts: a gross commission that is off, one off by a cent only, and one typed as text that is off.
    cells = [(["Eva", "X0000000T", "10", "8", "1", "2026-01-05", None], "ssnnnd-"),
             (["Fia", "X0000000T", "9.01", "8", "1", "2026-01-05", None], "ssnnnd-"),
             (["Gil", "X0000000T", "1.234,56", "1000", "200.25", "2026-01-05", None], "sssnnd-")]
    rep = RP.repair(_rows(spark, cells), "X0000000T")
    found = {r.row_no: r for r in RP.fix_rows(RP.changes(rep), "fix_commission_identity").collect()}
    assert {n: (r.old_value, r.new_value, r.outcome) for n, r in found.items()} == {
        1: ("10", "9", "applied"), 3: ("1234.56", "1200.25", "applied")}
    assert [r.commission_gross for r in RP.repaired_receipts(rep).orderBy("row_no").collect()] == ["9", "9.01", "1200.25"]

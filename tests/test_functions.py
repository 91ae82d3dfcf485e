"""Column functions on hand-built values."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from closewise.functions.dates import parse_date, parse_fallback_date
from closewise.functions.numbers import amount_or_zero, decimal_text, plain_decimal, unthousand, THOUSANDS
from closewise.functions.taxid import LETTERS, classify
from closewise.functions.text import has_edge_space, strip


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def _nif(n: int) -> str:
    return f"{n:08d}{LETTERS[n % 23]}"


# Made-up tax ids built for the test, one per class.
TAX_CASES = [
    (None, "vacio", None),
    ("  ", "vacio", None),
    ("1234", "corto", None),
    ("123456789012", "largo", None),
    ("1234567#Z", "caracteres_especiales", None),
    ("B12345678", "valid", None),
    ("B1234567X", "valid", None),
    ("B12X45678", "cif_malformado", None),
    ("X1234567L", "valid", None),
    ("X1234567A", "nie_letra_incorrecta", "X1234567L"),
    ("X12A4567L", "nie_malformado", None),
    (_nif(12345678), "valid", None),
    ("12345678A", "letra_incorrecta", _nif(12345678)),
    ("12345678", "sin_letra", _nif(12345678)),
    ("K1234567K", "dos_letras", None),
    ("K12345678", "formato_desconocido", None),
    ("12.345.678-z", None, None),
]


def test_tax_id_classes(spark):
    vals = [t[0] for t in TAX_CASES]
    got = _one(spark, vals, lambda c: classify(c))
    for (raw, cls, sugg), r in zip(TAX_CASES, got):
        expected_cls = cls
        if raw == "12.345.678-z":
            # Separators are dropped and the letter upper-cased before the check.
            expected_cls = "valid" if _nif(12345678).endswith("Z") else "letra_incorrecta"
        assert r["class"] == expected_cls, raw
        if sugg is not None:
            assert r["suggestion"] == sugg, raw


def test_nie_letter_uses_prefix_digit(spark):
    # Y reads as 1: the number is 11234567.
    good = "Y1234567" + LETTERS[11234567 % 23]
    got = _one(spark, [good], lambda c: classify(c))
    assert got[0]["class"] == "valid"


def test_parse_date_accepts_iso_and_day_month_year(spark):
    vals = ["2026-01-15", "2026-01-15 10:20:30", "5/2/2026", "31/02/2026", "2026/01/15", "junk", None, " 2026-01-15"]
    got = _one(spark, vals, parse_date)
    assert got[0] == dt.datetime(2026, 1, 15)
    assert got[1] == dt.datetime(2026, 1, 15, 10, 20, 30)
    assert got[2] == dt.datetime(2026, 2, 5)
    assert got[3:] == [None] * 5


def test_fallback_formats_in_order(spark):
    vals = ["5-2-2026", "2026/2/5", "5.2.2026", "02/21/2026", "31-02-2026", "nonsense"]
    got = _one(spark, vals, parse_fallback_date)
    assert got[:4] == [dt.datetime(2026, 2, 5)] * 3 + [dt.datetime(2026, 2, 21)]
    assert got[4:] == [None, None]


def test_plain_decimal_and_amounts(spark):
    vals = ["12", "-1234.5", " 120.50 ", "1.234,56", "0,00", "1e5", None, ""]
    assert _one(spark, vals, plain_decimal) == [Decimal("12"), Decimal("-1234.5"), Decimal("120.5"),
                                              None, None, None, None, None]
    assert _one(spark, vals, amount_or_zero)[3:] == [Decimal(0)] * 5


def test_thousands_pattern_and_conversion(spark):
    vals = ["1.234,56", "-1.234", "12.345.678", "1234,56", "0.123", "1.23"]
    got = _one(spark, vals, lambda c: c.rlike(THOUSANDS))
    assert got == [True, True, True, False, False, False]
    assert _one(spark, ["1.234,56", "-1.234"], unthousand) == ["1234.56", "-1234"]


def test_decimal_text(spark):
    df = spark.createDataFrame([(Decimal("12.7500"),), (Decimal("13.0000"),), (Decimal("-0.5000"),)],
                               "v decimal(18,4)")
    assert [r[0] for r in df.select(decimal_text(F.col("v"))).collect()] == ["12.75", "13", "-0.5"]


def test_edge_space(spark):
    vals = [" a", "a\t", "a ", "a b", "", None]
    assert _one(spark, vals, has_edge_space) == [True, True, True, False, False, None]
    assert _one(spark, [" x\t"], strip) == ["x"]


def test_white_space_is_the_same_in_all_text_functions(spark):
    from closewise.functions.text import WHITE_SPACE, has_edge_space, strip
    chars = spark.createDataFrame([(chr(i),) for i in range(1, 0x3100)], "c string")
    row = chars.select("c", has_edge_space(F.col("c")).alias("edge"), strip(F.concat("c", F.lit("a b"), "c")).alias("t"))
    assert {r.c for r in row.collect() if r.edge} == {r.c for r in row.collect() if r.t == "a b"} == set(WHITE_SPACE)

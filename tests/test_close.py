"""Publishing of empty tables, closes of chosen months, and odd values that must not stop a close."""

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from closewise import Settings
from closewise.functions.numbers import THOUSANDS
from closewise.plans import jobs
from closewise.sources.published import Publisher
from closewise.sources.statements import statement_amounts


def test_an_empty_partitioned_table_can_be_published(spark):
    df = spark.createDataFrame([], "file_id bigint, row_no int, rule int")
    back = Publisher(spark).write(df, "violations", ["file_id"])
    assert back.count() == 0 and back.dtypes == df.dtypes


def test_partition_columns_keep_their_type(spark):
    df = spark.createDataFrame([(1, 2)], "file_id bigint, row_no int")
    assert Publisher(spark).write(df, "receipts", ["file_id"]).dtypes == df.dtypes


def test_close_of_chosen_months(spark, sf0001):
    months = (dt.date(2025, 11, 1), dt.date(2025, 12, 1))
    assert Settings(close_periods=months).default_year == 2025 and Settings().default_year == 2026
    rows = jobs.reconcile_chosen_months(spark, sf0001, months).select("period").distinct().collect()
    assert {r.period for r in rows} == set(months)


def test_over_long_amount_in_a_statement(spark):
    lines = spark.createDataFrame([(1, 1, "COMISIONES " + "9" * 40 + " € 12,50 €")], "file_id bigint, line_no int, line_text string")
    files = spark.createDataFrame([(1, "A")], "file_id bigint, company string")
    rows = statement_amounts(lines, files, (dt.date(2026, 1, 1), dt.date(2026, 2, 1))).collect()
    assert [float(r.income) for r in rows] == [12.5]


def test_thousands_text_ends_with_the_cell(spark):
    df = spark.createDataFrame([("1.234,56",), ("1.234,56\n",)], "v string")
    assert [r[0] for r in df.select(F.col("v").rlike(THOUSANDS)).collect()] == [True, False]


def workbook(sheet: str) -> bytes:
    """A workbook made up for the test, with one sheet of the given XML."""
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                                      '<sheets><sheet name="S" sheetId="1" r:id="a"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                                 '<Relationship Id="a" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {main}><sheetData>{sheet}")
    return out.getvalue()


@pytest.mark.parametrize("job, tables", [
    ("reconcile_logged", "manifest recon_items recon_summary source_profile recon_checks recon_verdict recon_suites audit_digest"),
    ("validate_logged", "manifest violations findings file_scorecards batch_scorecard source_profile validation_checks "
                        "validation_verdict validation_suites audit_digest")])
def test_logged_runs_write_all_their_tables(spark, sf0001, tmp_path, job, tables):
    before = spark.conf.get("spark.closewise.outputDir")
    spark.conf.set("spark.closewise.outputDir", str(tmp_path))
    try:
        assert getattr(jobs, job)(spark, sf0001).count() > 0
    finally:
        spark.conf.set("spark.closewise.outputDir", before)
    written = {p.name: p for run in tmp_path.iterdir() for p in run.iterdir()}
    assert set(tables.split()) <= set(written)
    suites = {r.suite for r in spark.read.parquet(str(written["audit_digest"])).collect()}
    assert len(suites) == 7

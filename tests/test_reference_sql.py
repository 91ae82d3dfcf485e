"""Jobs against their reference SQL in DuckDB, on the test tables and on the odd-rows copy."""

import decimal
import os

import duckdb
import pytest

from closewise.plans import jobs
from closewise.plans.reference import reference_queries

TABLES = ["inbox_files", "sheet_rows", "statement_lines", "companies", "file_routes", "column_map", "insurers",
          "ledger_updates"]


def _norm(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, float):
        return round(v, 6)
    return v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_queries()))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    ref = con.sql(reference_queries()[name])
    cols = ref.columns
    expected = sorted((_norm(r) for r in ref.fetchall()), key=repr)
    df = getattr(jobs, name)(spark, path)
    assert df.columns == cols
    got = sorted((_norm(tuple(r)) for r in df.collect()), key=repr)
    assert got == expected

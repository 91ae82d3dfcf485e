"""Plan checks: receipts and sales rows stay in native expressions, no cartesian products."""

import re

import pytest

from closewise.plans.batch import Batch

BAD = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.fixture(scope="module")
def batch(spark, sf0001):
    return Batch.load(spark, sf0001)


@pytest.mark.parametrize("name", ["conform_sales", "commissions", "checks", "rule_counts", "changes",
                                  "violations", "receipts", "derive_period"])
def test_plan_is_native(batch, name):
    plan = getattr(batch, name)._jdf.queryExecution().executedPlan().toString()
    for op in BAD:
        assert op not in plan, (name, op)


def test_top_k_samples_are_limited_before_the_shuffle(batch):
    from closewise.operators.receipts import sample_rows
    plan = sample_rows(batch.receipt_rows)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_routing_reads_only_names(batch):
    plan = batch.routes._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<file_id:bigint,file_name:string>" in plan


@pytest.mark.parametrize("name", ["checks", "violations", "changes", "repair", "repaired_receipts"])
def test_rules_and_repairs_share_one_written_table(batch, name):
    files = getattr(batch, name).inputFiles()
    assert files and all("/receipt_rows/" in f for f in files)


def test_repeated_rows_are_dropped_after_choosing_the_sheet(spark):
    from closewise.operators import routing
    rows = spark.createDataFrame([(1, "A", n, ["x"], ["s"]) for n in (0, 1, 1, 2)] + [(1, "B", 1, ["y"], ["s"])],
                                 "file_id bigint, sheet string, row_no bigint, cells array<string>, cell_types array<string>")
    sheets = spark.createDataFrame([(1, "validate", "receipt", "A", 0)],
                                   "file_id bigint, pipeline string, layout string, sheet string, header_row int")
    assert sorted(r.row_no for r in routing.data_rows(rows, sheets).collect()) == [1, 2]
    assert [r.header for r in routing.header_rows(rows, sheets).collect()] == [["x"]]


def test_rules_look_at_each_receipt_once(spark, sf0001):
    checks = Batch.load(spark, sf0001).checks
    plan = checks._jdf.queryExecution().executedPlan().toString()
    assert {"n_ws", "f8", "bad_date_pos"} <= set(checks.columns) and "lambdafunction" not in plan


def test_joins_for_headers_and_lookups_move_no_other_rows(batch):
    from closewise.operators import routing
    from closewise.sources import lookups
    for df, column in ((routing.header_rows(batch.rows, batch.sheets), "row_no"),
                       (lookups.product_lookup(batch.rows, batch.lookup_columns), "sheet")):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert re.search(rf"\b(In|EqualTo)\({column},", plan), plan

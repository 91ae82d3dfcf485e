"""Streams take up files whose rows land later than their inbox row, all at once or in parts."""

import os

import pytest
from pyspark.sql import functions as F

from closewise.plans import jobs
from closewise.sources.tables import Inputs
from closewise.streaming.commissions import commission_stream, current_commissions


@pytest.mark.parametrize("start, current, batch", [
                                                   (commission_stream, current_commissions, jobs.merged_commissions)])
def test_late_rows_are_taken_up(spark, data_dir, tmp_path, start, current, batch):
    folder, landing = os.path.join(data_dir, "sf0.001"), str(tmp_path / "landing")
    inputs = Inputs.load(spark, folder)
    last = inputs.inbox_files.agg(F.max("file_id")).first()[0]
    # At first, even files have all their rows, every third of the others has its first 20, and the rest have none.
    early = inputs.replace(sheet_rows=inputs.sheet_rows.filter("file_id % 2 = 0 OR file_id % 3 = 0 AND row_no < 20"))
    for files, landed in ((inputs.inbox_files.filter(F.col("file_id") < last), early), (inputs.inbox_files.filter(F.col("file_id") == last), inputs)):
        files.coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(inputs.inbox_files.schema).parquet(landing)
        start(spark, stream, lambda: landed, str(tmp_path / "tables"), str(tmp_path / "checkpoint"))
    want = batch(spark, folder)
    assert sorted(map(tuple, current(spark, str(tmp_path / "tables")).select(want.columns).collect())) == sorted(map(tuple, want.collect()))

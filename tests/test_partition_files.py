"""Tables with a partition for each uploaded file are written as one Parquet file for each, however many tasks write them."""

import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from closewise.plans import jobs
from closewise.sources.published import PIECE_ROWS, Publisher


@pytest.fixture
def many_tasks(spark):
    """Small shuffles keep all their partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def parquet_files(table: str) -> Counter:
    """Parquet files of each partition."""
    return Counter(os.path.dirname(f) for f in glob.glob(os.path.join(table, "file_id=*", "*.parquet")))


def test_one_file_for_each_partition(spark, many_tasks, tmp_path):
    rows = spark.range(600).select((F.col("id") % 3).alias("file_id"), F.col("id").cast("int").alias("row_no"))
    long_sheet = spark.createDataFrame([(7, 0), (7, PIECE_ROWS), (7, 2 * PIECE_ROWS)], "file_id bigint, row_no int")
    published = Publisher(spark, str(tmp_path))
    assert published.write(rows.unionByName(long_sheet), "receipts", ["file_id"]).count() == 603
    files = parquet_files(published.path("receipts"))
    assert sum(files.values()) - files[published.path("receipts/file_id=7")] == 3


def test_repaired_receipts_have_one_file_for_each_partition(spark, many_tasks, sf0001, tmp_path):
    before = spark.conf.get("spark.closewise.outputDir")
    spark.conf.set("spark.closewise.outputDir", str(tmp_path))
    try:
        jobs.repair_receipts(spark, sf0001)
    finally:
        spark.conf.set("spark.closewise.outputDir", before)
    files = parquet_files(glob.glob(str(tmp_path / "*" / "repaired_receipts"))[0])
    assert files and set(files.values()) == {1}

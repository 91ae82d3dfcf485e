"""The landed input tables of a close, read from one folder of Parquet files.

inbox_files      one row per uploaded file (name, upload time, size, sheet names)
sheet_rows       one row per stored sheet row; cells as text and a type letter per cell
statement_lines  text of PDF commission statements, one row per line
companies        the group's companies (code, legal name)
file_routes      routing rules: name pattern to layout, company, sheet and header row
column_map       which headers feed which canonical field, per layout
insurers         catalogue of insurers
ledger_updates   ledger balances booked after the ledger workbooks were exported
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLES = ("inbox_files", "sheet_rows", "statement_lines", "companies", "file_routes",
          "column_map", "insurers", "ledger_updates")


@dataclass(frozen=True)
class Inputs:
    spark: SparkSession
    inbox_files: DataFrame
    sheet_rows: DataFrame
    statement_lines: DataFrame
    companies: DataFrame
    file_routes: DataFrame
    column_map: DataFrame
    insurers: DataFrame
    ledger_updates: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Inputs":
        """Read every input table from `folder`/<name>.parquet."""
        frames = {name: spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in TABLES}
        return cls(spark=spark, **frames)

    def replace(self, **frames: DataFrame) -> "Inputs":
        """The same inputs with some tables swapped, e.g. a batch of newly landed rows."""
        current = {name: getattr(self, name) for name in TABLES}
        current.update(frames)
        return Inputs(spark=self.spark, **current)

"""Receipt conformance: every data row of a receipt file as one row of canonical fields.

Fields stay raw text (untrimmed); typing happens in the rules and repairs that
need it.  The row keeps its cells and cell types for rules over every column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closewise.functions.text import cell
from closewise.operators.headers import RECEIPT_FIELDS, RECEIPT_GROUPS

SPEC_COLUMNS = ["names", "n_columns", *RECEIPT_GROUPS, "missing_expected", "pos_product_exact",
                "pos_company_code", "type_is_tipo"]


def receipt_rows(data: DataFrame, spec: DataFrame) -> DataFrame:
    """Data rows of receipt files joined to their file's header spec, with raw fields projected."""
    j = data.select("file_id", "row_no", "cells", "cell_types").join(spec.drop("header"), "file_id", "left")
    cells = F.col("cells")
    return j.select("file_id", "row_no", "cells", "cell_types",
                    *[F.col(f"pos_{f}") for f in RECEIPT_FIELDS],
                    *[F.col(c) for c in SPEC_COLUMNS],
                    *[cell(cells, F.col(f"pos_{f}")).alias(f) for f in RECEIPT_FIELDS])


def conform_receipts(rows: DataFrame) -> DataFrame:
    """The receipts table: (file_id, row_no) and the twenty canonical fields as raw text."""
    return rows.select("file_id", F.col("row_no").cast("int").alias("row_no"), *RECEIPT_FIELDS)


def sample_rows(rows: DataFrame, k: int = 5) -> DataFrame:
    """The first k data rows (lowest row_no) of every receipt file."""
    w = Window.partitionBy("file_id").orderBy("row_no")
    return (rows.select("file_id", "row_no", "cells").withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") <= k).select("file_id", F.col("row_no").cast("int").alias("row_no"), "cells"))

"""JSON documents of result rows: nulls kept, NaN and infinities as null, ISO dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "dateFormat": "yyyy-MM-dd"}


def _clean(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return F.when(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(None)).otherwise(c).alias(name)
    return c


def documents(df: DataFrame, kind: str, key: Column) -> DataFrame:
    """(kind, doc_key, doc): every column of each row as one JSON object."""
    row = F.struct(*[_clean(df, c) for c in df.columns])
    return df.select(F.lit(kind).alias("kind"), key.cast("string").alias("doc_key"),
                     F.to_json(row, JSON_OPTIONS).alias("doc"))


def write_documents(docs: DataFrame, path: str) -> None:
    """One JSON-lines folder per kind (kind=<name>/part-*.txt)."""
    docs.select("kind", "doc").write.mode("errorifexists").partitionBy("kind").text(path)

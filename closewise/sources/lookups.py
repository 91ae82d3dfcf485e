"""Product to business-line lookups from each workbook's mapping side sheet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closewise.functions.text import strip

# Mapping sheet names, in order of preference.
SHEETS = ("Mapeo Ramos", "Mapeo")
PRODUCT, LINE = "Producto", "Ramo"


def lookup_sheets(inbox_files: DataFrame) -> DataFrame:
    """(file_id, sheet): the preferred mapping sheet of each workbook that has one."""
    pick = F.coalesce(*[F.when(F.array_contains("sheet_names", s), F.lit(s)) for s in SHEETS])
    return inbox_files.select("file_id", pick.alias("sheet")).filter(F.col("sheet").isNotNull())


def mapping_rows(rows: DataFrame) -> DataFrame:
    """The few sheet rows that may belong to a lookup, so that a join with one never moves the others."""
    return rows.filter(F.col("sheet").isin(*SHEETS))


def lookup_columns(rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """(file_id, sheet, p_pos, r_pos): positions of the product and business-line headers on row 0."""
    hdr = mapping_rows(rows).join(sheets, ["file_id", "sheet"]).filter(F.col("row_no") == 0).dropDuplicates(["file_id", "sheet"])
    names = F.transform("cells", lambda c: strip(c))
    return (hdr.select("file_id", "sheet",
                       (F.array_position(names, F.lit(PRODUCT)) - 1).cast("int").alias("p_pos"),
                       (F.array_position(names, F.lit(LINE)) - 1).cast("int").alias("r_pos"))
            .filter((F.col("p_pos") >= 0) & (F.col("r_pos") >= 0)))


def usual_lines(lookup: DataFrame, product: Column) -> DataFrame:
    """(product, business_line): the line that most files' lookups give each product, a file counting once per line.

    `product` is the form in which products are compared; ties take the smallest line.
    """
    votes = (lookup.filter(F.col("business_line").isNotNull())
             .select(product.alias("product"), "business_line", "file_id").distinct()
             .groupBy("product", "business_line").agg(F.count(F.lit(1)).alias("n")))
    return votes.groupBy("product").agg(F.min_by("business_line", F.struct(-F.col("n"), "business_line"))
                                        .alias("business_line"))


def product_lookup(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """(file_id, product, business_line): one row per distinct product; the last row wins."""
    data = mapping_rows(rows).join(columns, ["file_id", "sheet"]).filter(F.col("row_no") > 0)
    pairs = data.select("file_id", "row_no",
                        F.try_element_at("cells", F.col("p_pos") + 1).alias("product"),
                        F.try_element_at("cells", F.col("r_pos") + 1).alias("business_line"))
    return (pairs.filter(F.col("product").isNotNull())
            .groupBy("file_id", "product")
            .agg(F.max_by("business_line", "row_no").alias("business_line")))

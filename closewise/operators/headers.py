"""Header resolution: which column of each file feeds which canonical field.

Headers are data, not schema: the header row of each routed sheet is exploded
to (file_id, position, cell) and joined to the column map, so a file with
renamed, re-cased or padded headers still resolves.  Both the header rows and
the column map are small (one row per file, a fixed map), so this never
touches the data rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closewise.functions.text import fold, strip

RECEIPT_FIELDS = ("broker", "tax_id", "policy_no", "policy_no_internal", "receipt_no", "receipt_no_internal",
                  "type", "handling", "duration", "status", "billing_date", "effective_date", "premium",
                  "commission_gross", "commission_net", "commission_extra", "commission", "cancel_date",
                  "product", "insurer")
# Column groups of the receipt layout: every listed header's column takes part.
RECEIPT_GROUPS = ("number_check", "number_fix", "date_check", "date_fix", "expected")


def header_cells(headers: DataFrame) -> DataFrame:
    """(file_id, layout, position, cell) for every cell of each header row."""
    return headers.select("file_id", "layout", F.posexplode("header").alias("position", "cell"))


def column_names(headers: DataFrame) -> DataFrame:
    """(file_id, names): header cells trimmed; an empty or null one is named 'Unnamed: <position>'."""
    names = F.transform("header", lambda c, i: F.when(F.coalesce(strip(c), F.lit("")) == "",
                                                      F.concat(F.lit("Unnamed: "), i.cast("string")))
                        .otherwise(strip(c)))
    return headers.select("file_id", names.alias("names"), F.size("header").alias("n_columns"))


def resolve_loose(cells: DataFrame, column_map: DataFrame, layout: str) -> DataFrame:
    """Per (file_id, field, header): the first exact position, else the first after trim and lower-case."""
    cm = F.broadcast(column_map.filter(F.col("layout") == layout)
                     .select("field", "header", "header_rank", fold(F.col("header")).alias("key"))
                     .dropDuplicates(["field", "header_rank"]))
    hc = cells.filter(F.col("cell").isNotNull()).select("file_id", "position", "cell", fold(F.col("cell")).alias("key"))
    j = hc.join(cm, "key")
    kind = F.when(F.col("cell") == F.col("header"), 0).otherwise(1)
    return (j.groupBy("file_id", "field", "header", "header_rank")
            .agg(F.min_by("position", F.struct(kind, F.col("position"))).alias("position")))


def resolve_exact(cells: DataFrame, column_map: DataFrame, layouts) -> DataFrame:
    """Per (file_id, field, header): the first position whose cell equals the header exactly."""
    cm = F.broadcast(column_map.filter(F.col("layout").isin(*layouts))
                     .select("layout", F.col("header").alias("cell"), "field", "header", "header_rank")
                     .dropDuplicates(["layout", "field", "header_rank"]))
    j = cells.join(cm, ["layout", "cell"])
    return j.groupBy("file_id", "field", "header", "header_rank").agg(F.min("position").alias("position"))


def chosen_columns(resolved: DataFrame) -> DataFrame:
    """Per (file_id, field): the column of the lowest-ranked header that found one."""
    return (resolved.groupBy("file_id", "field")
            .agg(F.min_by(F.struct("position", "header"), "header_rank").alias("c"))
            .select("file_id", "field", "c.position", "c.header"))


def expected_headers(column_map: DataFrame) -> list[str]:
    """The expected receipt headers in rank order (the column map is a fixed, small table)."""
    rows = (column_map.filter((F.col("layout") == "receipt") & (F.col("field") == "expected"))
            .dropDuplicates(["header_rank"]).orderBy("header_rank").select("header").collect())
    return [r[0] for r in rows]


def receipt_spec(headers: DataFrame, column_map: DataFrame, expected: list[str]) -> DataFrame:
    """One row per receipt file: names, field positions and column groups.

    Fields are pos_<field> (null when absent).  Groups are arrays of positions,
    each column once, in the rank order of the first header that chose it.
    """
    cells = header_cells(headers)
    resolved = resolve_loose(cells, column_map, "receipt")
    chosen = chosen_columns(resolved)
    singles = chosen.groupBy("file_id").agg(
        *[F.max(F.when(F.col("field") == f, F.col("position"))).alias(f"pos_{f}") for f in RECEIPT_FIELDS])
    group_cols = (resolved.filter(F.col("field").isin(*RECEIPT_GROUPS))
                  .groupBy("file_id", "field", "position").agg(F.min("header_rank").alias("rank")))
    groups = group_cols.groupBy("file_id").agg(
        *[F.transform(F.array_sort(F.collect_list(F.when(F.col("field") == g, F.struct("rank", "position")))),
                      lambda s: s["position"]).alias(g) for g in RECEIPT_GROUPS])
    present = (resolved.filter(F.col("field") == "expected")
               .groupBy("file_id").agg(F.collect_set("header").alias("present")))
    tipo = F.lit("tipo")
    at = lambda name: F.nullif(F.array_position(F.transform("header", lambda c: strip(c)), F.lit(name)), F.lit(0)) - 1
    spec = (headers.select("file_id", "header", at("Producto").alias("_producto"), at("Empresa").alias("_empresa"))
            .join(column_names(headers), "file_id")
            .join(singles, "file_id", "left").join(groups, "file_id", "left").join(present, "file_id", "left"))
    exp = F.array(*[F.lit(h) for h in expected]).cast("array<string>")
    missing = F.filter(exp, lambda h: ~F.array_contains(F.coalesce("present", F.array().cast("array<string>")), h))
    return spec.select(
        "file_id", "header", "names", "n_columns",
        *[f"pos_{f}" for f in RECEIPT_FIELDS],
        *[F.coalesce(F.col(g), F.array().cast("array<int>")).alias(g) for g in RECEIPT_GROUPS],
        missing.alias("missing_expected"),
        F.col("_producto").cast("int").alias("pos_product_exact"),
        F.col("_empresa").cast("int").alias("pos_company_code"),
        (fold(F.try_element_at("header", F.col("pos_type") + 1)) == tipo).alias("type_is_tipo"),
    )


def file_columns(spec: DataFrame, headers: DataFrame, column_map: DataFrame) -> DataFrame:
    """One row per file and header position: trimmed name and the receipt fields it feeds."""
    chosen = chosen_columns(resolve_loose(header_cells(headers), column_map, "receipt"))
    fed = chosen.groupBy("file_id", "position").agg(F.array_sort(F.collect_set("field")).alias("fields"))
    cols = spec.select("file_id", F.posexplode("names").alias("position", "source_name"))
    return (cols.join(fed, ["file_id", "position"], "left")
            .select("file_id", F.col("position").cast("int").alias("position"), "source_name",
                    F.coalesce("fields", F.array().cast("array<string>")).alias("fields")))


SALES_SINGLE = ("company_code", "month", "month_first", "month_fallback")
SALES_MULTI = ("income", "ceded", "ceded_fallback", "month_date")


def sales_spec(headers: DataFrame, column_map: DataFrame, layouts) -> DataFrame:
    """One row per sales file: exact-match column positions of its layout's fields.

    income, ceded, ceded_fallback: every header present (summed); month_date: every
    present header in rank order, as struct<header, position>; single fields take
    the lowest-ranked header present.
    """
    resolved = resolve_exact(header_cells(headers), column_map, layouts)
    agg = []
    for f in SALES_MULTI:
        entries = F.array_sort(F.collect_list(F.when(F.col("field") == f,
                                                     F.struct("header_rank", "header", "position"))))
        agg.append(F.transform(entries, lambda e: F.struct(e["header"].alias("header"),
                                                           e["position"].alias("position"))).alias(f))
    for f in SALES_SINGLE:
        agg.append(F.min_by(F.when(F.col("field") == f, F.struct("header", "position")),
                            F.when(F.col("field") == f, F.col("header_rank"))).alias(f))
    spec = resolved.groupBy("file_id").agg(*agg)
    product = F.nullif(F.array_position("header", F.lit("Producto")), F.lit(0)) - 1
    return (headers.select("file_id", "layout", product.cast("int").alias("product_pos"))
            .join(spec, "file_id", "left"))

"""Broker notices: which findings a broker must act on, drafted as one notice per file.

Only the text is built; nothing is sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closewise.operators.rules import CATALOGUE, OWN_TEXT

# Texts addressed to the broker for rules that carry their own wording (%d is the count).
BROKER_TEXT = {
    1: "Hay %d productos que no figuran en su hoja de mapeo de ramos; indíquenos el ramo de cada uno.",
    2: "Hay %d compañías aseguradoras que no reconocemos; revise el nombre de la entidad.",
    13: "Hay %d recibos con prima positiva y comisión cero; confirme la comisión de cada uno.",
    18: "Hay %d recibos anulados antes de su fecha de facturación; revise ambas fechas.",
}


def _text(rule: Column, n: Column, field: Column) -> Column:
    desc = F.create_map(*[x for r, v in CATALOGUE.items() for x in (F.lit(r), F.lit(v[4]))])
    text = F.format_string("Revise %d casos del campo %s (%s).", n, field, F.element_at(desc, rule))
    for r, t in BROKER_TEXT.items():
        text = F.when(rule == r, F.format_string(t, n)).otherwise(text)
    return text


def select_manual(findings: DataFrame) -> DataFrame:
    """Findings needing broker action, numbered per file: errors first, then warnings, by finding id."""
    own = F.col("rule").isin(*OWN_TEXT)
    f = findings.filter(F.col("bucket").isin("error", "warning") & (own | ~F.col("auto_fixable")))
    w = Window.partitionBy("file_id").orderBy(F.when(F.col("bucket") == "error", 0).otherwise(1), "id")
    return f.select("file_id", F.row_number().over(w).cast("int").alias("position"), "rule", "field", "n",
                    own.alias("own_text"), _text(F.col("rule"), F.col("n"), F.col("field")).alias("text"))


def brokers(files: DataFrame, inbox_files: DataFrame, validate_routes: DataFrame, companies: DataFrame) -> DataFrame:
    """(file_id, broker): the route company's legal name, else the file name before its first '.'."""
    names = companies.select("company_id", F.col("legal_name"))
    j = (files.join(inbox_files.select("file_id", "file_name"), "file_id")
         .join(validate_routes.select("file_id", "company_id"), "file_id", "left")
         .join(names, "company_id", "left"))
    return j.select("file_id", F.coalesce("legal_name", F.substring_index("file_name", ".", 1)).alias("broker"))


def render(files_brokers: DataFrame, manual: DataFrame) -> DataFrame:
    """One notice per validated file; an all-clear notice when it has nothing to act on."""
    iss = (manual.groupBy("file_id")
           .agg(F.transform(F.array_sort(F.collect_list(F.struct("position", "text"))), lambda s: s["text"])
                .alias("issues")))
    j = files_brokers.join(iss, "file_id", "left").withColumn(
        "issues", F.coalesce("issues", F.array().cast("array<string>")))
    n = F.size("issues")
    numbered = F.array_join(F.transform("issues", lambda t, i: F.format_string("%d. %s", i + 1, t)), "\n")
    subject = F.when(n > 0, F.format_string("Incidencias en su fichero de recibos - %s", F.col("broker"))) \
        .otherwise(F.format_string("Fichero de recibos validado sin incidencias - %s", F.col("broker")))
    body = F.when(n > 0, F.format_string(
        "Estimados %s:\n\nAl validar su fichero hemos encontrado lo siguiente:\n\n%s\n\n"
        "Les rogamos que nos envíen el fichero corregido.\n", F.col("broker"), numbered)) \
        .otherwise(F.format_string("Estimados %s:\n\nSu fichero se ha validado sin incidencias. "
                                   "No es necesaria ninguna acción.\n", F.col("broker")))
    return j.select("file_id", "broker", (n > 0).alias("has_issues"), n.cast("bigint").alias("n_issues"),
                    subject.alias("subject"), body.alias("body"), "issues")

"""Proposals for names that no lookup knows: a business line per product, a catalogue name per insurer.

Insurer names are searched by edit distance without comparing every name with the whole catalogue: two names at most
two edits apart share a form that is left when up to two characters are deleted from each, so an equi-join on those
forms finds all candidates, and the true distance is worked out for these alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closewise.functions.text import fold

MAX_EDITS = 2


def _deletions(name: Column) -> Column:
    """Hashes of `name` and of all forms of it with one or two characters deleted."""
    # Without characters i < j; 0 stands for none.
    without = lambda i, j: F.concat(F.substr(name, F.lit(1), F.greatest(i - 1, F.lit(0))),
                                    F.substr(name, i + 1, j - i - 1), F.substr(name, j + 1))
    shorter = F.flatten(F.transform(F.sequence(F.lit(1), F.length(name)), lambda j: F.transform(
        F.sequence(F.lit(0), j - 1), lambda i: F.xxhash64(without(i, j)))))
    return F.when(name == "", F.array(F.xxhash64(name))).otherwise(
        F.array_distinct(F.array_append(shorter, F.xxhash64(name))))


def nearest_insurers(names: DataFrame, insurers: DataFrame) -> DataFrame:
    """(key, proposal) for every folded name at most two edits from a catalogue name or short name.

    `names` holds distinct folded names in `key`.  The nearest entry wins, then the smallest full name; its short
    name is proposed, or its full name if it has none.
    """
    known = (insurers.select("insurer", "short_name", F.explode(F.array("insurer", "short_name")).alias("name"))
             .filter(F.col("name").isNotNull()).select("insurer", "short_name", fold(F.col("name")).alias("name")))
    # One number: no name much longer than the longest known one can be near any, and long texts have many forms.
    longest = known.agg(F.max(F.length("name"))).first()[0] or 0
    forms = (names.filter(F.length("key") <= longest + MAX_EDITS)
             .select("key", F.explode(_deletions(F.col("key"))).alias("form")))
    candidates = (forms.join(known.withColumn("form", F.explode(_deletions(F.col("name")))), "form")
                  .select("key", "name", "insurer", "short_name").distinct()
                  .withColumn("edits", F.levenshtein("key", "name")).filter(F.col("edits") <= MAX_EDITS))
    return candidates.groupBy("key").agg(
        F.min_by(F.coalesce("short_name", "insurer"), F.struct("edits", "insurer", "short_name")).alias("proposal"))


def propose_mappings(products: DataFrame, insurer_names: DataFrame, usual_lines: DataFrame,
                     insurers: DataFrame) -> DataFrame:
    """(file_id, kind, value, n_receipts, proposal) for every unmapped product and unknown insurer of a file.

    Names compare without regard to case and edge spaces; `usual_lines` holds such folded products.
    """
    wanted = insurer_names.select(fold(F.col("v")).alias("key")).distinct()
    proposals = (usual_lines.select(F.lit("product").alias("kind"), F.col("product").alias("key"),
                                    F.col("business_line").alias("proposal"))
                 .unionByName(nearest_insurers(wanted, insurers).select(F.lit("insurer").alias("kind"), "key", "proposal")))
    values = (products.select("file_id", F.lit("product").alias("kind"), "v", "n_receipts")
              .unionByName(insurer_names.select("file_id", F.lit("insurer").alias("kind"), "v", "n_receipts")))
    return (values.withColumn("key", fold(F.col("v"))).join(proposals, ["kind", "key"], "left")
            .select("file_id", "kind", F.col("v").alias("value"), F.col("n_receipts").cast("bigint"), "proposal"))

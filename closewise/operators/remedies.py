"""What the automatic repairs leave behind, and what to do about each finding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What to do about the findings of each rule.
SUGGESTIONS = {
    1: "Propose a business line for each product and add it to the file's lookup sheet.",
    2: "Propose the catalogue's short name for each insurer.",
    4: "Check whether the missing columns were renamed or removed.",
    5: "Propose the receipt type's name in place of its number.",
    6: "Swap the duration and instalment columns.",
    7: "Assign the placeholder tax id.",
    8: "Clean the tax id and compute its letter, or assign the placeholder id.",
    9: "Correct the thousands and decimal separators.",
    10: "Check the commission rate with the insurer.",
    11: "Recompute the gross commission as net plus complementary commission.",
    13: "Report the receipts to the broker; there is no automatic repair.",
    15: "Write the dates in the standard format.",
    17: "Check whether the repeated receipts are legitimate.",
    18: "Check the cancellation date for a wrong year.",
    19: "Remove the spaces at the edges of the text.",
    20: "Check whether the receipts belong to this close.",
}
KEY = ["file_id", "rule", "field"]


def remaining_findings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Findings over the repaired receipts, each with its count before the repairs (0 if it is new)."""
    earlier = before.select(*KEY, F.col("n").alias("n_before"))
    return after.join(earlier, KEY, "left").select(
        *KEY, "bucket", "severity", F.coalesce("n_before", F.lit(0)).cast("bigint").alias("n_before"), "n",
        "auto_fixable")


def remedies(findings: DataFrame, remaining: DataFrame, manual: DataFrame) -> DataFrame:
    """Every finding with a suggested remedy, what the repairs leave of it, and who must act on that."""
    left = remaining.select(*KEY, F.col("n").alias("n_left"))
    asked = manual.select(*KEY).distinct().withColumn("asked", F.lit(True))
    n_left = F.coalesce("n_left", F.lit(0)).cast("bigint")
    texts = F.create_map(*[F.lit(x) for pair in SUGGESTIONS.items() for x in pair])
    return (findings.join(left, KEY, "left").join(asked, KEY, "left")
            .select(*KEY, "n", n_left.alias("n_left"),
                    F.when(n_left == 0, "none").when(F.col("asked"), "broker").otherwise("reviewer").alias("owner"),
                    F.element_at(texts, F.col("rule")).alias("suggestion")))


def invalid_tax_ids(classes: DataFrame) -> DataFrame:
    """Per file and error class: the receipts with such a tax id, and the first of them as an example."""
    wrong = classes.filter(~F.col("class").isin("valid", "vacio"))
    first = F.min_by(F.struct("row_no", "tax_id", "suggestion"), "row_no")
    return (wrong.groupBy("file_id", "class").agg(F.count(F.lit(1)).alias("n"), first.alias("f"))
            .select("file_id", "class", "n", "f.row_no", F.col("f.tax_id").alias("example"), "f.suggestion"))

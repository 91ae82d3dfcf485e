"""Line-first cleaning: lines that fail a rule go, then documents that lost too much of their text.

All work is done by DataFrame functions within a row, so nothing is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closewise.functions.frames import let
from closewise.llm.scratch import unused

_WHITE = r"[\x20\x09-\x0D]"
_WORD = r"[^\x20\x09-\x0D]"
_SYMBOLS = r"[#*$%&|<>]+"
_WINDOW = 5

# A line passes if it ends as a sentence does, perhaps followed by a few quotes or brackets ...
SENTENCE_END = r"""[.!?…。！？؟।:;]["'”’»)\]]*$"""
# ... does not put doubled marks behind word after word ...
MARKED_WORDS = rf"(?:[!?*#$%&]{{2,}}{_WHITE}+{_WORD}*?){{4}}"
# ... does not list links between bars or arrows ...
BARS = "|›•→"
NAVIGATION = rf"(?:[{BARS}][^{BARS}]*){{3}}"
# ... and is not a short line with a phrase that pages repeat around their text.
SHORT = 300
BOILERPLATE = (r"(?i)\b(?:cookie policy|privacy policy|terms of (?:use|service)|all rights reserved|accept (?:all )?cookies|"
               r"enable javascript|click here|read more|sign up now|subscribe to our|share this|lorem ipsum)\b")


def _passes(line: Column) -> Column:
    end = F.substring(F.rtrim(line, F.lit(" \t\r\f\v")), -6, 6)
    has_bar = reduce(lambda a, b: a | b, [F.contains(line, F.lit(bar)) for bar in BARS])
    return ~line.rlike(_WORD) | (end.rlike(SENTENCE_END) & ~line.rlike(MARKED_WORDS) & ~(has_bar & line.rlike(NAVIGATION))
                                 & ~((F.length(line) <= SHORT) & line.rlike(BOILERPLATE)))


def _repeated_words(windows: Column) -> Column:
    """Words inside windows whose hash occurs again, each word counted once."""
    hashed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))

    def again(rows: Column) -> Column:
        alike = lambda row, i: F.get(rows, i)["h"].eqNullSafe(row["h"])
        return F.filter(rows, lambda row, i: alike(row, i + 1) | alike(row, i - 1))

    starts = F.sort_array(F.transform(let(hashed, again), lambda row: row["at"]))
    return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(-_WINDOW).alias("last")),
                       lambda a, at: F.struct((a["n"] + F.least(F.lit(_WINDOW), at - a["last"])).alias("n"), at.alias("last")),
                       lambda a: a["n"])


def clean_lines(documents: DataFrame, max_lost: float = 0.5) -> DataFrame:
    """`documents` with their text cleaned line by line, measures of the given text and a verdict.

    Takes text; a null text is an empty one.  Adds
      n_words, word_chars, n_symbols   words, their characters, and how many of those are markup symbols
      n_dup_lines                      lines with a word that equal an earlier line
      n_repeat_words                   words in five-word windows that occur more than once
      clean_text, lost                 the lines that pass, and the share of the text's characters in the others
      base_failed                      fewer than 10 words, or over 20 % of them repeated
      kept                             not base_failed, and no more than `max_lost` of the text lost
    Lines without a word pass.  Input columns with these names are replaced.
    """
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_text", "lost", "base_failed", "kept"]
    inputs = documents.drop(*new)
    words, lines, hashes, joined, passing, filled, windows = unused(
        inputs, "_words", "_lines", "_hashes", "_joined", "_passing", "_filled", "_windows")
    text, hash_at = F.coalesce("text", F.lit("")), lambda i, k: F.get(F.col(hashes), i + k)
    rows = (inputs.withColumn(words, F.array_remove(F.split(text, f"{_WHITE}+"), ""))
            .withColumn(lines, F.split(text, "\n"))
            .withColumn("n_words", F.size(words).cast("long"))
            .withColumn(hashes, F.transform(words, lambda x: F.xxhash64(x)))
            .withColumn(joined, F.array_join(words, ""))
            .withColumn(passing, F.filter(lines, _passes))
            .withColumn(filled, F.transform(F.filter(lines, lambda x: x.rlike(_WORD)), lambda x: F.xxhash64(x)))
            .withColumn(windows, F.when(F.col("n_words") >= _WINDOW, F.transform(
                F.sequence(F.lit(0), F.col("n_words").cast("int") - _WINDOW),
                lambda i: F.xxhash64(*[hash_at(i, k) for k in range(_WINDOW)]))))
            .withColumn("word_chars", F.length(joined).cast("long")))
    good, all_lines = F.length(F.array_join(passing, "")), F.length(F.array_join(lines, ""))
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    rows = (rows.withColumn("n_symbols", F.col("word_chars") - F.length(F.regexp_replace(joined, _SYMBOLS, "")))
            .withColumn("n_dup_lines", (F.size(filled) - F.size(F.array_distinct(filled))).cast("long"))
            .withColumn("n_repeat_words", F.when(repeats, _repeated_words(F.col(windows))).otherwise(0).cast("long"))
            .withColumn("clean_text", F.array_join(passing, "\n"))
            .withColumn("lost", F.when(F.col("word_chars") > 0, 1 - good / all_lines).otherwise(0.0))
            .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= max_lost)))
    return rows.select(*inputs.columns, *new)

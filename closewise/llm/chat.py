"""Conversations as training texts of limited length, with a loss mask over the assistant's words.

A turn is written `<turn:ROLE>TEXT</turn>` and a line break.  Where a text itself holds such a mark, a
backslash is put behind its `<` (one more, if there are some), which reading the text back takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closewise.functions.frames import let

_END = "</turn>\n"
_BYTES_PER_TOKEN = 4


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def _sums(turns: Column, measure) -> Column:
    """Sums of a measure of the turns before each one, and of all."""
    return F.aggregate(turns, F.array(F.lit(0).cast("long")),
                       lambda sums, t: F.array_append(sums, F.element_at(sums, -1) + measure(t)))


def format_conversations(conversations: DataFrame, budget: int = 4096, history: int = 1024, tokens: str | None = None) -> DataFrame:
    """Training texts of about `budget` tokens at most, one row per window of a conversation.

    Takes conv_id, turn, role and text; other columns are ignored.  Turns are sorted by turn, role and text (a
    null turn first), repeated rows included; null roles and texts are empty.  Returns conv_id, window (0, 1, ...),
    text, n_repeated (turns at its start that an earlier window has too) and loss (start and length, in
    characters, of each assistant text that counts towards the loss).

    Prefix sums of the turns' tokens cut a conversation between turns.  `tokens` names a column with the tokens of each
    text, to which the bytes of a turn's marks are added, so no window of several turns exceeds the budget.  Without it,
    tokens are estimated at four bytes each, and texts of digits or rare scripts can take more than that.  A later
    window first repeats the system turn, if the conversation starts with one, and then as many of the last
    turns as fit in `history`; repeated turns are outside the loss, so every assistant text counts once.  A turn
    longer than a whole window has one to itself.
    """
    blank = F.lit("")
    shown = F.concat(F.lit("<turn:"), F.url_encode("role"), F.lit(">"), escape(F.col("text")), F.lit(_END))
    given = F.col(tokens).cast("long") if tokens else F.lit(None).cast("long")
    size = F.coalesce(F.col("given") + F.octet_length(shown) - F.octet_length("text"),
                      F.ceil(F.octet_length(shown) / _BYTES_PER_TOKEN).cast("long"))
    turns = (conversations.select("conv_id", "turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"), given.alias("given"))
             .select("conv_id", F.struct("turn", "role", "text", shown.alias("shown"), size.alias("size")).alias("t"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns")))
    sized = (turns.withColumn("tokens", _sums(F.col("turns"), lambda t: t["size"]))
             .withColumn("chars", _sums(F.col("turns"), lambda t: F.length(t["shown"]).cast("long")))
             .withColumn("system", (F.get("turns", F.lit(0))["role"] == "system").cast("int")))
    at = lambda sums, i: F.get(F.col(sums), i)
    # What a window after the first has for new turns.
    room = F.lit(budget - history) - F.when(F.col("system") == 1, at("tokens", F.lit(1))).otherwise(0)
    cuts = F.aggregate(
        F.sequence(F.lit(1), F.size("turns")), F.array(F.lit(0)),
        lambda cuts, i: let(F.element_at(cuts, -1), lambda start: F.when(
            (i > start + 1) & (at("tokens", i) - at("tokens", start) > F.when(start == 0, F.lit(budget)).otherwise(F.col("room"))),
            F.array_append(cuts, i - 1)).otherwise(cuts)))
    windows = (sized.withColumn("room", room).withColumn("cuts", cuts)
               # The outer form, as the plain one would add a filter that works out all sums anew for every turn.
               .select("*", F.posexplode_outer("cuts").alias("window", "start"))
               .withColumn("stop", F.coalesce(F.get("cuts", F.col("window") + 1), F.size("turns")))
               .withColumn("past", F.greatest(F.least("system", "start"), F.size(F.filter(
                   "tokens", lambda n: n < at("tokens", F.col("start")) - history))))
               .withColumn("lead", F.when((F.col("start") > 0) & (F.col("system") == 1), 1).otherwise(0)))
    part = lambda start, stop: F.slice("turns", start + 1, stop - start)
    texts = F.concat(part(F.lit(0), F.col("lead")), part(F.col("past"), F.col("stop")))
    before = F.get("chars", F.col("lead")) - at("chars", F.col("past"))
    loss = F.filter(
        F.transform(F.sequence(F.col("start"), F.col("stop") - 1), lambda i: let(F.get("turns", i), lambda t: F.struct(
            (before + at("chars", i) + F.length(F.url_encode(t["role"])) + len("<turn:>")).alias("start"),
            (F.length(t["shown"]) - F.length(F.url_encode(t["role"])) - len("<turn:>" + _END)).cast("long").alias("length"),
            (t["role"] == "assistant").alias("own")))), lambda x: x["own"])
    return windows.select("conv_id", "window", F.array_join(F.transform(texts, lambda t: t["shown"]), "").alias("text"),
                          (F.col("lead") + F.col("start") - F.col("past")).alias("n_repeated"),
                          F.transform(loss, lambda x: F.struct(x["start"], x["length"])).alias("loss"))


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted text."""
    parts = F.split(text, _END)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda p: F.struct(
        F.url_decode(F.regexp_extract(p, "^<turn:([^>]*)>", 1)).alias("role"),
        unescape(F.regexp_replace(p, "^<turn:[^>]*>", "")).alias("text")))


def conversation_digests(conversations: DataFrame, budget: int = 4096, history: int = 1024) -> DataFrame:
    """What the formatted conversations say when read back, as counts and digests per conversation.

    n_turns and turns_sha256 (role, line break, text, line break of each turn) cover the turns; loss_chars and
    loss_sha256 all text under the loss mask, in order; formatted_chars the windows' texts.  They show that
    formatting loses nothing and that each assistant text is learnt once.
    """
    read = read_turns(F.col("text"))
    fresh = F.slice(read, F.col("n_repeated") + 1, F.greatest(F.size(read) - F.col("n_repeated"), F.lit(0)))
    masked = F.transform("loss", lambda x: unescape(F.substring(F.col("text"), x["start"].cast("int") + 1, x["length"].cast("int"))))
    windows = (format_conversations(conversations, budget, history)
               .select("conv_id", F.struct("window", fresh.alias("turns"), F.array_join(masked, "").alias("loss"),
                                           F.length("text").alias("chars")).alias("w"))
               .groupBy("conv_id").agg(F.sort_array(F.collect_list("w")).alias("w"))
               .select("conv_id", F.flatten("w.turns").alias("turns"), F.array_join("w.loss", "").alias("loss"), "w.chars"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return windows.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                          F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                          F.aggregate("chars", F.lit(0).cast("long"), lambda a, n: a + n).alias("formatted_chars"))

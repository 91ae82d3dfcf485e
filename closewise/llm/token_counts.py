"""Token counts of whole texts under a sentencepiece BPE vocabulary.

No piece of such a vocabulary runs on from a word into the next one, so a text's count is the sum over its
words.  Before any text is read, the vocabulary itself is encoded, string by string: those that come out as
one token count as 1 at sight.  Only other words are merged, and each of them once while it is remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"        # how pieces write a space
_REMEMBERED = 400_000


class WordCounts(dict):
    """Tokens of a word that follows a space; more spaces may stand before it."""

    def __init__(self, path: str):
        super().__init__()
        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError(f"{path}: pieces go beyond a word")
        words = [p[1:] for p in pieces if p[:1] == SPACE and SPACE not in p[1:]]
        self.whole = {w: 1 for w, ids in zip(words, self.model.encode(words, num_threads=1)) if len(ids) == 1} | {"": 1}
        self.update(self.whole)

    def __missing__(self, word: str) -> int:
        if len(self) > _REMEMBERED:
            self.clear()
            self.update(self.whole)
        self[word] = n = len(self.model.encode(word))
        return n

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if text[0] == " " or "  " in text or SPACE in text:
            runs = re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE))
            return sum(self[run[1:].replace(SPACE, " ")] for run in runs)
        return sum(map(self.__getitem__, text.split(" ")))


@lru_cache(maxsize=2)
def word_counts(path: str) -> WordCounts:
    return WordCounts(path)


def count_tokens(documents: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """`documents` with n_bytes (UTF-8), n_tokens and over_limit (more than `limit` tokens).

    Counts equal those of sentencepiece over the whole text, without begin and end tokens.  A null text is an
    empty one, with 0 tokens.  `model_path` must be readable on every executor.  Input columns with the new
    names are replaced.
    """

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = word_counts(model_path)
        for texts in batches:
            yield pd.Series([counts.count(t) for t in texts], dtype="int64")

    return (documents.withColumn("n_tokens", tokens("text"))
            .withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
            .withColumn("over_limit", F.col("n_tokens") > limit))

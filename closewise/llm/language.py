"""Language identification by the nearest of several centroids per language.

A text is a vector of its letter n-grams (one to three letters, lower case, word ends included), weighted
by TF-IDF and scaled to length 1.  The training texts of each language are clustered, so that a language
may have several centroids; a text gets the language of the centroid with the largest cosine.  A text
farther from its centroid than any training text by a wide margin is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closewise.llm.scratch import checkpointed
from closewise.llm.shingles import mix

UNDETERMINED = "und"
SIZE = 1 << 13          # n-grams are hashed to so many places
_BATCH = 256


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def gram_counts(text: str | None) -> np.ndarray:
    """Counts of the text's letter n-grams by hashed place; all zero for a text without letters."""
    code = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    letter = _letters()[code]
    if not letter.any():
        return np.zeros(SIZE, dtype=np.float32)
    code = np.where(letter, code, 32)[letter | np.r_[True, letter[:-1]]]     # one blank between words
    code = np.r_[32, code, 32].astype(np.uint64)
    pairs = code[:-1] << np.uint64(21) | code[1:]
    grams = np.concatenate([code[1:-1], pairs, pairs[:-1] << np.uint64(21) | code[2:]])
    return np.bincount((mix(grams) >> np.uint64(51)).astype(np.int64), minlength=SIZE).astype(np.float32)


def vectors(texts, weight: np.ndarray) -> np.ndarray:
    x = np.stack([gram_counts(t) for t in texts])
    x = np.log1p(x) * weight
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def cluster(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """At most `k` centroids of length 1; each first one is the vector farthest from those before it."""
    first = [int(np.argmax(x @ x.mean(0)))]
    while len(first) < min(k, len(x)):
        first.append(int(np.argmin((x @ x[first].T).max(1))))
    centroids = x[first]
    for _ in range(rounds):
        nearest = np.argmax(x @ centroids.T, axis=1)
        centroids = np.stack([x[nearest == c].sum(0) for c in np.unique(nearest)])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
    return centroids


class LanguageModel:
    """Centroids with their languages and the smallest cosine that each accepts."""

    def __init__(self, weight: np.ndarray, centroids: np.ndarray, languages: list[str], least: np.ndarray):
        self.weight, self.centroids, self.languages, self.least = weight, centroids, languages, least

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        if not self.languages:
            return pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "score": 0.0, "accepted": False})
        x = vectors(texts, self.weight)
        cosine = x @ self.centroids.T
        best = np.argmax(cosine, axis=1)
        score = np.clip(cosine[np.arange(len(texts)), best], 0, 1).astype(float)
        known = x.any(axis=1)
        return pd.DataFrame({"lang_pred": np.where(known, np.array(self.languages, dtype=object)[best], UNDETERMINED),
                             "score": np.where(known, score, 0.0), "accepted": known & (score >= self.least[best])})


def fit_languages(labelled: DataFrame, sample: int = 600, centroids: int = 4, margin: float = 0.5) -> LanguageModel:
    """Learn from `labelled` (doc_id, text, lang); rows without a language or text are left out.

    About `sample` texts of each language are used, chosen by a hash of their id.  A text is accepted if its
    cosine is at least `margin` times the smallest one among the training texts of its language.
    """
    rows = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    share = rows.groupBy("lang").agg((F.lit(float(sample)) / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30)) / (1 << 30)
    chosen = checkpointed(rows.join(F.broadcast(share), "lang")     # a row per language, fewer than the model has
                          .where(place < F.col("share")).select("lang", "text"))

    def frequencies(group: pd.DataFrame) -> pd.DataFrame:
        seen = np.sum([gram_counts(t) > 0 for t in group["text"]], axis=0, dtype=np.float64)
        return pd.DataFrame({"n": [len(group)], "seen": [seen]})

    found = chosen.groupBy("lang").applyInPandas(frequencies, "n long, seen array<double>").collect()
    n, seen = sum(r.n for r in found), np.sum([np.array(r.seen) for r in found] or [np.zeros(SIZE)], axis=0)
    weight = np.log((1 + n) / (1 + seen)).astype(np.float32) + np.float32(0.1)

    def centres(group: pd.DataFrame) -> pd.DataFrame:
        x = vectors(group["text"].sort_values(), weight)
        x = x[x.any(axis=1)]
        if not len(x):
            return pd.DataFrame({"lang": [], "centroid": [], "least": []})
        c = cluster(x, centroids)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": list(c), "least": margin * float((x @ c.T).max(1).min())})

    fitted = sorted(chosen.groupBy("lang").applyInPandas(centres, "lang string, centroid array<float>, least double").collect())
    return LanguageModel(weight, np.array([r.centroid for r in fitted], dtype=np.float32).reshape(-1, SIZE),
                         [r.lang for r in fitted], np.array([r.least for r in fitted]))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """`documents` with lang_pred, score (cosine, 0 to 1) and accepted.

    The whole text counts.  A null text, or one without a letter, is `und` with score 0 and not accepted.
    Equal cosines go to the language first in the alphabet.  Input columns with the new names are replaced.
    """
    schema = "struct<lang_pred string, score double, accepted boolean>"

    @F.pandas_udf(schema)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.concat([model.predict(list(texts[k:k + _BATCH])) for k in range(0, len(texts), _BATCH)])

    new = ["lang_pred", "score", "accepted"]
    kept = documents.drop(*new)
    return kept.withColumn("_found", predict("text")).select(*kept.columns, *[F.col("_found")[c].alias(c) for c in new])


def keep_identified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language the model accepts, unchanged."""
    return identify_languages(documents, model).where("accepted").select(documents.columns)

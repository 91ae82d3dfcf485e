"""Fingerprints of documents that can be updated: sums of vectors hashed from their paragraphs.

A fingerprint is an array of longs, each holding three numbers of 20 bits that are added up separately, modulo 2**20.
The sum does not depend on the order of the paragraphs, and a paragraph can be added to it or taken out without the
rest of the text.  A paragraph's vector holds random numbers, which tell texts apart, and for each of its sentences one
random bit per number, by which two fingerprints show how many sentences their texts share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closewise.functions.frames import let

_OFFSETS = (0, 21, 42)                              # of the three numbers in a long; a free bit lies above each
_NUMBERS = sum(((1 << 20) - 1) << at for at in _OFFSETS)
_BITS = sum(1 << at for at in _OFFSETS)
_CARRIES = _BITS << 20
_EXACT = 3                                          # longs of random numbers, by which texts are told apart
_SKETCH = 21                                        # longs of random bits, by which they are compared
_SENTENCES = r"(?<=[.!?…])\s+|(?<=[。！？])|\n"


def _sum(hashes: Column, shift: int, mask: int) -> Column:
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: (
        total + F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(mask))).bitwiseAND(F.lit(_NUMBERS)))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as an array of longs; a null text is an empty one, and blank lines do not count."""
    def parts(pattern: str) -> Column:
        return F.filter(F.split(F.coalesce(text, F.lit("")), pattern), lambda part: F.trim(part) != "")

    hashed = lambda pieces, seed: F.transform(pieces, lambda part: F.xxhash64(F.lit(seed), part))
    exact = let(parts("\n"), lambda p: F.array(*[_sum(hashed(p, seed), 0, _NUMBERS) for seed in range(_EXACT)]))
    bits = let(hashed(parts(_SENTENCES), _EXACT), lambda h: F.array(
        F.size(h).cast("long").bitwiseAND(F.lit(_NUMBERS)), *[_sum(h, shift, _BITS) for shift in range(_SKETCH)]))
    return F.concat(exact, bits)


def with_added(a: Column, b: Column) -> Column:
    """The fingerprint of two texts together, one below the other."""
    return F.zip_with(a, b, lambda x, y: (x + y).bitwiseAND(F.lit(_NUMBERS)))


def with_removed(a: Column, b: Column) -> Column:
    """The fingerprint of text `a` without the paragraphs of text `b`, which must be among its own."""
    return F.zip_with(a, b, lambda x, y: (x.bitwiseOR(F.lit(_CARRIES)) - y).bitwiseAND(F.lit(_NUMBERS)))


def _signs(print_: Column) -> Column:
    """Per random bit, how many more sentences have it set than not."""
    number = lambda word, at: F.shiftrightunsigned(word, at).bitwiseAND(F.lit((1 << 20) - 1))
    n = F.element_at(print_, _EXACT + 1)
    return F.flatten(F.transform(F.slice(print_, _EXACT + 2, _SKETCH), lambda word: F.array(
        *[(2 * number(word, at) - n).cast("double") for at in _OFFSETS])))


def likeness(a: Column, b: Column) -> Column:
    """About the share of sentences that two texts have in common, from 0 to 1; 1 for equal fingerprints.

    The estimate is off by some 0.1.  Texts of over a million sentences are beyond what it can compare.
    """
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)
    near = let(F.struct(_signs(a).alias("a"), _signs(b).alias("b")), lambda v: F.greatest(F.lit(0.0), F.least(
        F.lit(1.0), F.coalesce(F.try_divide(2 * dot(v["a"], v["b"]), dot(v["a"], v["a"]) + dot(v["b"], v["b"])), F.lit(0.0)))))
    return F.when(a == b, 1.0).otherwise(near)


def as_text(print_: Column) -> Column:
    """A fingerprint in hexadecimal digits."""
    return F.array_join(F.transform(print_, lambda word: F.lpad(F.hex(word), 16, "0")), "")


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """`documents` with the column `fingerprint` (see `fingerprint`), which replaces one of that name.

    Texts with the same paragraphs in any order have the same one.  All rows are kept, repeated ones too.
    """
    return documents.withColumn("fingerprint", fingerprint(F.col("text")))

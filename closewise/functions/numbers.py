"""Number parsing.  Amounts are exact decimals, never binary floats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from closewise.functions.frames import let
from closewise.functions.text import strip

MONEY = "decimal(18,4)"
MONEY2 = "decimal(18,2)"
# Plain decimal text: optional minus, digits, optional fraction.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
# Amount typed as text with thousands dots and an optional decimal comma, e.g. 1.234,56.
THOUSANDS = r"^-?[1-9][0-9]{0,2}(\.[0-9]{3})+(,[0-9]+)?\z"


def plain_decimal(c: Column) -> Column:
    """Plain decimal text (edge spaces ignored) as decimal(18,4); anything else is null."""
    return let(strip(c), lambda t: F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(MONEY)))


def amount_or_zero(c: Column) -> Column:
    """An amount cell that counts only if it is plain decimal text, else 0."""
    return F.coalesce(plain_decimal(c), F.lit(0).cast(MONEY))


def round2(c: Column) -> Column:
    """Half-up rounding to cents."""
    return F.round(c, 2).cast(MONEY2)


def decimal_text(c: Column) -> Column:
    """A decimal as plain text without trailing fractional zeros: 12.7500 -> 12.75, 13.0000 -> 13."""
    s = c.cast("string")
    return F.when(s.contains("."), F.regexp_replace(F.regexp_replace(s, "0+$", ""), r"\.$", "")).otherwise(s)


def unthousand(c: Column) -> Column:
    """1.234,56 -> 1234.56: dots deleted, the comma becomes a point."""
    return F.translate(F.regexp_replace(c, r"\.", ""), ",", ".")

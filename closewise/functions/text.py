"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that is Unicode white space (tabs and no-break spaces too).
WHITE_SPACE = "".join(map(chr, (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
                                0x202F, 0x205F, 0x3000)))
# Java regex; (?U) makes \s match the same characters.
_EDGE_CHAR = r"(?U)^\s|\s$"


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def has_edge_space(c: Column) -> Column:
    """True when the text begins or ends with Unicode white space."""
    return c.rlike(_EDGE_CHAR)


def fold(c: Column) -> Column:
    """Key for loose header matching: trimmed and lower-cased, accents kept."""
    return F.lower(strip(c))


def cell(cells: Column, pos: Column) -> Column:
    """Cell at a 0-based position, null when absent or the row is shorter."""
    return F.when(pos.isNotNull(), F.try_element_at(cells, pos + 1))

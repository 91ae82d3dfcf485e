"""Date parsing by explicit patterns.  Spark's pattern parser is strict, so only
real calendar dates parse ('31/02/2026' gives null)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from closewise.functions.frames import let

# Standard forms: ISO date with an optional time, or day/month/year.
_ISO_SHAPE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
DMY = "d/M/yyyy"
_DMY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# Formats the date repair tries, in this order.
FALLBACK_FORMATS = [("d-M-yyyy", r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"),
                    ("yyyy/M/d", r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"),
                    ("d.M.yyyy", r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"),
                    ("M/d/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")]


def parse_date(c: Column) -> Column:
    """'yyyy-MM-dd' with optional ' HH:mm:ss', or 'd/M/yyyy', as a timestamp; else null.

    The shape is looked at first, as a text that a pattern parser rejects costs it far more time than one it reads.
    """
    return let(c, lambda v: F.when(v.rlike(_ISO_SHAPE), v.try_cast("timestamp"))
               .when(v.rlike(_DMY_SHAPE), F.try_to_timestamp(v, F.lit(DMY))))


def parse_fallback_date(c: Column) -> Column:
    """The date repair's formats, first fit wins: d-M-yyyy, yyyy/M/d, d.M.yyyy, M/d/yyyy."""
    return let(c, lambda v: F.coalesce(*[F.when(v.rlike(shape), F.try_to_timestamp(v, F.lit(fmt)))
                                         for fmt, shape in FALLBACK_FORMATS]))


def month_start(ts: Column) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(ts.cast("date"), "month")

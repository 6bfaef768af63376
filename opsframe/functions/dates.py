"""Date and time expressions. Literals are parsed as zone-free ``timestamp_ntz`` values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts(text: str) -> Column:
    """A ``timestamp_ntz`` literal from ``yyyy-MM-dd[ HH:mm:ss[.ffffff]]`` text."""
    return F.lit(text).cast("timestamp_ntz")


def day(text: str) -> Column:
    """A date literal from ``yyyy-MM-dd`` text."""
    return F.lit(text).cast("date")


def from_yyyymmdd(col: Column | str) -> Column:
    """Parse ``yyyyMMdd`` text to a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c, "yyyyMMdd")


def years_crossed(start: Column, end: Column) -> Column:
    """Calendar year boundaries crossed from ``start`` to ``end`` (31 Dec to 1 Jan is 1)."""
    return (F.year(end) - F.year(start)).cast("int")


def us_day_text(col: Column) -> Column:
    """A day as ``MM/dd/yyyy`` text."""
    return F.date_format(col, "MM/dd/yyyy")

"""Calendar expressions: month labels, weekday names and month arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .parsing import col


def month_label(ts) -> Column:
    """``yyyy-MM`` text of a date or timestamp."""
    return F.date_format(col(ts), "yyyy-MM")


def weekday_name(ts) -> Column:
    """English full weekday name (Monday)."""
    return F.date_format(col(ts), "EEEE")


def month_name(ts) -> Column:
    """English full month name (January)."""
    return F.date_format(col(ts), "MMMM")


def month_ordinal(ts) -> Column:
    """year * 12 + month, so calendar-month distances are differences."""
    c = col(ts)
    return F.year(c) * 12 + F.month(c)


def whole_days_between(start, end) -> Column:
    """Whole elapsed days from ``start`` to ``end``, rounded down."""
    return F.floor(F.timestamp_diff("SECOND", col(start), col(end)) / F.lit(86400)).cast("int")


def date_id(d) -> Column:
    """``yyyyMMdd`` as an int."""
    return F.date_format(col(d), "yyyyMMdd").cast("int")

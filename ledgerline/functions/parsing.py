"""Column expressions that turn landed text into typed values.

All parsing goes through ``try_*`` functions, so bad text becomes NULL instead of failing
the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-cell tokens that mean "missing" in landed files read the pandas way.
NA_TOKENS = ["", "nan", "NaN", "N/A", "None", "<NA>"]

# Whole-cell tokens that the load-file preparation turns into missing values.
LOADPREP_NA_TOKENS = ["nan", "NaN", "NAN", "None", "<NA>"]

DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Trim surrounding spaces; an empty result is NULL."""
    t = F.trim(col(c))
    return F.when(t != "", t)


def tokens_to_null(c, tokens=NA_TOKENS) -> Column:
    """A whole cell equal to one of ``tokens`` becomes NULL; other text is kept as is."""
    c = col(c)
    return F.when(~c.isin(*tokens), c)


def keep_numeric_chars(c) -> Column:
    """Drop every character other than digits, '.' and '-'."""
    return F.regexp_replace(col(c), r"[^0-9.\-]", "")


def parse_decimal(c, precision: int, scale: int) -> Column:
    """Text to decimal; unparseable or empty text is NULL."""
    return _try_cast(F.trim(col(c)), f"decimal({precision},{scale})")


def _try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)


def parse_money(c, precision: int = 12, scale: int = 2) -> Column:
    """Warehouse money parsing: keep only digits, '.', '-' and parse to a decimal."""
    return _try_cast(keep_numeric_chars(c), f"decimal({precision},{scale})")


def parse_dollar_amount(c, precision: int = 12, scale: int = 2) -> Column:
    """Exploration money parsing: remove '$' only, then parse (so '1,200' is NULL)."""
    return _try_cast(F.trim(F.regexp_replace(col(c), r"\$", "")),
                     f"decimal({precision},{scale})")


def positive_or_null(c) -> Column:
    """Values of zero or less become NULL."""
    c = col(c)
    return F.when(c > 0, c)


def parse_whole_number(c) -> Column:
    """Trimmed text to int when it is a whole number, else NULL."""
    return _try_cast(F.trim(col(c)), "int")


def parse_landed_timestamp(c) -> Column:
    """Strict ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` text to a zone-less timestamp.

    Text that does not have exactly one of these shapes, or names an impossible date or
    time (February 30th, month 13, hour 25), is NULL. The value does not depend on the
    session time zone.
    """
    c = col(c)
    ok = c.rlike(DATE_TEXT)

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")

    has_time = F.length(c) == 19
    ts = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2),
        F.when(has_time, part(12, 2)).otherwise(F.lit(0)),
        F.when(has_time, part(15, 2)).otherwise(F.lit(0)),
        F.when(has_time, part(18, 2)).otherwise(F.lit(0)).cast("decimal(16,6)"))
    return F.when(ok, ts)

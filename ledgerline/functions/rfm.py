"""RFM (recency, frequency, monetary) scoring expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .parsing import col


def rank_tertile(rank, n) -> Column:
    """Bucket 1-3 of a 1-based rank among ``n``: the tertile of the rank, cut at interpolated edges.

    b = 1 when n = 1, else max(1, ceil(3 (rank - 1) / (n - 1))), in exact integer arithmetic.
    It differs from ``ntile(3)`` when n mod 3 = 2 (the spare row goes to the last bucket).
    """
    r = col(rank).cast("long")
    m = col(n).cast("long") - 1
    ceil_div = F.when(m > 0, (F.lit(3) * (r - 1) + m - 1) / m)
    # Integer ceiling of 3(r-1)/m: floor((3(r-1) + m - 1) / m).
    bucket = F.greatest(F.lit(1), F.floor(ceil_div).cast("int"))
    return F.when(m <= 0, F.lit(1)).otherwise(bucket).cast("int")


def rfm_segment(r, f, m) -> Column:
    """Champions, At Risk, Newbies or Sleeping from the three scores."""
    r, f, m = col(r), col(f), col(m)
    return (F.when((r == 3) & (f >= 2) & (m >= 2), "Champions")
            .when((r <= 2) & (f >= 2), "At Risk")
            .when((r == 3) & (f == 1), "Newbies")
            .otherwise("Sleeping"))


def rfm_code(r, f, m) -> Column:
    """The three score digits as text, e.g. '321'."""
    return F.concat(col(r).cast("string"), col(f).cast("string"), col(m).cast("string"))

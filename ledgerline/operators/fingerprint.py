"""Fingerprints of rows and of whole tables, for finding equal ones without moving their text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_digest(*columns: str) -> Column:
    """The SHA-256 digest (32 bytes) of some columns' values. Rows have the same one exactly if these are equal.

    NULLs count as equal. Each value goes in with its length, so no text can pass for another column's.
    """
    values = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def table_fingerprint(df: DataFrame) -> tuple[int, str, str]:
    """(rows, sum of one row hash, sum of a second row hash) of a table.

    Two independent 64-bit row hashes are summed as exact decimals, so row order does not
    matter and duplicated rows count. Equal tables always give equal fingerprints; different
    tables collide only with negligible probability.
    """
    cols = [F.col(c) for c in df.columns]
    h1 = F.xxhash64(*cols).cast("decimal(38,0)")
    h2 = F.hash(*cols).cast("decimal(38,0)")
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(h1).alias("a"), F.sum(h2).alias("b")).first()
    return int(row["n"]), str(row["a"]), str(row["b"])

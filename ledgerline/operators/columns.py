"""Column-level DataFrame utilities for landed files: header clean-up, drops, defaults, updates."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalized_name(name: str) -> str:
    """Header clean-up: strip, lower-case, each space becomes '_'."""
    return name.strip().lower().replace(" ", "_")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised header (``Transaction ID`` -> ``transaction_id``)."""
    return df.toDF(*[normalized_name(c) for c in df.columns])


def drop_columns(df: DataFrame, names=(), containing=()) -> DataFrame:
    """Drop columns by exact name or by substring (e.g. merge suffixes ``_x``, ``_y``); absent names are ignored."""
    doomed = [c for c in df.columns if c in set(names) or any(s in c for s in containing)]
    return df.drop(*doomed)


def drop_duplicate_columns(df: DataFrame) -> DataFrame:
    """Keep the first of several same-named columns (by position)."""
    seen, keep = set(), []
    tmp = [f"_c{i}" for i in range(len(df.columns))]
    positional = df.toDF(*tmp)
    for i, name in enumerate(df.columns):
        if name not in seen:
            seen.add(name)
            keep.append(F.col(tmp[i]).alias(name))
    return positional.select(*keep)


def ensure_column(df: DataFrame, name: str, default) -> DataFrame:
    """Add ``name`` with a constant default when the column is missing."""
    return df if name in df.columns else df.withColumn(name, F.lit(default))


def update_where(df: DataFrame, predicate: Column, column: str, value) -> DataFrame:
    """Overwrite one column on the rows matching ``predicate`` (e.g. one customer's tier)."""
    v = value if isinstance(value, Column) else F.lit(value)
    return df.withColumn(column, F.when(predicate, v).otherwise(F.col(column)))


def map_labels(c, mapping: dict) -> Column:
    """Dictionary relabelling; values missing from ``mapping`` become NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), F.col(c) if isinstance(c, str) else c)


def scale_units(c, divisor: float) -> Column:
    """Divide by a unit (1_000 for thousands, 1_000_000 for millions) as a double."""
    return (F.col(c) if isinstance(c, str) else c).cast("double") / float(divisor)

"""Branches that stand in the branch dimension under several spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OUTPUT_ORDER = ["branch", "city", "country", "region", "department", "manager"]


def plain_text(c: Column) -> Column:
    """A text without case, outer white space and the length of inner white space."""
    return F.trim(F.regexp_replace(F.lower(c), r"\s+", " "))


def branch_spellings(dim_branch: DataFrame, facts: DataFrame) -> DataFrame:
    """Each spelling of the branches that have several, with the main one it should take.

    The main spelling of a branch has the fewest missing parts, then the most facts, then the
    smallest parts. ``difference`` tells how a row differs from it: in ``spelling`` only, by
    ``missing`` parts, or in ``other`` ways, which no clean-up may merge.
    """
    used = facts.groupBy(*OUTPUT_ORDER).agg(F.count(F.lit(1)).alias("facts"))
    same = [dim_branch[c].eqNullSafe(used[c]) for c in OUTPUT_ORDER]
    rows = (dim_branch.join(used, same, "left")
            .select(*[dim_branch[c] for c in OUTPUT_ORDER], F.coalesce("facts", F.lit(0)).alias("facts"),
                    plain_text(dim_branch["branch"]).alias("group")))
    missing = sum((F.col(c).isNull().cast("int") for c in OUTPUT_ORDER), F.lit(0))
    parts = [F.struct(F.col(c).isNull(), F.col(c)) for c in OUTPUT_ORDER]  # missing parts come last
    best = (rows.groupBy("group")
            .agg(F.count(F.lit(1)).alias("spellings"),
                 F.min_by(F.struct(*OUTPUT_ORDER), F.struct(missing, -F.col("facts"), *parts)).alias("main"))
            .where("spellings > 1"))
    every = lambda rule: F.forall(F.array(*[rule(F.col(c), F.col("main")[c]) for c in OUTPUT_ORDER]), lambda x: x)
    alike = lambda own, main: plain_text(own).eqNullSafe(plain_text(main))
    difference = (F.when(every(lambda own, main: own.eqNullSafe(main)), "main").when(every(alike), "spelling")
                  .when(every(lambda own, main: own.isNull() | alike(own, main)), "missing").otherwise("other"))
    return rows.join(best, "group").select(*OUTPUT_ORDER, "spellings", "facts", difference.alias("difference"),
                                           *[F.col("main")[c].alias(f"main_{c}") for c in OUTPUT_ORDER])

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared_tables import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its least node.

    Each step ties every node's larger neighbours, then its smaller ones, to the least node
    around it. Paths shrink to stars in about log(length) steps, the table never grows, and
    nothing is gathered per node. Null ends and links of a node to itself are ignored.
    """
    a, b = F.col("a"), F.col("b")
    stars = stored(links.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(), "links")
    before = None
    while True:
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == before:
            return (stars.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
                    .unionByName(stars.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()))
        before = now
        both = stars.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            stars.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        large = both.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        root = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (large.join(root, "hi").where(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
                 .unionByName(root.select("hi", F.col("m").alias("lo"))).distinct())
        stars = stored(small, "links")

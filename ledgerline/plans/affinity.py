"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_affinity(sales: DataFrame) -> DataFrame:
    """Per pair of products: the customers of each and of both, support and lift.

    Each customer becomes the sorted list of their products, and customers with equal lists
    are counted together, so sales are never joined with sales and the pairs come from a
    table with one row per combination of products.
    """
    baskets = (sales.groupBy("customer_id").agg(F.array_sort(F.collect_set("product_name")).alias("products"))
               .groupBy("products").agg(F.count(F.lit(1)).alias("customers")))
    later = lambda name, at: F.slice("products", at + 2, F.size("products"))
    pairs = F.flatten(F.transform("products", lambda a, at: F.transform(later(a, at), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    both = (baskets.select(F.explode(pairs).alias("pair"), "customers")
            .groupBy(F.col("pair.a").alias("product_a"), F.col("pair.b").alias("product_b"))
            .agg(F.sum("customers").alias("customers_both")))
    each = baskets.select(F.explode("products").alias("product"), "customers").groupBy("product").agg(F.sum("customers").alias("n"))
    total = baskets.agg(F.sum("customers").alias("total"))  # one row
    share = lambda top, bottom: top.cast("double") / bottom.cast("double")
    n_both, n_a, n_b, n = (F.col(c) for c in ("customers_both", "customers_a", "customers_b", "total"))
    return (both.join(each.select(F.col("product").alias("product_a"), F.col("n").alias("customers_a")), "product_a")
            .join(each.select(F.col("product").alias("product_b"), F.col("n").alias("customers_b")), "product_b")
            .crossJoin(F.broadcast(total))
            .select("product_a", "product_b", "customers_a", "customers_b", "customers_both", share(n_both, n).alias("support"),
                    (n_both.cast("double") * n / (n_a.cast("double") * n_b)).alias("lift")))

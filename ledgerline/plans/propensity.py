"""How likely each customer is to buy again soon.

A logistic regression learns from the past: what each customer looked like one window before
a reference time, and whether they bought in that window. It then rates the customers as
they look at the reference time. The same is done one window earlier, where the outcome is
known, as a backtest; nothing after that earlier time enters it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["purchases", "recent_purchases", "days_since_last", "days_since_first"]


def purchase_history(sales: DataFrame, at: dt.datetime) -> DataFrame:
    """What is known of each customer at a time: how often, how lately and since when they buy.

    All of it is on a logarithmic scale, where one purchase more matters less the more there are.
    """
    days = lambda c: F.date_diff(F.lit(at), c)
    known = (sales.where(F.col("transaction_date") < F.lit(at)).groupBy("customer_id")
             .agg(F.count(F.lit(1)).alias("purchases"), F.count_if(days(F.col("transaction_date")) <= 365).alias("recent_purchases"),
                  days(F.max("transaction_date")).alias("days_since_last"), days(F.min("transaction_date")).alias("days_since_first")))
    known = known.select("customer_id", *[F.log1p(c).alias(c) for c in FEATURES])
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known).select("customer_id", "features")


def buyers(sales: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The customers with a sale from ``start`` up to ``end``."""
    inside = (F.col("transaction_date") >= F.lit(start)) & (F.col("transaction_date") < F.lit(end))
    return sales.where(inside).select("customer_id").distinct()


def repurchase_scores(sales: DataFrame, at: dt.datetime, window: dt.timedelta = dt.timedelta(days=90)) -> DataFrame:
    """(customer_id, score): the chance of a purchase in the window from ``at``, by sales before it.

    Where there is no earlier window to learn from, everyone has a chance of one half.
    """
    before = at - window
    bought = buyers(sales, before, at).withColumn("label", F.lit(1.0))
    past = purchase_history(sales, before).join(bought, "customer_id", "left").fillna(0.0, ["label"]).persist()
    now = purchase_history(sales, at)
    try:
        if past.isEmpty():
            return now.select("customer_id", F.lit(0.5).alias("score"))
        model = LogisticRegression(regParam=0.001, maxIter=50).fit(past)
    finally:
        past.unpersist()
    # Sums in another order change the last digits; rounding keeps repeated runs equal.
    return model.transform(now).select("customer_id", F.round(vector_to_array("probability")[1], 6).alias("score"))


def repurchase_propensity(sales: DataFrame, at: dt.datetime, window: dt.timedelta = dt.timedelta(days=90)) -> DataFrame:
    """Each customer's chance to buy in the window from ``at``, with the backtest one window earlier.

    ``backtest_score`` and ``bought`` are missing for customers without a sale before that.
    """
    before = at - window
    sales = sales.where(F.col("transaction_date") < F.lit(at)).select("customer_id", "transaction_date")
    known = repurchase_scores(sales, before, window).withColumnRenamed("score", "backtest_score")
    bought = buyers(sales, before, at).withColumn("_bought", F.lit(True))
    return (repurchase_scores(sales, at, window).join(known, "customer_id", "left").join(bought, "customer_id", "left")
            .select("customer_id", "score", "backtest_score",
                    F.when(F.col("backtest_score").isNotNull(), F.coalesce("_bought", F.lit(False))).alias("bought")))

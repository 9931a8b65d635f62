"""How customers move from quarter to quarter, between buying and not buying and between segments.

Facts are first added up per customer and quarter. Everything after that works on these few
rows per customer, so a customer with very many orders is no heavier than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import calendar as C
from ..functions import rfm as R
from ..operators.ranking import global_row_number
from .measures import REVENUE_TYPE, line_revenue


def quarter_number(at) -> Column:
    """Calendar quarters counted through, so that neighbours differ by one."""
    return F.year(at) * 4 + F.quarter(at) - 1


def _year_and_quarter() -> list[Column]:
    return [F.floor(F.col("q") / 4).cast("int").alias("year"), (F.col("q") % 4 + 1).cast("int").alias("quarter")]


def revenue_bridge(sales: DataFrame) -> DataFrame:
    """Each quarter's change in revenue by what its customers did since the quarter before.

    Customers are new, returned (after a quarter or more without a sale), grown, shrunk,
    steady or lost. The changes of a quarter add up to the change in total revenue.
    """
    per = (sales.groupBy("customer_id", quarter_number("transaction_date").alias("q"))
           .agg(F.sum(line_revenue()).cast(REVENUE_TYPE).alias("revenue")))
    last = sales.agg(F.max(quarter_number("transaction_date")).alias("q")).select("q").scalar()
    own = Window.partitionBy("customer_id").orderBy("q")
    before, after = F.lag("q").over(own), F.lead("q").over(own)
    change = F.col("revenue") - F.when(before == F.col("q") - 1, F.lag("revenue").over(own)).otherwise(0)
    movement = (F.when(before.isNull(), "new").when(before < F.col("q") - 1, "returned")
                .when(change > 0, "grown").when(change < 0, "shrunk").otherwise("steady"))
    gone = (F.col("q") < last) & (after.isNull() | (after > F.col("q") + 1))

    def entry(q: Column, what: Column, value: Column) -> Column:
        return F.struct(q.alias("q"), what.alias("movement"), value.cast(REVENUE_TYPE).alias("change"))
    bought = entry(F.col("q"), movement, change)
    entries = F.when(gone, F.array(bought, entry(F.col("q") + 1, F.lit("lost"), -F.col("revenue")))).otherwise(F.array(bought))
    return (per.select(entries.alias("entries")).select(F.inline("entries")).groupBy("q", "movement")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("change").cast(REVENUE_TYPE).alias("revenue_change"))
            .select(*_year_and_quarter(), "movement", "customers", "revenue_change"))


def segments_by_quarter(facts: DataFrame, until) -> DataFrame:
    """(q, customer_id, monetary, segment) of every customer at the end of each quarter with facts.

    Customers are scored by what they had bought by then, among all customers of that time.
    Quarters that end after ``until`` are left out.
    """
    end = F.add_months(F.date_trunc("quarter", "transaction_date"), 3).cast("timestamp_ntz")
    # One row per calendar quarter: a short list, whatever the number of facts.
    ends = {r["q"]: r["end"] for r in facts.select(quarter_number("transaction_date").alias("q"), end.alias("end"))
            .where(F.col("end") <= F.lit(until).cast("timestamp_ntz")).distinct().collect()}
    if not ends:
        return facts.sparkSession.createDataFrame([], "q int, customer_id string, monetary decimal(28,4), segment string")
    per = (facts.where(F.col("customer_id").isNotNull()).groupBy("customer_id", quarter_number("transaction_date").alias("q"))
           .agg(F.max("transaction_date").alias("last"), F.count(F.lit(1)).alias("n"), F.sum(line_revenue()).alias("amount"))
           .where(F.col("q") <= max(ends)))
    own = Window.partitionBy("customer_id").orderBy("q")
    so_far = own.rowsBetween(Window.unboundedPreceding, 0)
    known = F.array(*[F.struct(F.lit(q).alias("q"), F.lit(at).cast("timestamp_ntz").alias("end")) for q, at in sorted(ends.items())])
    # The figures of a quarter stand until the customer's next quarter with facts.
    standing = (per.select("customer_id", "q", F.lead("q", 1, max(ends) + 1).over(own).alias("next"), F.max("last").over(so_far).alias("last"),
                           F.sum("n").over(so_far).alias("frequency"), F.sum("amount").over(so_far).cast("decimal(28,4)").alias("monetary"))
                .withColumn("at", F.explode(F.filter(known, lambda k: (k["q"] >= F.col("q")) & (k["q"] < F.col("next")))))
                .select("at.q", "customer_id", "frequency", "monetary", C.whole_days_between(F.col("last"), F.col("at.end")).alias("recency")))
    for metric in ("recency", "frequency", "monetary"):
        standing = global_row_number(standing, ["q", metric, "customer_id"], f"{metric}_rank")
    # Ranks run through all quarters; those of a quarter start after the rows of the earlier ones.
    sizes = (standing.groupBy("q").agg(F.count(F.lit(1)).alias("n"), (F.min("recency_rank") - 1).alias("earlier")))
    r, f, m = (R.rank_tertile(F.col(f"{metric}_rank") - F.col("earlier"), F.col("n")) for metric in ("recency", "frequency", "monetary"))
    return (standing.join(F.broadcast(sizes), "q").select("q", "customer_id", "monetary", (4 - r).alias("r"), f.alias("f"), m.alias("m"))
            .select("q", "customer_id", "monetary", R.rfm_segment("r", "f", "m").alias("segment")))


def segment_flow(facts: DataFrame, until) -> DataFrame:
    """Customers per segment at the end of the quarter before (NULL: not yet a customer) and of this one."""
    own = Window.partitionBy("customer_id").orderBy("q")
    return (segments_by_quarter(facts, until).withColumn("from_segment", F.lag("segment").over(own))
            .groupBy("q", "from_segment", F.col("segment").alias("to_segment"))
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("monetary").cast(REVENUE_TYPE).alias("monetary"))
            .select(*_year_and_quarter(), "from_segment", "to_segment", "customers", "monetary"))

"""Exploration rule set: landed lines -> the cleaned analysis table, and the analyses on it.

Cleaning rules, in order (all lines of all batches, in load order):

1. Whole cells '', nan, NaN, N/A, None and <NA> are missing.
2. Parse price (after removing '$'), quantity and date; failures are NULL, rows kept.
3. A negative price is a refund (``is_refund`` 1); the price becomes absolute; the price
   category (> 500 High) is taken now; then a zero price is missing and a quantity of
   zero or less becomes 1.
4. Drop exact duplicates, then later lines of each transaction id (missing ids form one
   group), then lines without a customer.
5. A missing price takes the median of its raw product name, then the overall median of
   the prices so filled.
6. Canonical product (with 'ear' as Headphones), standard status, payment lower-cased
   without white space, ids and payment capitalised like ``str.capitalize``.
7. ``total_amount`` is quantity x price (0 for refunds); ``value_tier`` cuts it at its
   interpolated tertiles; ``transaction_day_of_week`` is the English weekday.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import calendar as C
from ..functions import categories as cat
from ..functions import parsing as P
from ..functions import rfm as R
from ..operators.columns import map_labels, scale_units
from ..operators.fingerprint import row_digest
from ..operators.quantiles import box_stats, group_medians, tertile_edges, approx_tertile_edges, tier_by_edges
from ..operators.ranking import (first_rows, global_row_number, line_position,
                                 row_numbers_within, stable_hash_unit)
from ..session import checkpointed, stored
from ..sources.tables import with_load_order
from .prepare import conform_lines

CLEAN_COLUMNS = ["transaction_id", "transaction_date", "customer_id", "product_name", "quantity",
                 "price", "payment_method", "transaction_status", "is_refund", "price_category",
                 "total_amount", "value_tier", "transaction_day_of_week"]

PARSED_COLUMNS = CLEAN_COLUMNS[:-3]  # what parsing gives; the last three are worked out later

TEXT_COLUMNS = [c for c in schemas.TX_DATA_COLUMNS if c not in ("lat", "lon")]


def parse_lines(raw: DataFrame, load_batches: DataFrame) -> DataFrame:
    """Rules 1-3 on every landed line, with its load order."""
    lines = with_load_order(conform_lines(raw), load_batches)
    for c in TEXT_COLUMNS:
        lines = lines.withColumn(c, P.tokens_to_null(c))
    price = P.parse_dollar_amount("price", 12, 2)
    qty = P.parse_decimal("quantity", 10, 2)
    parsed = (lines
              .withColumn("transaction_date", P.parse_landed_timestamp(F.trim("transaction_date")))
              .withColumn("_p", price)
              .withColumn("is_refund", F.when(F.col("_p") < 0, 1).otherwise(0).cast("int"))
              .withColumn("_p", F.abs("_p"))
              .withColumn("price_category", cat.price_category(F.col("_p")))
              .withColumn("price", F.when(F.col("_p") != 0, F.col("_p")))
              .withColumn("quantity", F.when(qty <= 0, F.lit(1).cast(schemas.QTY)).otherwise(qty))
              .drop("_p"))
    return parsed


def deduplicate(parsed: DataFrame) -> DataFrame:
    """Rule 4: the first line of each transaction id, then no missing customers.

    This drops exact duplicates too: the first line of an id is also the first of its copies.
    """
    by_id = first_rows(parsed.withColumn("_pos", line_position()), ["transaction_id"], "_pos")
    return by_id.where(F.col("customer_id").isNotNull()).drop("_pos")


def exact_duplicates_dropped(parsed: DataFrame) -> DataFrame:
    """One row: lines and the number of exact duplicates rule 4 drops (a refund is no copy of its sale)."""
    distinct = parsed.groupBy(row_digest(*schemas.TX_DATA_COLUMNS, "is_refund").alias("line")).agg(F.count(F.lit(1)).alias("n"))
    return distinct.agg(F.sum("n").cast("long").alias("lines"),
                        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("exact_duplicates_dropped"))


def impute_prices(df: DataFrame) -> DataFrame:
    """Rule 5: raw-name median, then the overall median of the filled prices.

    The raw-name medians have one row per distinct raw product spelling, which is not a
    bounded list. They are stored first, so that Spark knows their size when it plans the join
    and moves the lines only if there are too many medians to broadcast. The overall median
    is a single value, attached as a scalar subquery.
    """
    named = df.where(F.col("product_name").isNotNull() & F.col("price").isNotNull())
    med = stored(group_medians(named, "price", ["product_name"], "_m").select("product_name", "_m"), "medians")
    step1 = (df.join(med, "product_name", "left")
             .withColumn("_price", F.coalesce(F.col("price").cast("decimal(13,3)"), F.col("_m")))
             .drop("_m"))
    overall = group_medians(step1, "_price", name="_g").select("_g")
    filled = step1.withColumn("_price", F.coalesce(F.col("_price"), overall.scalar()))
    return filled.withColumn("price", F.round("_price", 2).cast(schemas.PRICE)).drop("_price")


def standardise(df: DataFrame) -> DataFrame:
    """Rule 6 and the amount of rule 7."""
    amount = F.when(F.col("is_refund") == 1, F.lit(0)).otherwise(F.round(F.col("quantity") * F.col("price"), 2))
    return (df
            .withColumn("product_name", cat.classify_product("product_name", cat.NOTEBOOK_PRODUCT_RULES))
            .withColumn("transaction_status", cat.standardize_status("transaction_status"))
            .withColumn("payment_method", cat.capitalize_first(cat.squeeze_lower("payment_method")))
            .withColumn("transaction_id", cat.capitalize_first("transaction_id"))
            .withColumn("customer_id", cat.capitalize_first("customer_id"))
            .withColumn("total_amount", amount.cast(schemas.AMOUNT))
            .withColumn("transaction_day_of_week", C.weekday_name("transaction_date")))


def clean_transactions(raw: DataFrame, load_batches: DataFrame) -> DataFrame:
    """The cleaned analysis table (one row per kept line; see the module rules).

    Only the columns that the table is made of are deduplicated. These rows are stored,
    because the price imputation reads them twice (per-name medians, then the overall median of
    the filled prices); the table before tiering is stored too, because the tertile edges are
    an aggregate over it and the final projection reads it again.
    """
    lines = parse_lines(raw, load_batches).select(*PARSED_COLUMNS, "load_seq", "line_no")
    rows = stored(deduplicate(lines).select(*PARSED_COLUMNS), "deduplicated")
    pre = standardise(impute_prices(rows))
    pre = stored(pre.select(*[c for c in CLEAN_COLUMNS if c != "value_tier"]), "untiered")
    edges = tertile_edges(pre, "total_amount")
    tier = tier_by_edges("total_amount", edges.select("edge1").scalar(), edges.select("edge2").scalar())
    return pre.withColumn("value_tier", tier).select(*CLEAN_COLUMNS)


# ------------------------------------------------------------------------------ analyses
def tier_edges_table(clean: DataFrame, approximate: bool = False) -> DataFrame:
    """The two tertile edges of line amount and the lines in each tier."""
    edges = (approx_tertile_edges if approximate else tertile_edges)(clean, "total_amount")
    e1, e2 = edges.select("edge1").scalar(), edges.select("edge2").scalar()
    tiers = clean.where(F.col("total_amount").isNotNull()).select(
        tier_by_edges("total_amount", e1, e2).alias("value_tier"))
    counts = tiers.groupBy("value_tier").agg(F.count(F.lit(1)).cast("long").alias("lines"))
    labels = clean.sparkSession.createDataFrame([("Low", 1), ("Medium", 2), ("High", 3)], "value_tier string, _o int")
    return (labels.join(counts, "value_tier", "left")
            .select("value_tier",
                    F.when(F.col("_o") == 1, e1).when(F.col("_o") == 2, e2).cast("double").alias("upper_edge"),
                    F.coalesce("lines", F.lit(0)).cast("long").alias("lines")))


def rfm_table(clean: DataFrame) -> DataFrame:
    """Per customer: recency, frequency, monetary, rank-tertile scores, code and segment."""
    rows = clean.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()
                       & F.col("total_amount").isNotNull())
    return rfm_scores(rows, "total_amount", "decimal(18,2)")


def rfm_scores(rows: DataFrame, amount: str, monetary_type: str) -> DataFrame:
    """RFM metrics and scores from (customer_id, transaction_date, amount) rows.

    Reference date = latest date + 1 day (a scalar subquery). Each score ranks all
    customers with a distributed global row number (ties by customer id) and cuts the rank
    at interpolated tertiles. Customers are counted first; a modest count is ranked in one
    ordered task per score, a large one with the distributed global row number.
    """
    ref = rows.agg((F.max("transaction_date") + F.expr("INTERVAL 1 DAY")).alias("ref")).select("ref").scalar()
    per = rows.groupBy("customer_id").agg(
        F.max("transaction_date").alias("_last"),
        F.count(F.lit(1)).cast("int").alias("frequency"),
        F.sum(amount).cast(monetary_type).alias("monetary"))
    per = per.withColumn("recency", C.whole_days_between(F.col("_last"), ref)).drop("_last")
    per = checkpointed(per)
    n_rows = per.count()
    n = F.lit(n_rows)
    for metric, rank in (("recency", "_rr"), ("frequency", "_fr"), ("monetary", "_mr")):
        per = global_row_number(per, [metric, "customer_id"], rank)
    scored = (per.withColumn("r_score", (4 - R.rank_tertile(F.col("_rr"), n)).cast("int"))
              .withColumn("f_score", R.rank_tertile(F.col("_fr"), n))
              .withColumn("m_score", R.rank_tertile(F.col("_mr"), n)))
    return scored.select("customer_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score",
                         R.rfm_code("r_score", "f_score", "m_score").alias("rfm_score"),
                         R.rfm_segment("r_score", "f_score", "m_score").alias("segment"))


def monthly_kpis(clean: DataFrame, exclude_prefixes=("2025",)) -> DataFrame:
    """Monthly revenue, transactions, customers, ATV, ARPU and their month-over-month change."""
    m = C.month_label("transaction_date")
    rows = clean.where(F.col("transaction_date").isNotNull())
    for p in exclude_prefixes:
        rows = rows.where(~m.startswith(p))
    per = rows.groupBy(m.alias("month")).agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        F.count("transaction_id").cast("long").alias("transactions"),
        F.count_distinct("customer_id").cast("long").alias("customers"))
    per = (per.withColumn("atv", F.try_divide(F.col("revenue").cast("double"), F.col("transactions").cast("double")))
           .withColumn("arpu", F.try_divide(F.col("revenue").cast("double"), F.col("customers").cast("double"))))
    w = Window.orderBy("month")

    def change(c):
        prev = F.lag(c).over(w)
        return F.lit(100.0) * (F.try_divide(F.col(c), F.when(prev != 0, prev)) - 1)

    return per.select("month", "revenue", "transactions", "customers", "atv", "arpu",
                      change("atv").alias("atv_change_pct"), change("arpu").alias("arpu_change_pct"))


def daily_revenue_rolling(clean: DataFrame, rows_back: int = 6) -> DataFrame:
    """Revenue per date and the mean over that date and the six earlier dates with rows."""
    per = (clean.where(F.col("transaction_date").isNotNull())
           .groupBy(F.to_date("transaction_date").alias("date"))
           .agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("revenue")))
    w = Window.orderBy("date").rowsBetween(-rows_back, 0)
    return per.select("date", "revenue", F.avg(F.col("revenue").cast("double")).over(w).alias("rolling_7"))


def product_totals_long(clean: DataFrame) -> DataFrame:
    per = clean.groupBy("product_name").agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("total_amount"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("decimal(20,2)").alias("quantity"))
    return per.unpivot(["product_name"], ["total_amount", "quantity"], "metric", "value")


def enrich_branches(clean: DataFrame, product_branches: DataFrame, branches: DataFrame) -> DataFrame:
    """Each row's branch by product, then its city, country, manager and coordinates.

    Both lookups are keyed by a unique column (product name, branch name) and are small
    reference tables, so they are broadcast.
    """
    pb = product_branches.select("product_name", "branch")
    b = branches.select("branch", "city", "country", "manager", "lat", "lon")
    return clean.join(F.broadcast(pb), "product_name", "left").join(F.broadcast(b), "branch", "left")


def geo_revenue(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("country", "city", "lat", "lon").agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("revenue"))


def sales_hierarchy_rollup(enriched: DataFrame) -> DataFrame:
    """Revenue at every node of manager -> branch -> product -> status (no grand total)."""
    path = ["manager", "branch", "product_name", "transaction_status"]
    e = enriched
    for c in path:
        t = F.trim(F.col(c))
        e = e.withColumn(c, F.when(t.isNull() | (t == ""), F.lit("Unknown")).otherwise(t))
    r = e.rollup(*path).agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
                            F.grouping_id().alias("_g"))
    depth = F.when(F.col("_g") == 0, 4).when(F.col("_g") == 1, 3).when(F.col("_g") == 3, 2).when(F.col("_g") == 7, 1)
    return (r.withColumn("depth", depth.cast("int")).where(F.col("depth").isNotNull())
            .select("depth", *path, "revenue"))


def weekday_revenue(clean: DataFrame) -> DataFrame:
    return (clean.where(F.col("transaction_date").isNotNull())
            .groupBy(F.col("transaction_day_of_week").alias("day_of_week"))
            .agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
                 F.count(F.lit(1)).cast("long").alias("transactions"),
                 F.count_if(F.col("is_refund") == 1).cast("long").alias("refunds")))


def price_band_mix(clean: DataFrame) -> DataFrame:
    return (clean.groupBy("product_name", cat.price_category(F.col("price"), three_way=True).alias("band"))
            .agg(F.count(F.lit(1)).cast("long").alias("lines"),
                 F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("revenue")))


def amount_box_stats(clean: DataFrame) -> DataFrame:
    b = box_stats(clean, "total_amount", "product_name")
    return b.select("product_name", F.col("n").cast("long"), "q1", "median", "q3", "lower_whisker",
                    "upper_whisker", "outliers")


def top_customers_per_segment(rfm: DataFrame, n: int = 5) -> DataFrame:
    ranked = row_numbers_within(rfm, "segment", [F.col("monetary").desc(), F.col("customer_id").asc()], "rank")
    return ranked.where(F.col("rank") <= n).select("segment", F.col("rank").cast("int"), "customer_id",
                                                    "recency", "frequency", "monetary")


def rfm_code_distribution(rfm: DataFrame) -> DataFrame:
    return rfm.groupBy("rfm_score", "segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.coalesce(F.sum("monetary"), F.lit(0)).cast("decimal(28,2)").alias("monetary"))


# Discount levels and their weights for the margin simulation.
DISCOUNT_LEVELS = [0.0, 0.05, 0.10, 0.15, 0.20]
DISCOUNT_WEIGHTS = [0.5, 0.2, 0.15, 0.1, 0.05]
MARGIN_RATE = 0.4


def assign_discount(key: str, seed: str = "discount") -> "F.Column":
    """A discount drawn by fixed weights from a stable hash of ``key`` (repeatable, no RNG state)."""
    u = stable_hash_unit(key, seed=seed)
    expr, acc = None, 0.0
    for level, weight in zip(DISCOUNT_LEVELS[:-1], DISCOUNT_WEIGHTS[:-1]):
        acc += weight
        expr = F.when(u < acc, F.lit(level)) if expr is None else expr.when(u < acc, F.lit(level))
    return expr.otherwise(F.lit(DISCOUNT_LEVELS[-1])).cast("decimal(4,2)")


def discount_margin_by_product(clean: DataFrame, rate: float = MARGIN_RATE) -> DataFrame:
    """Per product: lines, revenue, mean discount and margin = amount x (1 - discount) x rate."""
    d = (clean.withColumn("discount_percentage", assign_discount("transaction_id"))
         .withColumn("margin", F.col("total_amount") * (1 - F.col("discount_percentage")) * F.lit(rate)))
    return d.groupBy("product_name").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        F.avg("discount_percentage").cast("double").alias("mean_discount"),
        F.round(F.coalesce(F.sum("margin"), F.lit(0)), 2).cast("decimal(22,2)").alias("margin"))


def with_months(clean: DataFrame) -> DataFrame:
    """The cleaned table with its month and cohort month as ``yyyy-MM`` text (for export)."""
    firsts = clean.groupBy("customer_id").agg(C.month_label(F.min("transaction_date")).alias("cohort_month"))
    return clean.withColumn("month", C.month_label("transaction_date")).join(firsts, "customer_id", "left")


#: Charts of the exploration report: chart, x column, value column, series label, axis label, divisor.
CHARTS = [
    ("trend", "date", "revenue", "Daily Revenue (Raw)", "Total Amount (k$)", 1_000),
    ("trend", "date", "rolling_7", "7-Day Average (Smooth Trend)", "Total Amount (k$)", 1_000),
    ("products", "product_name", "total_amount", "Total Revenue (Millions $)", "Revenue (Millions $)", 1_000_000),
    ("products", "product_name", "quantity", "Total Quantity (Thousands Units)", "Units Sold (Thousands)", 1_000),
    ("monthly", "month", "atv", "Monthly Average Transaction Value (ATV)", "ATV (k$)", 1_000),
    ("monthly", "month", "arpu", "Monthly Average Revenue Per User (ARPU)", "ARPU (k$)", 1_000),
]


def chart_data(clean: DataFrame) -> DataFrame:
    """The data of all charts in one long table, with display labels and scaled units."""
    products = (product_totals_long(clean).groupBy("product_name")
                .pivot("metric", ["total_amount", "quantity"]).agg(F.first("value")))
    tables = {"trend": daily_revenue_rolling(clean), "products": products, "monthly": monthly_kpis(clean)}
    out = None
    for chart, table in tables.items():
        own = [c for c in CHARTS if c[0] == chart]
        values = F.array(*[F.struct(F.lit(column).alias("column"), scale_units(column, divisor).alias("value"))
                           for _, _, column, _, _, divisor in own])
        rows = table.select(F.col(own[0][1]).cast("string").alias("x"), F.explode(values).alias("v"))
        rows = rows.select(F.lit(chart).alias("chart"), map_labels("v.column", {c[2]: c[3] for c in own}).alias("series"), "x",
                           map_labels("v.column", {c[2]: c[4] for c in own}).alias("axis"), F.col("v.value").alias("value"))
        out = rows if out is None else out.unionByName(rows)
    return out

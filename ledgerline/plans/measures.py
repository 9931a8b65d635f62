"""Business measures over the mart: revenue, orders, segments, inactivity, role filters.

Inputs are the mart sales fact (completed sales with a known customer version) and the
customer dimension. Revenue is the unrounded sum of quantity x price. Every measure is one
or two aggregations; shares and growth are windows over the already-aggregated rows
(products, segments, quarters), never over fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import calendar as C

REVENUE_TYPE = "decimal(38,4)"
AT_RISK = "At Risk"


def _orders() -> Column:
    """Distinct orders of mart rows: transaction_id is the mart's key (one row per id, checked
    by the loader), so the count of rows is the distinct count without a second distinct
    aggregate."""
    return F.count(F.col("transaction_id")).cast("long")


def line_revenue() -> Column:
    return F.col("quantity") * F.col("price")


def _revenue_sum(cond: Column | None = None) -> Column:
    v = line_revenue() if cond is None else F.when(cond, line_revenue())
    return F.coalesce(F.sum(v), F.lit(0)).cast(REVENUE_TYPE)


def _ratio(num: Column, den: Column, zero_default: bool = True) -> Column:
    r = F.try_divide(num.cast("double"), den.cast("double"))
    return F.coalesce(r, F.lit(0.0)) if zero_default else r


def _current_segments(dim: DataFrame) -> DataFrame:
    return dim.where("is_current").select("customer_id", F.col("segment").alias("current_segment"))


def _ever_at_risk(dim: DataFrame) -> DataFrame:
    return (dim.where(F.col("segment") == AT_RISK).select("customer_id").distinct()
            .withColumn("_ever_at_risk", F.lit(True)))


def validation_kpis(sales: DataFrame, dim: DataFrame) -> DataFrame:
    """Completed revenue, customers with any At Risk version, and average order value."""
    s = sales.join(_ever_at_risk(dim), "customer_id", "left")
    completed = F.col("transaction_status") == "Completed"
    agg = s.agg(_revenue_sum(completed).alias("total_revenue"),
                F.count_distinct(F.when(F.col("_ever_at_risk"), F.col("customer_id"))).alias("customers_at_risk"),
                F.count(F.when(completed, F.col("transaction_id"))).alias("_orders"))
    return agg.select("total_revenue", F.col("customers_at_risk").cast("long"),
                      _ratio(F.col("total_revenue"), F.col("_orders")).alias("avg_order_value"))


def kpi_overview(sales: DataFrame) -> DataFrame:
    """Headline figures: revenue, orders, average order value, buying customers, ARPU."""
    agg = sales.agg(_revenue_sum().alias("total_revenue"),
                    _orders().alias("total_orders"),
                    F.count_distinct("customer_id").cast("long").alias("customers"))
    return agg.select("total_revenue", "total_orders", "customers",
                      _ratio(F.col("total_revenue"), F.col("total_orders")).alias("average_order_value"),
                      _ratio(F.col("total_revenue"), F.col("customers")).alias("arpu"))


def revenue_by_product(sales: DataFrame) -> DataFrame:
    """Revenue, orders, order value and revenue share per product."""
    per = sales.groupBy("product_name").agg(
        _revenue_sum().alias("revenue"), _orders().alias("orders"))
    total = F.sum("revenue").over(Window.partitionBy())
    return per.select("product_name", "revenue", "orders",
                      _ratio(F.col("revenue"), F.col("orders"), False).alias("average_order_value"),
                      _ratio(F.col("revenue"), total, False).alias("revenue_share"))


def qoq_revenue_growth(sales: DataFrame) -> DataFrame:
    """Revenue per calendar quarter and growth against the immediately preceding quarter."""
    d = F.col("transaction_date")
    per = (sales.groupBy(F.year(d).alias("year"), F.quarter(d).alias("quarter"))
           .agg(_revenue_sum().alias("revenue"))
           .withColumn("_q", F.col("year") * 4 + F.col("quarter") - 1))
    w = Window.orderBy("_q").rangeBetween(-1, -1)
    prev = F.max("revenue").over(w)
    return per.select("year", "quarter", "revenue", prev.alias("previous_revenue")).select(
        "year", "quarter", "revenue", "previous_revenue",
        (F.lit(100.0) * (F.try_divide(F.col("revenue").cast("double"),
                                      F.when(F.col("previous_revenue") != 0,
                                             F.col("previous_revenue")).cast("double")) - 1))
        .alias("growth_pct"))


def segment_summary(sales: DataFrame, dim: DataFrame) -> DataFrame:
    """Per current RFM segment: customers, shares of the base and of revenue, revenue per customer."""
    s = sales.join(_current_segments(dim), "customer_id", "left")
    per = s.groupBy(F.col("current_segment").alias("segment")).agg(
        F.count_distinct("customer_id").cast("long").alias("customers"),
        _revenue_sum().alias("revenue"))
    all_w = Window.partitionBy()
    return per.select(
        "segment", "customers",
        _ratio(F.col("customers"), F.sum("customers").over(all_w), False).alias("customer_share"),
        "revenue",
        _ratio(F.col("revenue"), F.sum("revenue").over(all_w), False).alias("revenue_share"),
        _ratio(F.col("revenue"), F.col("customers"), False).alias("revenue_per_customer"))


def inactivity_kpis(dim: DataFrame, threshold: int = 90) -> DataFrame:
    """Average days inactive, overdue count and their historical revenue, over current versions."""
    cur = dim.where("is_current")
    overdue = F.col("recency") > threshold
    return cur.agg(
        F.avg(F.when(overdue, F.col("recency"))).cast("double").alias("avg_days_inactive"),
        F.count_if(overdue).cast("long").alias("overdue_customers"),
        F.coalesce(F.sum(F.when(overdue, F.col("monetary"))), F.lit(0)).cast(REVENUE_TYPE).alias("at_risk_revenue"),
        F.count(F.lit(1)).cast("long").alias("customers"))


# Inactivity buckets in days, from recent to dormant: (label, upper bound inclusive).
ACTIVITY_BUCKETS = [("0-30", 30), ("31-60", 60), ("61-90", 90), ("91-180", 180), ("181+", None)]


def activity_bucket(recency: Column) -> Column:
    expr = F.when(recency.isNull(), "unknown")
    for label, upper in ACTIVITY_BUCKETS:
        expr = expr.when(recency <= upper, label) if upper is not None else expr.otherwise(label)
    return expr


def activity_funnel(spark: SparkSession, dim: DataFrame) -> DataFrame:
    """Customers and historical spend per inactivity bucket; every bucket listed."""
    cur = dim.where("is_current")
    per = cur.groupBy(activity_bucket(F.col("recency")).alias("bucket")).agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.sum("monetary").alias("monetary"))
    labels = spark.createDataFrame([(b,) for b, _ in ACTIVITY_BUCKETS] + [("unknown",)], "bucket string")
    return (labels.join(per, "bucket", "left")
            .select("bucket", F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
                    F.coalesce("monetary", F.lit(0)).cast(REVENUE_TYPE).alias("monetary")))


def customer_action_list(dim: DataFrame, segments=("At Risk", "Sleeping"), n: int = 50) -> DataFrame:
    """The n highest-value current customers in the given segments, with a follow-up severity."""
    cur = dim.where(F.col("is_current") & F.col("segment").isin(*segments))
    top = cur.orderBy(F.col("monetary").desc_nulls_last(), F.col("customer_id").asc()).limit(n)
    w = Window.orderBy(F.col("monetary").desc_nulls_last(), F.col("customer_id").asc())
    r = F.col("recency")
    severity = F.when(r.isNull(), F.lit(None)).when(r < 30, "none").when(r <= 90, "warning").otherwise("critical")
    return top.select(F.row_number().over(w).alias("rank"), "customer_id", "segment", "recency",
                      "monetary", severity.alias("severity"))


def geo_category_sales(sales: DataFrame) -> DataFrame:
    return sales.groupBy("country", "city", "product_name").agg(
        _revenue_sum().alias("revenue"), _orders().alias("orders"))


def management_drilldown(sales: DataFrame) -> DataFrame:
    """Subtotals for the drill paths manager -> branch and city -> product."""
    out = None
    for path, l1, l2 in (("manager_branch", "manager", "branch"), ("city_product", "city", "product_name")):
        r = (sales.rollup(l1, l2).agg(_revenue_sum().alias("revenue"), F.grouping_id().alias("_g"))
             .where(F.col("_g") < 3)
             .select(F.lit(path).alias("path"), F.col(l1).alias("level1"), F.col(l2).alias("level2"),
                     (F.col("_g") == 1).alias("is_subtotal"), "revenue"))
        out = r if out is None else out.unionByName(r)
    return out


def monthly_branch_revenue(sales: DataFrame) -> DataFrame:
    return sales.groupBy(C.month_label("transaction_date").alias("month"), "branch").agg(
        _revenue_sum().alias("revenue"),
        _orders().alias("orders"),
        F.count_distinct("customer_id").cast("long").alias("customers"))


def approx_monthly_customers(sales: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per month: an HLL sketch estimate of distinct customers and exact distinct orders.

    ``lg_config_k`` = 14 gives about 0.8% relative standard error with a fixed 16K-bucket
    sketch per group, merged map-side; the sketches are mergeable across months or shards.
    """
    return sales.groupBy(C.month_label("transaction_date").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).cast("long").alias("customers_approx"),
        _orders().alias("orders"))


def at_risk_customers_current(sales: DataFrame, dim: DataFrame) -> DataFrame:
    """Buying customers At Risk now, next to those At Risk in any version."""
    s = (sales.select("customer_id").distinct()
         .join(_current_segments(dim), "customer_id", "left")
         .join(_ever_at_risk(dim), "customer_id", "left"))
    return s.agg(
        F.count_if(F.col("current_segment") == AT_RISK).cast("long").alias("current_only"),
        F.count_if(F.coalesce(F.col("_ever_at_risk"), F.lit(False))).cast("long").alias("any_version"))


def sliced_kpis(sales: DataFrame, dim: DataFrame, products=(), segments=(), regions=()) -> DataFrame:
    """Headline figures under a selection; an empty list does not filter that dimension."""
    s = sales.join(_current_segments(dim), "customer_id", "left")
    sel = F.lit(True)
    for colname, values in (("product_name", products), ("current_segment", segments), ("region", regions)):
        if values:
            sel = sel & F.coalesce(F.col(colname).isin(*values), F.lit(False))
    agg = s.agg(_revenue_sum(sel).alias("revenue"), _revenue_sum().alias("_all"),
                F.count(F.when(sel, F.col("transaction_id"))).cast("long").alias("orders"),
                F.count_distinct(F.when(sel, F.col("customer_id"))).cast("long").alias("customers"))
    return agg.select("revenue", "orders",
                      _ratio(F.col("revenue"), F.col("orders")).alias("average_order_value"),
                      "customers", _ratio(F.col("revenue"), F.col("_all")).alias("share_of_all"))


def _norm(c) -> Column:
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def role_filtered_kpis(sales: DataFrame, dim: DataFrame, users: DataFrame) -> DataFrame:
    """Headline figures per dashboard user under the row-level role policy.

    Directors see every row; an Operations Manager sees rows of their city or branch whose
    customer is currently Sleeping or At Risk; everyone else sees nothing. Users are a
    small lookup (broadcast); scoped rows are matched by equi-joins on the normalised city
    or branch, and a row matching both scopes of one user is counted once.
    """
    role = _norm("role")
    u = users.select("user_name", role.alias("_role"),
                     F.nullif(_norm("scope_city"), F.lit("")).alias("_city"),
                     F.nullif(_norm("scope_branch"), F.lit("")).alias("_branch"))
    s = (sales.join(_current_segments(dim), "customer_id", "left")
         .select("transaction_id", "customer_id", "quantity", "price", "current_segment",
                 _norm("city").alias("_s_city"), _norm("branch").alias("_s_branch")))

    directors = u.where(F.col("_role") == "director").select("user_name", F.lit(1).alias("_k"))
    everything = s.withColumn("_k", F.lit(1))
    # Each director sees all rows: aggregate once, then attach to each director.
    dir_kpis = _visible_kpis(everything.groupBy("_k"), "_k")
    dir_rows = directors.join(F.broadcast(dir_kpis), "_k").drop("_k")

    ops = u.where((F.col("_role") == "operations manager")
                  & (F.col("_city").isNotNull() | F.col("_branch").isNotNull()))
    scoped = s.where(F.col("current_segment").isin("Sleeping", AT_RISK))
    by_city = scoped.join(F.broadcast(ops.where(F.col("_city").isNotNull())),
                          scoped["_s_city"] == F.col("_city"))
    by_branch = scoped.join(F.broadcast(ops.where(F.col("_branch").isNotNull())),
                            (scoped["_s_branch"] == F.col("_branch"))
                            & ~F.coalesce(scoped["_s_city"] == F.col("_city"), F.lit(False)))
    cols = ["user_name", "transaction_id", "customer_id", "quantity", "price", "current_segment"]
    visible = by_city.select(*cols).unionByName(by_branch.select(*cols))
    ops_rows = _visible_kpis(visible.groupBy("user_name"), "user_name")

    per_user = dir_rows.unionByName(ops_rows)
    return (users.select("user_name").join(per_user, "user_name", "left")
            .select("user_name",
                    F.coalesce("revenue", F.lit(0)).cast(REVENUE_TYPE).alias("revenue"),
                    F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                    F.coalesce("average_order_value", F.lit(0.0)).alias("average_order_value"),
                    F.coalesce("customers_at_risk", F.lit(0)).cast("long").alias("customers_at_risk")))


def _visible_kpis(grouped, key: str) -> DataFrame:
    agg = grouped.agg(_revenue_sum().alias("revenue"),
                      _orders().alias("orders"),
                      F.count_distinct(F.when(F.col("current_segment") == AT_RISK, F.col("customer_id")))
                      .cast("long").alias("customers_at_risk"))
    return agg.select(key, "revenue", "orders",
                      _ratio(F.col("revenue"), F.col("orders")).alias("average_order_value"),
                      "customers_at_risk")


RECONCILED_MEASURES = ["total_revenue", "total_orders", "average_order_value", "arpu",
                       "customers_at_risk", "avg_days_inactive", "overdue_customers", "at_risk_revenue"]


def computed_measures(sales: DataFrame, dim: DataFrame) -> DataFrame:
    """The reconciled measures as (measure, computed) rows, from one-row measure tables."""
    k = kpi_overview(sales).select("total_revenue", "total_orders", "average_order_value", "arpu",
                                   F.lit(1).alias("_k"))
    v = validation_kpis(sales, dim).select("customers_at_risk", F.lit(1).alias("_k"))
    i = inactivity_kpis(dim).select("avg_days_inactive", "overdue_customers", "at_risk_revenue",
                                    F.lit(1).alias("_k"))
    wide = k.join(v, "_k").join(i, "_k").drop("_k")
    wide = wide.select(*[F.col(c).cast("double").alias(c) for c in RECONCILED_MEASURES])
    return wide.unpivot([], RECONCILED_MEASURES, "measure", "computed")


def reconcile_reported_measures(sales: DataFrame, dim: DataFrame, reported: DataFrame,
                                source: str = "dashboard", tolerance: float = 0.01) -> DataFrame:
    """Full match of computed and reported figures on measure name, with the difference."""
    rep = (reported.where(F.col("source") == source)
           .select("measure", F.col("reported_value").cast("double").alias("reported")))
    j = computed_measures(sales, dim).join(rep, "measure", "full")
    diff = F.col("computed") - F.col("reported")
    return j.select("measure", "computed", "reported", diff.alias("difference"),
                    F.coalesce(F.abs(diff) <= tolerance, F.lit(False)).alias("matches"))


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Distinct active customers and retention per cohort month and month offset.

    Sales are first reduced to distinct (customer, month) pairs, so the per-customer window
    that finds the first month sees at most one row per active month.
    """
    active = (sales.where(F.col("transaction_date").isNotNull() & F.col("customer_id").isNotNull())
              .select("customer_id", C.month_ordinal("transaction_date").alias("_m"))
              .distinct())
    w = Window.partitionBy("customer_id")
    cells = (active.withColumn("_c", F.min("_m").over(w))
             .groupBy("_c", (F.col("_m") - F.col("_c")).alias("month_offset"))
             .agg(F.count(F.lit(1)).cast("long").alias("customers")))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("customers"))).over(Window.partitionBy("_c"))
    label = F.format_string("%04d-%02d", F.floor((F.col("_c") - 1) / 12).cast("int"),
                            ((F.col("_c") - 1) % 12 + 1).cast("int"))
    return cells.select(label.alias("cohort_month"), F.col("month_offset").cast("int"), "customers",
                        _ratio(F.col("customers"), size, False).alias("retention"))


def payment_method_mix(sales: DataFrame) -> DataFrame:
    """Completed revenue, orders and share of revenue per payment method (NULL is its own row)."""
    per = sales.groupBy("payment_method").agg(
        _revenue_sum().alias("revenue"), _orders().alias("orders"))
    return per.select("payment_method", "revenue", "orders",
                      _ratio(F.col("revenue"), F.sum("revenue").over(Window.partitionBy()), False)
                      .alias("revenue_share"))


def monthly_product_revenue(sales: DataFrame) -> DataFrame:
    """Revenue and orders per product and month, with the change against the previous calendar month.

    The change is NULL when the product had no sales in the previous calendar month (or
    their revenue was 0). The window runs over the aggregated (product, month) rows.
    """
    per = (sales.groupBy("product_name", C.month_label("transaction_date").alias("month"),
                         C.month_ordinal("transaction_date").alias("_m"))
           .agg(_revenue_sum().alias("revenue"), _orders().alias("orders")))
    prev = F.max("revenue").over(Window.partitionBy("product_name").orderBy("_m").rangeBetween(-1, -1))
    return per.select("product_name", "month", "revenue", "orders", prev.alias("previous_revenue")).select(
        "product_name", "month", "revenue", "orders", "previous_revenue",
        (F.lit(100.0) * (F.try_divide(F.col("revenue").cast("double"),
                                      F.when(F.col("previous_revenue") != 0, F.col("previous_revenue"))
                                      .cast("double")) - 1)).alias("change_pct"))


def segment_agreement(delivered: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Customers per (delivered segment, recomputed segment); a side without the customer is NULL.

    ``delivered`` has the current customer versions (customer_id, segment); ``recomputed``
    has (customer_id, segment) from the warehouse's own facts. A full join on customer id,
    then one aggregate over the segment pairs.
    """
    d = delivered.select("customer_id", F.col("segment").alias("delivered_segment"), F.lit(True).alias("_d"))
    r = recomputed.select("customer_id", F.col("segment").alias("recomputed_segment"), F.lit(True).alias("_r"))
    j = d.join(r, "customer_id", "full")
    return (j.groupBy("delivered_segment", "recomputed_segment",
                      F.coalesce("_d", F.lit(False)).alias("has_delivered"),
                      F.coalesce("_r", F.lit(False)).alias("has_recomputed"))
            .agg(F.count(F.lit(1)).cast("long").alias("customers")))


def cohort_matrix(retention: DataFrame, max_offset: int, value: str = "retention") -> DataFrame:
    """The cohort table pivoted wide: one row per cohort, one column per month offset 0..max_offset.

    The offsets are listed explicitly, so the pivot needs no extra pass to find them and the
    width is bounded by ``max_offset``. Empty cells stay NULL.
    """
    return (retention.groupBy("cohort_month")
            .pivot("month_offset", list(range(max_offset + 1)))
            .agg(F.first(value)))

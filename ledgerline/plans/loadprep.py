"""Load-file preparation: split dated lines chronologically into initial and delta files.

Rules: whole-cell nan, NaN, NAN, None and <NA> are missing; keep lines whose trimmed date
is a real ``yyyy-MM-dd[ HH:mm:ss]``; order by date, then batch and line; the first
floor(0.9 n) lines form the initial file and the rest the delta. Price keeps only digits,
'.' and '-' and becomes absolute (refunds become sales in this rule set); quantity is
parsed; amount = quantity x price; product by the exploration prefix rules; each line gets
one of the branches by a stable hash of its position; value tier by fixed bins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import categories as cat
from ..functions import parsing as P
from ..operators.columns import update_where
from ..operators.ranking import global_row_number
from ..session import checkpointed
from .prepare import conform_lines

INITIAL_FRACTION = 0.9


def assign_branch(lines: DataFrame, branches: DataFrame, seed: str = "branch") -> DataFrame:
    """Give each line one branch, uniformly by a stable hash of (batch_id, line_no).

    The branch lookup is a small reference table numbered by name and broadcast.
    """
    b = branches.select("branch", "city", "country", "region", "department", "manager",
                        (F.row_number().over(Window.orderBy("branch")) - 1).alias("_bi"))
    n = b.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    idx = F.pmod(F.xxhash64(F.lit(seed), F.col("batch_id"), F.col("line_no")), n)
    return lines.withColumn("_bi", idx.cast("int")).join(F.broadcast(b), "_bi", "left").drop("_bi")


def split_batches(raw: DataFrame, branches: DataFrame, fraction: float = INITIAL_FRACTION) -> DataFrame:
    lines = conform_lines(raw)
    for c in [f for f in schemas.TX_DATA_COLUMNS if f not in ("lat", "lon")]:
        lines = lines.withColumn(c, P.tokens_to_null(c, P.LOADPREP_NA_TOKENS))
    dated = (lines.withColumn("transaction_date", P.parse_landed_timestamp(F.trim("transaction_date")))
             .where(F.col("transaction_date").isNotNull())
             .drop("branch", "city", "country", "region", "department", "manager", "lat", "lon"))
    dated = checkpointed(dated)
    n = dated.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    ranked = global_row_number(dated, ["transaction_date", "batch_id", "line_no"], "_pos")
    initial_n = F.floor(n * F.lit(fraction))
    price = F.abs(P.parse_money("price", 12, 2))
    qty = P.parse_decimal("quantity", 10, 2)
    out = (ranked
           .withColumn("load_file", F.when(F.col("_pos") <= initial_n, "initial").otherwise("delta"))
           .withColumn("price", price)
           .withColumn("quantity", qty)
           .withColumn("total_amount", F.round(F.col("quantity") * F.col("price"), 2).cast(schemas.AMOUNT))
           .withColumn("product_name", cat.classify_product("product_name", cat.NOTEBOOK_PRODUCT_RULES))
           .withColumn("value_tier", cat.fixed_value_tier("total_amount")))
    out = assign_branch(out, branches)
    return out.select("batch_id", "line_no", "load_file", "transaction_id", "transaction_date", "customer_id",
                      "product_name", "quantity", "price", "total_amount", "branch", "city", "value_tier")


#: New customers' records in the scenario file, made up for testing loads: id, customer, product, quantity, price.
NEW_RECORDS = [("T_NEW_9991", "c9999", "Smartphone", 1, 500), ("T_NEW_9992", "c8888", "Laptop", 2, 1200)]
NEW_RECORDS_DATE = "2026-08-26 00:00:00"


def delta_scenario(lines: DataFrame, branches: DataFrame, replays: int = 5, seed: int = 42) -> DataFrame:
    """A delta load file that exercises incremental loading, from the split lines.

    It holds all delta lines (the first one with another product), ``replays`` initial lines
    once more, records of new customers, and one known customer whose tier is now High.
    """
    order = F.struct("transaction_date", "batch_id", "line_no")
    initial, delta = (lines.where(F.col("load_file") == kind).drop("load_file") for kind in ("initial", "delta"))
    first = delta.agg(F.min(order).alias("first"))  # one row
    at_first = F.coalesce(order == first.select("first").scalar(), F.lit(False))
    target = initial.where(F.col("customer_id") != "").agg(F.min_by("customer_id", order).alias("customer"))
    again = initial.orderBy(F.xxhash64(F.lit(seed), "batch_id", "line_no"), "batch_id", "line_no").limit(replays)
    amount = (F.col("quantity") * F.col("price")).cast(schemas.AMOUNT)
    new = (lines.sparkSession.createDataFrame([(k, *r) for k, r in enumerate(NEW_RECORDS)], "line_no long, transaction_id string, customer_id string, product_name string, quantity int, price int")
           .withColumns({"batch_id": F.lit(None).cast("long"), "total_amount": amount,
                         "transaction_date": F.lit(NEW_RECORDS_DATE).cast("timestamp_ntz"),
                         "quantity": F.col("quantity").cast(schemas.QTY), "price": F.col("price").cast(schemas.PRICE)})
           .withColumn("value_tier", cat.fixed_value_tier("total_amount")))
    new = assign_branch(new, branches).withColumn("line_no", F.lit(None).cast("long"))
    rows = (update_where(delta, at_first, "product_name", "Smartphone").withColumn("origin", F.lit("delta"))
            .unionByName(again.withColumn("origin", F.lit("replay")))
            .unionByName(new.select(*delta.columns).withColumn("origin", F.lit("new"))))
    corrected = F.coalesce(F.col("customer_id") == target.select("customer").scalar(), F.lit(False))
    return update_where(rows, corrected, "value_tier", "High").select(
        "origin", "batch_id", "line_no", "transaction_id", "transaction_date", "customer_id", "product_name", "quantity",
        "price", "total_amount", "value_tier", "branch", "city")

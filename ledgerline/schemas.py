"""Declared schemas of the landed, stage, core and mart tables.

Landed files are all text (apart from branch coordinates); typing happens once, in the
rule sets. Core and mart tables carry the warehouse types: money as decimals, times as
zone-less timestamps.
"""

from pyspark.sql.types import (BooleanType, DateType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)


def _s(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


COORD = DecimalType(10, 6)
QTY = DecimalType(10, 2)
PRICE = DecimalType(12, 2)
AMOUNT = DecimalType(14, 2)
MONETARY = DecimalType(15, 4)

GEO_COLUMNS = ["region", "branch", "department", "city", "country", "manager"]
BRANCH_KEY = ["branch", "city", "country", "region", "department", "manager"]

TX_DATA_COLUMNS = ["transaction_id", "transaction_date", "customer_id", "product_name",
                   "quantity", "price", "payment_method", "transaction_status",
                   "branch", "city", "country", "region", "department", "manager",
                   "lat", "lon"]

# A landed transaction file, read by header name: all text except coordinates.
LANDED_TRANSACTIONS = StructType(
    _s("transaction_id", "transaction_date", "customer_id", "product_name", "quantity",
       "price", "payment_method", "transaction_status", "branch", "city", "country",
       "region", "department", "manager")
    + [StructField("lat", COORD, True), StructField("lon", COORD, True)])

RFM_DATA_COLUMNS = ["customer_id", "recency", "frequency", "monetary", "r_score", "f_score",
                    "m_score", "rfm_score", "segment", "value_tier"]

# A landed customer RFM export: all text.
LANDED_RFM = StructType(_s(*RFM_DATA_COLUMNS))

STAGE_RAW_TRANSACTIONS = StructType(
    [StructField("batch_id", LongType(), False), StructField("line_no", LongType(), False)]
    + LANDED_TRANSACTIONS.fields)

STAGE_RAW_RFM = StructType(
    [StructField("batch_id", LongType(), False), StructField("line_no", LongType(), False)]
    + LANDED_RFM.fields)

PREPARED_FACTS = StructType([
    StructField("transaction_id", StringType(), False),
    StructField("transaction_date", TimestampNTZType(), False),
    StructField("customer_id", StringType(), False),
    StructField("product_name", StringType(), False),
    StructField("quantity", QTY, True),
    StructField("price", PRICE, True),
    StructField("payment_method", StringType(), True),
    StructField("transaction_status", StringType(), False),
    *_s("region", "branch", "department", "city", "country", "manager"),
    StructField("lat", COORD, True),
    StructField("lon", COORD, True),
])

DIM_PRODUCT = StructType([
    StructField("product_id", LongType(), False),
    StructField("product_name", StringType(), False),
    StructField("base_price", PRICE, True),
])

DIM_BRANCH = StructType(
    [StructField("branch_id", LongType(), False)] + _s(*BRANCH_KEY)
    + [StructField("lat", COORD, True), StructField("lon", COORD, True)])

DIM_CUSTOMER = StructType([
    StructField("customer_sk", LongType(), False),
    StructField("customer_id", StringType(), False),
    StructField("valid_from", TimestampNTZType(), False),
    StructField("valid_to", TimestampNTZType(), True),
    StructField("is_current", BooleanType(), False),
    StructField("value_tier", StringType(), True),
    StructField("recency", IntegerType(), True),
    StructField("frequency", IntegerType(), True),
    StructField("monetary", MONETARY, True),
    StructField("r_score", IntegerType(), True),
    StructField("f_score", IntegerType(), True),
    StructField("m_score", IntegerType(), True),
    StructField("rfm_score", IntegerType(), True),
    StructField("segment", StringType(), True),
    *_s("region", "branch", "department", "city", "country"),
    StructField("opened_batch_id", LongType(), False),
])

FACT_TRANSACTIONS = StructType([
    StructField("transaction_id", StringType(), False),
    StructField("first_batch_id", LongType(), False),
    StructField("transaction_date", TimestampNTZType(), False),
    StructField("customer_id", StringType(), False),
    StructField("customer_sk", LongType(), True),
    StructField("customer_valid_from", TimestampNTZType(), True),
    StructField("product_id", LongType(), True),
    StructField("product_name", StringType(), False),
    StructField("branch_id", LongType(), True),
    StructField("quantity", QTY, True),
    StructField("price", PRICE, True),
    StructField("payment_method", StringType(), True),
    StructField("transaction_status", StringType(), False),
    *_s("region", "branch", "department", "city", "country", "manager"),
    StructField("lat", COORD, True),
    StructField("lon", COORD, True),
    StructField("has_branch", BooleanType(), False),
])

FACT_SALES = StructType([
    StructField("transaction_id", StringType(), False),
    StructField("transaction_date", TimestampNTZType(), False),
    StructField("customer_id", StringType(), False),
    StructField("customer_sk", LongType(), False),
    StructField("customer_valid_from", TimestampNTZType(), False),
    StructField("product_id", LongType(), True),
    StructField("product_name", StringType(), False),
    StructField("branch_id", LongType(), True),
    StructField("quantity", QTY, True),
    StructField("price", PRICE, True),
    StructField("total_amount", AMOUNT, True),
    StructField("payment_method", StringType(), True),
    StructField("transaction_status", StringType(), False),
    *_s("region", "branch", "department", "city", "country", "manager"),
    StructField("lat", COORD, True),
    StructField("lon", COORD, True),
])

DIM_DATE = StructType([
    StructField("date_id", IntegerType(), False),
    StructField("date", DateType(), False),
    StructField("year", IntegerType(), False),
    StructField("quarter", IntegerType(), False),
    StructField("month", IntegerType(), False),
    StructField("month_name", StringType(), False),
    StructField("day_of_week", StringType(), False),
    StructField("is_weekend", BooleanType(), False),
])

LOAD_REPORT = StructType([
    StructField("batch_id", LongType(), False),
    StructField("load_ts", TimestampNTZType(), False),
    StructField("seq", LongType(), False),
    StructField("lines_read", LongType(), False),
    StructField("rfm_lines_read", LongType(), False),
    StructField("facts_prepared", LongType(), False),
    StructField("facts_inserted", LongType(), False),
    StructField("versions_opened", LongType(), False),
    StructField("max_product_id", LongType(), False),
    StructField("max_branch_id", LongType(), False),
    StructField("max_customer_sk", LongType(), False),
    # What the batch was loaded from: sums of line hashes, and the newest landed file then (ms).
    StructField("lines_hash", StringType(), False),
    StructField("rfm_lines_hash", StringType(), False),
    StructField("landed_until", LongType(), False),
])

"""Table schemas and the column roles of the sales warehouse.

Natural and surrogate keys are ``bigint``; ``date_sk`` stays an ``int`` of the form
yyyymmdd; ``version`` is an ``int``; timestamps carry no time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# Expiry date that marks the current version of a dimension row.
OPEN_END = dt.date(2050, 1, 1)

CUSTOMER_ATTRS = (
    "customer_name",
    "customer_street_address",
    "customer_zip_code",
    "customer_city",
    "customer_state",
)
PRODUCT_ATTRS = ("product_name", "product_category")
ORDER_LINE_COLUMNS = (
    "order_number",
    "customer_number",
    "product_code",
    "order_date",
    "entry_date",
    "order_amount",
)
HISTORY_COLUMNS = ("version", "effective_date", "expiry_date")

AMOUNT = T.DecimalType(18, 2)
TOTAL = T.DecimalType(28, 2)

CUSTOMER = T.StructType(
    [
        T.StructField("customer_number", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("customer_street_address", T.StringType()),
        T.StructField("customer_zip_code", T.IntegerType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("customer_state", T.StringType()),
    ]
)
PRODUCT = T.StructType(
    [
        T.StructField("product_code", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_category", T.StringType()),
    ]
)
SALES_ORDER = T.StructType(
    [
        T.StructField("order_number", T.LongType()),
        T.StructField("customer_number", T.LongType()),
        T.StructField("product_code", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("entry_date", T.TimestampNTZType()),
        T.StructField("order_amount", AMOUNT),
    ]
)

_HISTORY = [
    T.StructField("version", T.IntegerType()),
    T.StructField("effective_date", T.DateType()),
    T.StructField("expiry_date", T.DateType()),
]

DIM_CUSTOMER = T.StructType(
    [T.StructField("customer_sk", T.LongType())] + CUSTOMER.fields + _HISTORY
)
DIM_PRODUCT = T.StructType(
    [T.StructField("product_sk", T.LongType())] + PRODUCT.fields + _HISTORY
)
DIM_ORDER = T.StructType(
    [T.StructField("order_sk", T.LongType()), T.StructField("order_number", T.LongType())]
    + _HISTORY
)
DIM_DATE = T.StructType(
    [
        T.StructField("date_sk", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("month", T.ByteType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("quarter", T.ByteType()),
        T.StructField("year", T.IntegerType()),
    ]
)
FACT_SALES_ORDER = T.StructType(
    [
        T.StructField("order_sk", T.LongType()),
        T.StructField("customer_sk", T.LongType()),
        T.StructField("product_sk", T.LongType()),
        T.StructField("order_date_sk", T.IntegerType()),
        T.StructField("order_amount", AMOUNT),
        T.StructField("order_date", T.DateType()),
    ]
)
COM_SALES_ORDER = T.StructType(
    [
        T.StructField("date_sk", T.IntegerType()),
        T.StructField("customer_sk", T.LongType()),
        T.StructField("order_sk", T.LongType()),
        T.StructField("product_sk1", T.LongType()),
        T.StructField("amount1", AMOUNT),
        T.StructField("product_sk2", T.LongType()),
        T.StructField("amount2", AMOUNT),
        T.StructField("order_date", T.DateType()),
    ]
)
CDC_TIME = T.StructType([T.StructField("last_load", T.DateType()), T.StructField("current_load", T.DateType())])
LOAD_CONTROL = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("load_date", T.DateType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("customer_state", T.StringType()),
        T.StructField("product_state", T.StringType()),
        T.StructField("order_state", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("finished_at", T.TimestampNTZType()),
    ]
)

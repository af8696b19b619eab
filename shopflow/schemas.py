"""Schemas of the shop's messages, keyed stores and result store.

Every schema is declared, never inferred from data. Message schemas list the
fields a topic's JSON bodies may carry; the decoder in
:mod:`shopflow.functions.decode` enforces them field by field.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Broker envelope of one message, as Spark's Kafka source and the topic exports deliver it.
ENVELOPE = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Columns that name one message; copies of a message agree on all of them.
MESSAGE_ID = ["topic", "partition", "offset"]

# Arrival order within one topic: broker time, then position.
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]

USER_MESSAGE = T.StructType(
    [
        T.StructField("userID", T.IntegerType()),
        T.StructField("userName", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("address", T.StringType()),
    ]
)

PRODUCT_MESSAGE = T.StructType(
    [
        T.StructField("productID", T.IntegerType()),
        T.StructField("productName", T.StringType()),
        T.StructField("productType", T.StringType()),
    ]
)

ORDER_MESSAGE = T.StructType(
    [
        T.StructField("orderID", T.IntegerType()),
        T.StructField("userID", T.IntegerType()),
        T.StructField("productID", T.IntegerType()),
        T.StructField("productCount", T.IntegerType()),
        T.StructField("money", T.DoubleType()),
        T.StructField("buyDate", T.StringType()),
    ]
)

BROWSE_MESSAGE = T.StructType(
    [
        T.StructField("userID", T.StringType()),
        T.StructField("eventTime", T.StringType()),
        T.StructField("eventType", T.StringType()),
        T.StructField("productID", T.StringType()),
        T.StructField("productPrice", T.IntegerType()),
    ]
)

# Keyed user table: integer row key and one column family ``f``.
USER_TABLE = T.StructType(
    [
        T.StructField("rowKey", T.IntegerType()),
        T.StructField(
            "f",
            T.StructType(
                [
                    T.StructField("uid", T.IntegerType()),
                    T.StructField("uname", T.StringType()),
                    T.StructField("sex", T.StringType()),
                    T.StructField("address", T.StringType()),
                ]
            ),
        ),
    ]
)

# Keyed product table: integer row key and one column family ``f``.
PRODUCT_TABLE = T.StructType(
    [
        T.StructField("rowKey", T.IntegerType()),
        T.StructField(
            "f",
            T.StructType(
                [
                    T.StructField("pid", T.IntegerType()),
                    T.StructField("pname", T.StringType()),
                    T.StructField("pt", T.StringType()),
                ]
            ),
        ),
    ]
)

# Keyed browse user store: text row key and column family ``f1``.
BROWSE_USER_TABLE = T.StructType(
    [
        T.StructField("uid", T.StringType()),
        T.StructField(
            "f1",
            T.StructType(
                [T.StructField("name", T.StringType()), T.StructField("age", T.IntegerType())]
            ),
        ),
    ]
)

# Relational product table of the browse flow; every column is text and no key is declared.
BROWSE_PRODUCT_TABLE = T.StructType(
    [
        T.StructField("pid", T.StringType()),
        T.StructField("productName", T.StringType()),
        T.StructField("productCategory", T.StringType()),
        T.StructField("updatedAt", T.StringType()),
    ]
)

# Group columns of the sales totals, in result order.
TOTALS_KEYS = ["userName", "productType", "productName", "buyDate"]

# Typed result record of the sales totals; the quantity total is 64-bit.
TOTALS = T.StructType(
    [
        T.StructField("userName", T.StringType()),
        T.StructField("productType", T.StringType()),
        T.StructField("productName", T.StringType()),
        T.StructField("buyDate", T.StringType()),
        T.StructField("productCount", T.LongType()),
        T.StructField("totalMoney", T.DoubleType()),
    ]
)

ENRICHED_BROWSE = T.StructType(
    [
        T.StructField("userID", T.StringType()),
        T.StructField("eventTime", T.StringType()),
        T.StructField("eventType", T.StringType()),
        T.StructField("productID", T.StringType()),
        T.StructField("productPrice", T.IntegerType()),
        T.StructField("userName", T.StringType()),
        T.StructField("userAge", T.IntegerType()),
        T.StructField("productName", T.StringType()),
        T.StructField("productCategory", T.StringType()),
    ]
)

# Message schema of each topic, by short topic name.
MESSAGE_SCHEMAS = {
    "user": USER_MESSAGE,
    "product": PRODUCT_MESSAGE,
    "order": ORDER_MESSAGE,
    "browse": BROWSE_MESSAGE,
}

# Key field of each topic's records; a record without it cannot be stored.
RECORD_KEYS = {"user": "userID", "product": "productID", "order": "orderID"}

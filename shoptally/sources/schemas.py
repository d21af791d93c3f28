"""Wire and landed schemas of order and sign-up events.

Each event field has its JSON name on the wire, its snake_case column name in
landed tables, and its type.  Decoding reads every field as text first, so
quoted numbers are accepted and then checked (see ``operators.ingest``).
"""

from __future__ import annotations

from pyspark.sql import types as T

# (JSON field, column, Spark type) of an order message, in column order.
ORDER_FIELDS = [
    ("orderId", "order_id", T.StringType()),
    ("userName", "user_name", T.StringType()),
    ("gender", "gender", T.StringType()),
    ("goods", "goods", T.StringType()),
    ("goodsType", "goods_type", T.StringType()),
    ("brand", "brand", T.StringType()),
    ("orderTime", "order_time", T.StringType()),
    ("orderTimeSeries", "order_time_series", T.LongType()),
    ("price", "price", T.DoubleType()),
    ("num", "num", T.IntegerType()),
    ("totalPrice", "total_price", T.DoubleType()),
    ("status", "status", T.StringType()),
    ("address", "address", T.StringType()),
    ("phone", "phone", T.LongType()),
]
# Fields an order must carry to be counted: event time and both measures.
ORDER_REQUIRED = ["orderTimeSeries", "num", "totalPrice"]

# (JSON field, column, Spark type) of a sign-up message, in column order.
USER_FIELDS = [
    ("userId", "user_id", T.StringType()),
    ("userName", "user_name", T.StringType()),
    ("gender", "gender", T.StringType()),
    ("address", "address", T.StringType()),
    ("phone", "phone", T.LongType()),
    ("age", "age", T.StringType()),
    ("registerTime", "register_time", T.StringType()),
    ("registerLabel", "register_label", T.IntegerType()),
    ("registerSource", "register_source", T.StringType()),
    ("registerTimeSeries", "register_time_series", T.LongType()),
]
USER_REQUIRED = ["registerTimeSeries", "registerLabel"]

ORDER_COLUMNS = [c for _, c, _ in ORDER_FIELDS]
USER_COLUMNS = [c for _, c, _ in USER_FIELDS]


def landed_schema(fields) -> T.StructType:
    return T.StructType([T.StructField(c, t) for _, c, t in fields])


ORDER_SCHEMA = landed_schema(ORDER_FIELDS)
USER_SCHEMA = landed_schema(USER_FIELDS)

# Raw broker message, as read from a topic.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

"""Decoding of raw topic messages into typed events.

A message is one JSON object.  Field names are case-sensitive, single quotes
and unquoted names are accepted, unknown fields are ignored and text after the
object is ignored.  Numbers may be JSON numbers or quoted text; integer fields
must hold whole numbers (``2.0`` reads as 2, ``2.5`` is a bad value).

Every message gets exactly one outcome, in this order of precedence:

``blank``          null, empty or only white space (any Unicode white space)
``malformed``      not a single JSON object
``missing_field``  a required field (event time or measure) absent or null
``bad_value``      a present numeric field that is not a number of its type
``accepted``       everything else

Parsing is Spark's ``from_json`` with every field read as text and a corrupt
record column, followed by ``try_cast``; it runs inside whole-stage codegen
and works the same on a batch table and on a stream.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.schemas import ORDER_FIELDS, ORDER_REQUIRED, USER_FIELDS, USER_REQUIRED

JSON_OPTIONS = {
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
}
REJECT_REASONS = ["malformed", "missing_field", "bad_value"]
OUTCOMES = ["accepted", "blank"] + REJECT_REASONS

_INT_RANGE = {
    "int": (-(2 ** 31), 2 ** 31 - 1),
    "bigint": (-(2 ** 63), 2 ** 63 - 1),
}


def is_blank(value: Column) -> Column:
    """True for null, empty and white-space-only text (Unicode white space)."""
    return value.isNull() | ~value.rlike(r"[^\p{IsWhite_Space}]")


def drop_blank(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Keep messages holding at least one character that is not white space."""
    return messages.filter(~is_blank(F.col(value_col)))


def _whole_number(raw: Column, type_name: str) -> Column:
    """Text as an integer of ``type_name`` if it is a whole number in range, else null."""
    lo, hi = _INT_RANGE[type_name]
    as_decimal = raw.try_cast("decimal(38,10)")
    whole = (as_decimal == F.floor(as_decimal)) & as_decimal.between(lo, hi)
    return F.coalesce(raw.try_cast(type_name),
                      F.when(whole, as_decimal.cast(type_name)))


def _typed(raw: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.StringType):
        return raw
    if isinstance(data_type, T.IntegerType):
        return _whole_number(raw, "int")
    if isinstance(data_type, T.LongType):
        return _whole_number(raw, "bigint")
    return raw.try_cast(data_type)


def classify_messages(messages: DataFrame, fields, required,
                      value_col: str = "value") -> DataFrame:
    """Add ``outcome`` and the typed event columns to every message.

    The typed columns are null unless the outcome is ``accepted``.
    """
    text_schema = T.StructType(
        [T.StructField(name, T.StringType()) for name, _, _ in fields]
        + [T.StructField("_corrupt", T.StringType())])
    value = F.col(value_col)
    parsed = messages.withColumn("_json", F.from_json(value, text_schema, JSON_OPTIONS))
    raw = {name: F.col("_json").getField(name) for name, _, _ in fields}
    numbers = [name for name, _, t in fields if not isinstance(t, T.StringType)]
    broken = F.col("_json").isNull() | F.col("_json._corrupt").isNotNull()
    missing = reduce(or_, [raw[name].isNull() for name in required], F.lit(False))
    typed = [_typed(raw[name], t).cast(t).alias(f"_{col}") for name, col, t in fields]
    # Emitted through a one-element generator, which Catalyst neither merges with
    # the projection above it nor pushes filters through: each message is parsed
    # once and each field is converted once, however often they are used below.
    row = F.struct(*[F.col(c) for c in messages.columns], broken.alias("_broken"), missing.alias("_missing"),
                   F.array(*[raw[name].isNotNull() for name in numbers]).alias("_given"), *typed)
    columns = {name: F.col(f"_{col}") for name, col, _ in fields}
    bad = reduce(or_, [F.col("_given")[i] & columns[name].isNull() for i, name in enumerate(numbers)], F.lit(False))
    outcome = (F.when(is_blank(value), "blank")
               .when(F.col("_broken"), "malformed")
               .when(F.col("_missing"), "missing_field")
               .when(bad, "bad_value")
               .otherwise("accepted"))
    accepted = F.col("outcome") == "accepted"
    return (parsed.select(F.inline(F.array(row))).withColumn("outcome", outcome)
            .select(*messages.columns, "outcome", *[F.when(accepted, columns[name]).alias(col) for name, col, _ in fields]))


def classify_orders(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Order messages with ``outcome`` and typed fields; ``keep`` picks the message columns kept."""
    return classify_messages(messages.select(*(keep or messages.columns)), ORDER_FIELDS, ORDER_REQUIRED)


def classify_users(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Sign-up messages with ``outcome`` and typed fields; ``keep`` picks the message columns kept."""
    return classify_messages(messages.select(*(keep or messages.columns)), USER_FIELDS, USER_REQUIRED)


def _accepted(classified: DataFrame, fields) -> DataFrame:
    return (classified.filter(F.col("outcome") == "accepted")
            .select("partition", "offset", *[c for _, c, _ in fields]))


def decode_orders(messages: DataFrame) -> DataFrame:
    """Typed 14-field orders of the accepted messages, with partition and offset."""
    return _accepted(classify_orders(messages, ["partition", "offset", "value"]), ORDER_FIELDS)


def decode_users(messages: DataFrame) -> DataFrame:
    """Typed 10-field sign-ups of the accepted messages, with partition and offset."""
    return _accepted(classify_users(messages, ["partition", "offset", "value"]), USER_FIELDS)


def rejected(classified: DataFrame) -> DataFrame:
    """Non-blank messages that were not accepted, value unchanged, with a reason."""
    return (classified.filter(F.col("outcome").isin(REJECT_REASONS))
            .select("partition", "offset", "value", F.col("outcome").alias("reason")))


def split_malformed(messages: DataFrame) -> DataFrame:
    """Quarantine rows for order messages that decoding rejects."""
    return rejected(classify_orders(messages, ["partition", "offset", "value"]))


def message_outcomes(classified: DataFrame) -> DataFrame:
    """Message counts per topic, partition and outcome (one partial aggregate)."""
    return (classified.groupBy("topic", "partition", "outcome")
            .agg(F.count(F.lit(1)).alias("messages")))


def message_reject_report(order_messages: DataFrame, user_messages: DataFrame) -> DataFrame:
    """Accepted, blank and rejected counts per topic partition, both topics at once."""
    keep = ["topic", "partition", "value"]
    orders = classify_orders(order_messages, keep).select("topic", "partition", "outcome")
    users = classify_users(user_messages, keep).select("topic", "partition", "outcome")
    return message_outcomes(orders.unionByName(users))


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """Keep the first copy of each byte-identical message value.

    Returns the kept copy's ``partition``, ``offset`` and ``value`` and
    ``replays``, the number of other copies.  ``min`` and ``count`` combine
    map-side, so a value replayed millions of times costs one row per task.
    """
    first = F.min(F.struct("partition", "offset")).alias("first")
    return (messages.filter(F.col("value").isNotNull())
            .groupBy("value")
            .agg(first, (F.count(F.lit(1)) - 1).alias("replays"))
            .select("first.partition", "first.offset", "value", "replays"))


def dedupe_replayed_orders_messages(messages: DataFrame) -> DataFrame:
    """Decode order messages once per distinct value, counting the replays."""
    kept = dedupe_messages(messages.select("partition", "offset", "value"))
    decoded = classify_orders(kept).filter(F.col("outcome") == "accepted")
    return decoded.select("partition", "offset", *[c for _, c, _ in ORDER_FIELDS], "replays")


def encode_orders(orders: DataFrame) -> DataFrame:
    """Typed orders as JSON message values with camelCase names; nulls omitted."""
    fields = [F.col(col).alias(name) for name, col, _ in ORDER_FIELDS]
    return orders.select(F.to_json(F.struct(*fields), {"ignoreNullFields": "true"}).alias("value"))

"""Which sign-up sources bring buyers: each order belongs to its buyer's latest earlier sign-up.

One buyer may place a third of all orders, so no task scans a buyer's whole
history.  Orders of one buyer and millisecond are summed first, which also
combines before the shuffle.  The latest sign-up is then carried along the
minutes in which the buyer did anything, a row for each, and found exactly
within a minute, which has at most 60,000 instants whatever the traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import MONEY_SUM, money
from .dimensions import counted_orders, counted_users

BLOCK_MS = 60_000


def attributed_sales(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Units and amount per buyer and source: ``user_name, signed_up, register_source, units, amount``.

    A sign-up counts if it has a name, a time and a label above 0; of those at
    the same time the greatest source text is taken, null being least.  Orders
    without an earlier sign-up have ``signed_up`` false and no source.
    """
    bought = (counted_orders(orders).groupBy("user_name", F.col("order_time_series").alias("ms"))
              .agg(F.sum("num").cast("bigint").alias("units"), F.sum(money("total_price")).cast(MONEY_SUM).alias("amount")))
    signups = (counted_users(users).filter("user_name IS NOT NULL AND register_label > 0")
               .groupBy("user_name", F.col("register_time_series").alias("ms"))
               .agg(F.max("register_source").alias("source")))
    # At one instant the sign-up comes before the order.
    events = (signups.select("user_name", "ms", F.lit(0).alias("kind"), F.struct("ms", "source").alias("signup"))
              .unionByName(bought.select("user_name", "ms", F.lit(1).alias("kind"), "units", "amount"), allowMissingColumns=True)
              .withColumn("block", F.floor(F.col("ms") / BLOCK_MS)))
    named = events.filter("user_name IS NOT NULL")
    so_far = Window.partitionBy("user_name", "block").orderBy("ms", "kind").rowsBetween(Window.unboundedPreceding, 0)
    inside = named.withColumn("inside", F.max("signup").over(so_far)).filter("kind = 1")
    blocks = named.groupBy("user_name", "block").agg(F.max("signup").alias("signup"))
    before = Window.partitionBy("user_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("user_name", "block", F.max("signup").over(before).alias("carried"))
    found = inside.join(carried, ["user_name", "block"]).withColumn("signup", F.coalesce("inside", "carried"))
    rows = found.unionByName(events.filter("user_name IS NULL"), allowMissingColumns=True)
    return rows.groupBy("user_name", F.col("signup").isNotNull().alias("signed_up"),
                        F.col("signup.source").alias("register_source")).agg(
        F.sum("units").alias("units"), F.sum("amount").cast(MONEY_SUM).alias("amount"))


def signup_source_sales(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Per sign-up source: registrations, distinct buyers, units and amount of their orders.

    Every source of a sign-up with a time has a row (null is a source), with or
    without orders, and orders without an earlier sign-up share one more, with
    ``signed_up`` false.
    """
    sources = counted_users(users).groupBy("register_source").agg(F.sum("register_label").alias("registrations"))
    none = users.sparkSession.range(1).select(F.lit(False).alias("signed_up"), F.lit(None).cast("string").alias("register_source"))
    sales = attributed_sales(orders, users).groupBy("signed_up", "register_source").agg(
        F.count("user_name").alias("buyers"), F.sum("units").alias("units"), F.sum("amount").alias("amount"))
    # A union and a sum in place of a join, as a source can be null.
    rows = (sales.unionByName(sources.withColumn("signed_up", F.lit(True)), allowMissingColumns=True)
            .unionByName(none, allowMissingColumns=True))
    kinds = {"registrations": "bigint", "buyers": "bigint", "units": "bigint", "amount": MONEY_SUM}
    return rows.groupBy("signed_up", "register_source").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in kinds.items()])

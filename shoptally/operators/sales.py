"""Sales statistics over orders: windows, all-time totals, rankings, profiles.

Units are ``sum(num)`` (not a row count) and amounts are sums of per-order
cent-rounded totals.  Status and order ids are not consulted, so unpaid and
replayed orders count.  A null member is its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import HIGH_VALUE_THRESHOLD, LOCAL_UTC_OFFSET, ORDER_WINDOW
from ..functions.money import MONEY_SUM, money
from ..functions.time import event_time, local_day, local_hour_start, slot_label
from ..sources.schemas import ORDER_COLUMNS
from .dimensions import OVERALL, counted_orders, order_dimension_rows, project_order_dimension

ALL_ORDER_DIMENSIONS = [OVERALL, "gender", "goods_type", "brand", "user_name"]
TOTAL_DIMENSIONS = [OVERALL, "gender", "goods_type", "brand"]


def _measures():
    return [F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("amount")]


def window_sales(projected: DataFrame, size: str = ORDER_WINDOW,
                 keys: list[str] | None = None) -> DataFrame:
    """Units and amount per member per epoch-aligned tumbling window.

    ``projected`` is the output of ``project_order_dimension`` (or the
    fanned-out rows, with ``keys=["dimension", "member"]``).  Empty windows
    emit nothing.  Works unchanged on a watermarked stream.
    """
    keys = keys or ["member"]
    return (projected.groupBy(F.window("event_time", size).alias("w"), *keys)
            .agg(*_measures())
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    *keys, "units", "amount"))


def sales_by(orders: DataFrame, dim: str = OVERALL) -> DataFrame:
    """All-time units and amount per member of one dimension."""
    return project_order_dimension(orders, dim).groupBy("member").agg(*_measures())


def sales_by_all_dimensions(orders: DataFrame, dims: list[str] = ALL_ORDER_DIMENSIONS) -> DataFrame:
    """All-time totals of every dimension from one scan and one aggregate."""
    return (order_dimension_rows(orders, dims)
            .groupBy("dimension", "member").agg(*_measures()))


def order_windows(orders: DataFrame, dims: list[str] = ALL_ORDER_DIMENSIONS,
                  size: str = ORDER_WINDOW, utc_offset: str = LOCAL_UTC_OFFSET) -> DataFrame:
    """Closed-window table rows for every dimension, with the local ``day``."""
    windows = window_sales(order_dimension_rows(orders, dims), size, ["dimension", "member"])
    return windows.select(local_day("window_start", utc_offset).alias("day"), "dimension", "member",
                          "window_start", "window_end", "units", "amount")


def high_value_orders(orders: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Single orders whose total price is strictly above ``threshold``."""
    return orders.filter(F.col("total_price") > F.lit(threshold))


def high_value_spend_by_user(orders: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Spend per buyer over counted orders above ``threshold``; the filter runs before the sum."""
    return (counted_orders(high_value_orders(orders, threshold))
            .groupBy("user_name")
            .agg(F.sum(money("total_price")).cast(MONEY_SUM).alias("amount")))


def top_spenders(spend: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest spenders, 0-based rank, ties by name descending.

    ``orderBy().limit()`` plans a TakeOrderedAndProject: every task keeps its
    own top ``k`` and only those reach the final merge.
    """
    top = (spend.filter(F.col("user_name").isNotNull())
           .orderBy(F.col("amount").desc(), F.col("user_name").desc()).limit(k))
    rank = F.row_number().over(Window.orderBy(F.col("amount").desc(), F.col("user_name").desc())) - 1
    return top.select(rank.cast("int").alias("rank"), "user_name", "amount")


def latest_window_units(orders: DataFrame, size: str = ORDER_WINDOW) -> DataFrame:
    """``"<end ms>:<units>"`` of the latest non-empty overall window."""
    windows = window_sales(project_order_dimension(orders), size)
    latest = windows.agg(F.max_by(F.struct("window_end", "units"), "window_end").alias("w"))
    return latest.filter(F.col("w").isNotNull()).select(
        F.concat_ws(":", F.unix_millis("w.window_end").cast("string"),
                    F.col("w.units").cast("string")).alias("value"))


def slot_units_by_gender(orders: DataFrame, utc_offset: str = LOCAL_UTC_OFFSET) -> DataFrame:
    """Units per gender per ten-minute time-of-day slot, all days together."""
    rows = orders.filter(F.col("order_time_series").isNotNull() & F.col("num").isNotNull())
    return (rows.groupBy(slot_label(event_time("order_time_series"), utc_offset).alias("slot"), "gender")
            .agg(F.sum("num").cast("bigint").alias("units")))


def slot_profile_maps(slot_units: DataFrame) -> DataFrame:
    """One map of gender to units per slot; a null gender is the key ``"null"``."""
    keyed = (slot_units.groupBy("slot", F.coalesce("gender", F.lit("null")).alias("gender"))
             .agg(F.sum("units").alias("units")))
    return keyed.groupBy("slot").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("gender", "units"))))
        .alias("units_by_gender"))


def hourly_sales(orders: DataFrame, dim: str = "goods_type",
                 utc_offset: str = LOCAL_UTC_OFFSET) -> DataFrame:
    """Units and amount per local hour and member of ``dim``."""
    projected = project_order_dimension(orders, dim)
    return (projected.groupBy(local_hour_start("event_time", utc_offset).alias("hour_start"),
                              F.col("member").alias(dim))
            .agg(*_measures()))


def daily_unique_buyers(orders: DataFrame, utc_offset: str = LOCAL_UTC_OFFSET,
                        lg_k: int = 14) -> DataFrame:
    """Estimated distinct buyer names per goods type per local day (HLL sketch)."""
    rows = orders.filter(F.col("order_time_series").isNotNull() & F.col("user_name").isNotNull())
    return (rows.groupBy("goods_type", local_day(event_time("order_time_series"), utc_offset).alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_name", lg_k)).alias("buyers")))


def dedupe_rows(orders: DataFrame, columns: list[str] = ORDER_COLUMNS) -> DataFrame:
    """One row per distinct full row (nulls equal) with ``copies``."""
    return orders.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def order_id_collisions(orders: DataFrame, columns: list[str] = ORDER_COLUMNS) -> DataFrame:
    """Order ids carried by two or more different rows."""
    distinct = dedupe_rows(orders.filter(F.col("order_id").isNotNull()), columns)
    return (distinct.groupBy("order_id")
            .agg(F.sum("copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("variants"))
            .filter(F.col("variants") >= 2))

"""Order statistics over the landed ``order_events`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import sales as S
from ..operators.dimensions import project_order_dimension as _project
from ..session import run_dir
from ..sources.tables import read_table


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_events")


def project_order_dimension(spark: SparkSession, data_dir: str, dim: str = "brand") -> DataFrame:
    """Each counted order as (member, units, amount, event_time) for ``dim``."""
    return _project(_orders(spark, data_dir), dim)


def window_sales(spark: SparkSession, data_dir: str, dim: str = "brand") -> DataFrame:
    """Units and amount per member of ``dim`` per one-minute window."""
    return S.window_sales(_project(_orders(spark, data_dir), dim))


def sales_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time units and amount over every counted order."""
    return S.sales_by(_orders(spark, data_dir), "default")


def sales_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time units and amount per gender."""
    return S.sales_by(_orders(spark, data_dir), "gender")


def sales_by_goods_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time units and amount per goods type."""
    return S.sales_by(_orders(spark, data_dir), "goods_type")


def sales_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time units and amount per brand."""
    return S.sales_by(_orders(spark, data_dir), "brand")


def sales_by_all_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time totals of every order dimension from one scan."""
    return S.sales_by_all_dimensions(_orders(spark, data_dir))


def high_value_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single orders whose total price is strictly above 3000."""
    return S.high_value_orders(_orders(spark, data_dir))


def high_value_spend_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per buyer over single orders above 3000."""
    return S.high_value_spend_by_user(_orders(spark, data_dir))


def high_value_leaderboard(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` buyers by spend on single orders above the threshold."""
    return S.top_spenders(S.high_value_spend_by_user(_orders(spark, data_dir)), k)


def latest_window_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """End and units of the latest one-minute overall window, as text."""
    return S.latest_window_units(_orders(spark, data_dir))


def slot_units_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per gender per ten-minute time-of-day slot, all days together."""
    return S.slot_units_by_gender(_orders(spark, data_dir))


def slot_profile_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map of gender to units per ten-minute time-of-day slot."""
    return S.slot_profile_maps(S.slot_units_by_gender(_orders(spark, data_dir)))


def hourly_sales_by_goods_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and amount per goods type per local hour."""
    return S.hourly_sales(_orders(spark, data_dir), "goods_type")


def daily_unique_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyer names per goods type per local day (HyperLogLog)."""
    return S.daily_unique_buyers(_orders(spark, data_dir))


def dedupe_replayed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct landed order row, with its number of copies."""
    return S.dedupe_rows(_orders(spark, data_dir))


def order_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids carried by two or more different rows."""
    return S.order_id_collisions(_orders(spark, data_dir))


def backfill_order_windows(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Rebuild the closed one-minute window table of every order dimension.

    The table is partitioned by local day; with dynamic partition overwrite a
    rebuild replaces exactly the days it contains.
    """
    target = target or run_dir(spark, "order_windows")
    windows = S.order_windows(_orders(spark, data_dir))
    (windows.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(target))
    return spark.read.parquet(target).select(
        "day", "dimension", "member", "window_start", "window_end", "units", "amount")


# Equivalent SQL (DuckDB, tables registered as views by name) stating what the
# order queries return.  Tests compare each query with its statement.

_AMOUNT = "CAST(CAST(total_price AS VARCHAR) AS DECIMAL(18,2))"
_COUNTED = ("order_time_series IS NOT NULL AND num IS NOT NULL "
            "AND total_price IS NOT NULL")
_MEASURES = (f"CAST(SUM(num) AS BIGINT) AS units, "
             f"CAST(COALESCE(SUM({_AMOUNT}), 0) AS DECIMAL(28,2)) AS amount")

PROJECT_ORDER_DIMENSION_SQL = f"""
SELECT brand AS member, num AS units, {_AMOUNT} AS amount,
       make_timestamp(order_time_series * 1000) AS event_time
FROM order_events WHERE {_COUNTED}"""

WINDOW_SALES_SQL = f"""
SELECT make_timestamp((order_time_series // 60000) * 60000000) AS window_start,
       make_timestamp((order_time_series // 60000 + 1) * 60000000) AS window_end,
       brand AS member, {_MEASURES}
FROM order_events WHERE {_COUNTED} GROUP BY ALL"""

SALES_TOTAL_SQL = f"""
SELECT 'default' AS member, {_MEASURES} FROM order_events WHERE {_COUNTED}"""

SALES_BY_GENDER_SQL = f"""
SELECT gender AS member, {_MEASURES} FROM order_events WHERE {_COUNTED} GROUP BY ALL"""

SALES_BY_GOODS_TYPE_SQL = f"""
SELECT goods_type AS member, {_MEASURES} FROM order_events WHERE {_COUNTED} GROUP BY ALL"""

SALES_BY_BRAND_SQL = f"""
SELECT brand AS member, {_MEASURES} FROM order_events WHERE {_COUNTED} GROUP BY ALL"""

SALES_BY_ALL_DIMENSIONS_SQL = f"""
SELECT 'default' AS dimension, 'default' AS member, {_MEASURES} FROM order_events WHERE {_COUNTED}
UNION ALL SELECT 'gender', gender, {_MEASURES} FROM order_events WHERE {_COUNTED} GROUP BY gender
UNION ALL SELECT 'goods_type', goods_type, {_MEASURES} FROM order_events WHERE {_COUNTED} GROUP BY goods_type
UNION ALL SELECT 'brand', brand, {_MEASURES} FROM order_events WHERE {_COUNTED} GROUP BY brand
UNION ALL SELECT 'user_name', user_name, {_MEASURES} FROM order_events WHERE {_COUNTED} GROUP BY user_name"""

HIGH_VALUE_ORDERS_SQL = "SELECT * FROM order_events WHERE total_price > 3000.0"

HIGH_VALUE_SPEND_BY_USER_SQL = f"""
SELECT user_name, CAST(SUM({_AMOUNT}) AS DECIMAL(28,2)) AS amount
FROM order_events WHERE total_price > 3000.0 AND {_COUNTED} GROUP BY user_name"""

HIGH_VALUE_LEADERBOARD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY amount DESC, user_name DESC) - 1 AS INTEGER) AS rank,
       user_name, amount
FROM ({HIGH_VALUE_SPEND_BY_USER_SQL}) WHERE user_name IS NOT NULL
ORDER BY amount DESC, user_name DESC LIMIT 10"""

LATEST_WINDOW_UNITS_SQL = f"""
SELECT CAST((order_time_series // 60000 + 1) * 60000 AS VARCHAR) || ':' ||
       CAST(SUM(num) AS VARCHAR) AS value
FROM order_events WHERE {_COUNTED}
GROUP BY order_time_series // 60000 ORDER BY order_time_series // 60000 DESC LIMIT 1"""

_OF_DAY = "(((order_time_series + 28800000) % 86400000) + 86400000) % 86400000"
SLOT_UNITS_BY_GENDER_SQL = f"""
SELECT CAST({_OF_DAY} // 3600000 AS VARCHAR) || '.' ||
       CAST(({_OF_DAY} % 3600000) // 600000 + 1 AS VARCHAR) || 'h' AS slot,
       gender, CAST(SUM(num) AS BIGINT) AS units
FROM order_events WHERE order_time_series IS NOT NULL AND num IS NOT NULL GROUP BY ALL"""

HOURLY_SALES_BY_GOODS_TYPE_SQL = f"""
SELECT make_timestamp(((order_time_series + 28800000) // 3600000 * 3600000 - 28800000) * 1000)
         AS hour_start,
       goods_type, {_MEASURES}
FROM order_events WHERE {_COUNTED} GROUP BY ALL"""

_ALL = ("order_id, user_name, gender, goods, goods_type, brand, order_time, order_time_series, "
        "price, num, total_price, status, address, phone")
DEDUPE_REPLAYED_ORDERS_SQL = f"""
SELECT {_ALL}, COUNT(*) AS copies FROM order_events GROUP BY ALL"""

ORDER_ID_COLLISIONS_SQL = f"""
SELECT order_id, CAST(SUM(c) AS BIGINT) AS rows, COUNT(*) AS variants
FROM (SELECT {_ALL}, COUNT(*) AS c FROM order_events WHERE order_id IS NOT NULL GROUP BY ALL)
GROUP BY order_id HAVING COUNT(*) >= 2"""

_DIMS = ["gender", "goods_type", "brand", "user_name"]
BACKFILL_ORDER_WINDOWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT CAST(make_timestamp(((order_time_series // 60000) * 60000 + 28800000) * 1000) AS DATE) AS day,
       '{d}' AS dimension, {m} AS member,
       make_timestamp((order_time_series // 60000) * 60000000) AS window_start,
       make_timestamp((order_time_series // 60000 + 1) * 60000000) AS window_end, {_MEASURES}
FROM order_events WHERE {_COUNTED} GROUP BY ALL"""
    for d, m in [("default", "'default'")] + [(d, d) for d in _DIMS])

"""Day-to-date dashboards over the live category feed and over orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import dashboard as D
from ..sources.tables import read_table


def _board(spark, data_dir):
    return D.day_to_date(read_table(spark, data_dir, "category_sales"))


def day_to_date_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's sales since local midnight at every observed one-second tick."""
    return _board(spark, data_dir)


def day_to_date_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand day-to-date total per tick: the sum of the rounded category totals."""
    return D.day_to_date_total(_board(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k largest day-to-date category totals per tick, ties by category name."""
    return D.top_keys(_board(spark, data_dir), "category", k)


def dashboard_report_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text line per tick: local time, grand total and the ordered top three."""
    return D.report_lines(_board(spark, data_dir))


def goods_type_day_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-to-date order amount per goods type at each minute with orders, ranked."""
    orders = read_table(spark, data_dir, "order_events")
    sales = orders.selectExpr("timestamp_millis(order_time_series) AS ts", "goods_type", "total_price")
    board = D.day_to_date(sales, key_col="goods_type", amount_col="total_price", tick_ms=60_000)
    return D.ranked(board, "goods_type").select("as_of", "goods_type", "amount", "rank")


# Equivalent SQL (DuckDB) stating what the dashboard queries return.

_TICK_SUMS = """
WITH s AS (
  SELECT (epoch_ms(ts) + 28800000) // 86400000 AS day, (epoch_ms(ts) + 28800000) // 1000 AS tick,
         category, CAST(CAST(price AS VARCHAR) AS DECIMAL(38,18)) AS p
  FROM category_sales WHERE category IS NOT NULL AND price IS NOT NULL),
cum AS (
  SELECT day, category, tick,
         SUM(SUM(p)) OVER (PARTITION BY day, category ORDER BY tick) AS cum
  FROM s GROUP BY day, category, tick),
grid AS (
  SELECT o.day, o.tick, c.category
  FROM (SELECT DISTINCT day, tick FROM s) o JOIN (SELECT DISTINCT day, category FROM s) c USING (day)),
board AS (
  SELECT make_timestamp(((g.tick + 1) * 1000 - 28800000) * 1000) AS as_of, g.category,
         CAST(ROUND(c.cum, 2) AS DECIMAL(28,2)) AS amount
  FROM grid g ASOF JOIN cum c ON g.day = c.day AND g.category = c.category AND g.tick >= c.tick)
"""

DAY_TO_DATE_BY_CATEGORY_SQL = _TICK_SUMS + "SELECT as_of, category, amount FROM board"

DAY_TO_DATE_TOTAL_SQL = _TICK_SUMS + """
SELECT as_of, CAST(SUM(amount) AS DECIMAL(28,2)) AS total FROM board GROUP BY as_of"""

TOP_CATEGORIES_SQL = _TICK_SUMS + """
SELECT as_of, rank, category, amount FROM (
  SELECT as_of, CAST(row_number() OVER (PARTITION BY as_of ORDER BY amount DESC, category ASC)
         AS INTEGER) AS rank, category, amount FROM board) WHERE rank <= 3"""

DASHBOARD_SQL = _TICK_SUMS + """
SELECT as_of, CAST(SUM(amount) AS DECIMAL(28,2)) AS total,
       MAX(CASE WHEN rank = 1 THEN category END) AS top1,
       MAX(CASE WHEN rank = 2 THEN category END) AS top2,
       MAX(CASE WHEN rank = 3 THEN category END) AS top3
FROM (SELECT *, row_number() OVER (PARTITION BY as_of ORDER BY amount DESC, category ASC) AS rank
      FROM board) GROUP BY as_of"""

GOODS_TYPE_DAY_TO_DATE_SQL = """
WITH s AS (
  SELECT (order_time_series + 28800000) // 86400000 AS day,
         (order_time_series + 28800000) // 60000 AS tick,
         goods_type, CAST(CAST(total_price AS VARCHAR) AS DECIMAL(38,18)) AS p
  FROM order_events
  WHERE goods_type IS NOT NULL AND order_time_series IS NOT NULL AND total_price IS NOT NULL),
cum AS (
  SELECT day, goods_type, tick,
         SUM(SUM(p)) OVER (PARTITION BY day, goods_type ORDER BY tick) AS cum
  FROM s GROUP BY day, goods_type, tick),
grid AS (
  SELECT o.day, o.tick, c.goods_type
  FROM (SELECT DISTINCT day, tick FROM s) o JOIN (SELECT DISTINCT day, goods_type FROM s) c USING (day)),
board AS (
  SELECT make_timestamp(((g.tick + 1) * 60000 - 28800000) * 1000) AS as_of, g.goods_type,
         CAST(ROUND(c.cum, 2) AS DECIMAL(28,2)) AS amount
  FROM grid g ASOF JOIN cum c ON g.day = c.day AND g.goods_type = c.goods_type AND g.tick >= c.tick)
SELECT as_of, goods_type, amount,
       CAST(row_number() OVER (PARTITION BY as_of ORDER BY amount DESC, goods_type ASC) AS INTEGER) AS rank
FROM board"""

SALES_DAY_CLOSE_SQL = """
WITH sales AS (
  SELECT *, epoch_ms(ts) - (epoch_ms(ts) + 28800000) % 86400000 AS day_ms,
         CAST(CAST(price AS VARCHAR) AS DECIMAL(38, 18)) AS exact
  FROM sale_deliveries
  WHERE sale_id IS NOT NULL AND ts IS NOT NULL AND category IS NOT NULL AND price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY delivered_at, delivery_id) = 1)
SELECT make_timestamp(day_ms * 1000) AS day_start, category, COUNT(*) AS sales,
       CAST(ROUND(COALESCE(SUM(exact) FILTER (WHERE epoch_us(delivered_at) < (day_ms + 86400000) * 1000), 0), 2)
            AS DECIMAL(28, 2)) AS live_amount,
       CAST(ROUND(SUM(exact), 2) AS DECIMAL(28, 2)) AS final_amount
FROM sales GROUP BY ALL"""

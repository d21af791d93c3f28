"""Sign-up statistics over the landed ``registrations`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import registrations as R
from ..operators.attribution import signup_source_sales as _source_sales
from ..operators.dimensions import project_user_dimension as _project
from ..session import run_dir
from ..sources.tables import read_table


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registrations")


def project_user_dimension(spark: SparkSession, data_dir: str, dim: str = "address") -> DataFrame:
    """Each sign-up with an event time as (member, label, source, event_time) for ``dim``."""
    return _project(_users(spark, data_dir), dim)


def window_registrations(spark: SparkSession, data_dir: str, dim: str = "gender") -> DataFrame:
    """Sum of labels and last source per member of ``dim`` per 30-second window."""
    return R.window_registrations(_project(_users(spark, data_dir), dim))


def registrations_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time sum of sign-up labels."""
    return R.registrations_by(_users(spark, data_dir), "default")


def registrations_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time sum of sign-up labels per gender."""
    return R.registrations_by(_users(spark, data_dir), "gender")


def registrations_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time sum of sign-up labels per region."""
    return R.registrations_by(_users(spark, data_dir), "address")


def registrations_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time sum of sign-up labels per exact age text."""
    return R.registrations_by(_users(spark, data_dir), "age")


def registrations_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of sign-up labels per user id."""
    return R.registrations_by(_users(spark, data_dir), "user_id")


def registrations_by_all_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time sign-up sums of every dimension from one scan."""
    return R.registrations_by_all_dimensions(_users(spark, data_dir))


def backfill_registration_windows(spark: SparkSession, data_dir: str,
                                  target: str | None = None) -> DataFrame:
    """Rebuild the closed 30-second window table, partitioned by local day."""
    target = target or run_dir(spark, "registration_windows")
    windows = R.registration_windows(_users(spark, data_dir))
    (windows.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(target))
    return spark.read.parquet(target).select(
        "day", "dimension", "member", "window_start", "window_end", "registrations", "last_source")


# Equivalent SQL (DuckDB) stating what the sign-up queries return.

_REGS = "CAST(COALESCE(SUM(register_label), 0) AS BIGINT) AS registrations"
_HAS_TIME = "register_time_series IS NOT NULL"

PROJECT_USER_DIMENSION_SQL = f"""
SELECT address AS member, register_label AS label, register_source AS source,
       make_timestamp(register_time_series * 1000) AS event_time
FROM registrations WHERE {_HAS_TIME}"""

WINDOW_REGISTRATIONS_SQL = f"""
SELECT make_timestamp((register_time_series // 30000) * 30000000) AS window_start,
       make_timestamp((register_time_series // 30000 + 1) * 30000000) AS window_end,
       gender AS member, {_REGS},
       (array_agg(register_source ORDER BY register_time_series DESC, register_source DESC NULLS LAST))[1]
         AS last_source
FROM registrations WHERE {_HAS_TIME} GROUP BY ALL"""

REGISTRATIONS_TOTAL_SQL = f"SELECT 'default' AS member, {_REGS} FROM registrations WHERE {_HAS_TIME}"
REGISTRATIONS_BY_GENDER_SQL = f"SELECT gender AS member, {_REGS} FROM registrations WHERE {_HAS_TIME} GROUP BY ALL"
REGISTRATIONS_BY_ADDRESS_SQL = f"SELECT address AS member, {_REGS} FROM registrations WHERE {_HAS_TIME} GROUP BY ALL"
REGISTRATIONS_BY_AGE_SQL = f"SELECT age AS member, {_REGS} FROM registrations WHERE {_HAS_TIME} GROUP BY ALL"
REGISTRATIONS_BY_USER_SQL = f"SELECT user_id AS member, {_REGS} FROM registrations WHERE {_HAS_TIME} GROUP BY ALL"

REGISTRATIONS_BY_ALL_DIMENSIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dimension, {m} AS member, {_REGS} FROM registrations WHERE {_HAS_TIME} GROUP BY {m}"
    if d != "default" else
    f"SELECT 'default' AS dimension, 'default' AS member, {_REGS} FROM registrations WHERE {_HAS_TIME}"
    for d, m in [("default", None), ("gender", "gender"), ("address", "address"), ("age", "age")])


def signup_source_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per sign-up source, each order counted for its buyer's latest earlier sign-up."""
    return _source_sales(read_table(spark, data_dir, "order_events"), read_table(spark, data_dir, "registrations"))


SIGNUP_SOURCE_SALES_SQL = """
WITH signups AS (
  SELECT user_name, register_time_series AS ms, max(register_source) AS source FROM registrations
  WHERE user_name IS NOT NULL AND register_time_series IS NOT NULL AND register_label > 0 GROUP BY ALL),
found AS (
  SELECT o.user_name, o.num, CAST(CAST(o.total_price AS VARCHAR) AS DECIMAL(18,2)) AS amount,
         s.ms IS NOT NULL AS signed_up, s.source
  FROM order_events o ASOF LEFT JOIN signups s ON o.user_name = s.user_name AND o.order_time_series >= s.ms
  WHERE o.order_time_series IS NOT NULL AND o.num IS NOT NULL AND o.total_price IS NOT NULL),
keys AS (
  SELECT true AS signed_up, register_source, coalesce(sum(register_label), 0) AS registrations FROM registrations
  WHERE register_time_series IS NOT NULL GROUP BY ALL
  UNION ALL SELECT false, NULL, 0)
SELECT k.signed_up, k.register_source, CAST(k.registrations AS BIGINT) AS registrations,
       count(DISTINCT f.user_name) AS buyers, CAST(coalesce(sum(f.num), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(f.amount), 0) AS DECIMAL(28,2)) AS amount
FROM keys k LEFT JOIN found f ON f.signed_up = k.signed_up AND f.source IS NOT DISTINCT FROM k.register_source
GROUP BY ALL"""

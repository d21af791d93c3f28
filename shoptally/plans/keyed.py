"""Keyed analytics over the cache command log and page visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import keyed as K
from ..sources.tables import read_table


def _commands(spark, data_dir):
    return read_table(spark, data_dir, "cache_commands")


def counter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed counter value and command count per key and hash field."""
    return K.counter_totals(_commands(spark, data_dir))


def floored_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance of each key after every increment or decrement, never below zero."""
    return K.floored_balance(_commands(spark, data_dir))


def leaderboard(spark: SparkSession, data_dir: str, start: int = 0, end: int = 9) -> DataFrame:
    """Members of each score board ranked by final score, within a rank range."""
    return K.leaderboard(K.final_scores(_commands(spark, data_dir)), start, end)


def score_range_count(spark: SparkSession, data_dir: str, lo: float = 100.0, hi: float = 200.0) -> DataFrame:
    """Members per board whose final score lies within [lo, hi], and all members."""
    return K.score_range_count(K.final_scores(_commands(spark, data_dir)), lo, hi)


def daily_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct visitors per page and local day (HyperLogLog)."""
    return K.daily_unique_visitors(read_table(spark, data_dir, "page_visits"))


def daily_unique_visitors_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct visitors per page and local day."""
    return K.daily_unique_visitors_exact(read_table(spark, data_dir, "page_visits"))


def latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain values and hash fields of the cache after all writes and deletes."""
    return K.latest_state(_commands(spark, data_dir))


def hash_field_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """All current fields of each hash key as one map."""
    return K.hash_field_map(K.latest_state(_commands(spark, data_dir)))


def active_as_of(spark: SparkSession, data_dir: str, as_of: str = "2026-11-11 12:00:00") -> DataFrame:
    """Keys alive at ``as_of`` (a UTC instant)."""
    return K.active_as_of(_commands(spark, data_dir), as_of)


def ordered_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every list's appended values in order, and its length."""
    return K.ordered_history(_commands(spark, data_dir))


def ordered_history_last_n(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The last n values appended to each list, and the list's length."""
    return K.ordered_history_last_n(_commands(spark, data_dir), n)


# Equivalent SQL (DuckDB) stating what the keyed queries return.

_POS = "ts, cmd_id"

COUNTER_TOTALS_SQL = """
SELECT cache_key, CASE WHEN op IN ('hincrby', 'hdecrby') THEN field END AS field,
       CAST(SUM(CASE WHEN op = 'incr' THEN 1
                     WHEN op IN ('incrby', 'hincrby') THEN COALESCE(amount, 0)
                     ELSE -COALESCE(amount, 0) END) AS BIGINT) AS total,
       COUNT(*) AS commands
FROM cache_commands WHERE op IN ('incr', 'incrby', 'decrby', 'hincrby', 'hdecrby')
GROUP BY ALL"""

FLOORED_BALANCE_SQL = f"""
WITH d AS (
  SELECT cmd_id, ts, cache_key,
         CASE WHEN op = 'incr' THEN 1 WHEN op = 'incrby' THEN COALESCE(amount, 0)
              ELSE -COALESCE(amount, 0) END AS delta
  FROM cache_commands WHERE op IN ('incr', 'incrby', 'decrby')),
s AS (
  SELECT cmd_id, ts, cache_key,
         SUM(delta) OVER (PARTITION BY cache_key ORDER BY {_POS} ROWS UNBOUNDED PRECEDING) AS s
  FROM d)
SELECT cmd_id, cache_key,
       CAST(s - LEAST(0, MIN(s) OVER (PARTITION BY cache_key ORDER BY ts, cmd_id
            ROWS UNBOUNDED PRECEDING)) AS BIGINT) AS balance
FROM s"""

_FINAL_SCORES = f"""
WITH z AS (SELECT cache_key, field AS member, op, score, ts, cmd_id FROM cache_commands
           WHERE op IN ('zadd', 'zincrby') AND field IS NOT NULL AND score IS NOT NULL),
last_set AS (SELECT cache_key, member, arg_max(score, ({_POS})) AS set_score,
                    max(({_POS})) AS set_pos FROM z WHERE op = 'zadd' GROUP BY ALL)
SELECT z.cache_key, z.member,
       COALESCE(ANY_VALUE(l.set_score), 0)
         + COALESCE(SUM(CASE WHEN z.op = 'zincrby' AND (l.set_pos IS NULL OR (z.ts, z.cmd_id) > l.set_pos)
                             THEN z.score END), 0) AS score
FROM z LEFT JOIN last_set l USING (cache_key, member) GROUP BY ALL"""

LEADERBOARD_SQL = f"""
SELECT cache_key, rank, member, score FROM (
  SELECT cache_key, CAST(row_number() OVER (PARTITION BY cache_key ORDER BY score DESC, member DESC) - 1
         AS INTEGER) AS rank, member, score FROM ({_FINAL_SCORES}))
WHERE rank BETWEEN 0 AND 9"""

SCORE_RANGE_COUNT_SQL = f"""
SELECT cache_key, COUNT(*) FILTER (WHERE score BETWEEN 100 AND 200) AS in_range, COUNT(*) AS members
FROM ({_FINAL_SCORES}) GROUP BY cache_key"""

DAILY_UNIQUE_VISITORS_EXACT_SQL = """
SELECT page, CAST(make_timestamp(epoch_us(ts) + 28800000000) AS DATE) AS day,
       COUNT(DISTINCT visitor_id) AS visitors
FROM page_visits GROUP BY ALL"""

ACTIVE_AS_OF_SQL = """
WITH e AS (
  SELECT cache_key, arg_max(epoch_ms(ts) + ttl_ms, (ts, cmd_id)) AS expires_ms
  FROM cache_commands
  WHERE op = 'expire' AND ttl_ms IS NOT NULL AND ts <= TIMESTAMPTZ '2026-11-11 12:00:00+00'
  GROUP BY cache_key)
SELECT cache_key, make_timestamp(expires_ms * 1000) AS expires_at,
       expires_ms - epoch_ms(TIMESTAMPTZ '2026-11-11 12:00:00+00') AS remaining_ms
FROM e WHERE expires_ms > epoch_ms(TIMESTAMPTZ '2026-11-11 12:00:00+00')"""

ORDERED_HISTORY_SQL = f"""
SELECT cache_key, list(value ORDER BY {_POS}) AS items, COUNT(*) AS length
FROM cache_commands WHERE op = 'rpush' AND value IS NOT NULL GROUP BY cache_key"""

ORDERED_HISTORY_LAST_N_SQL = f"""
SELECT cache_key, list(value ORDER BY {_POS}) FILTER (WHERE r <= 20) AS items, COUNT(*) AS length
FROM (SELECT *, row_number() OVER (PARTITION BY cache_key ORDER BY ts DESC, cmd_id DESC) AS r
      FROM cache_commands WHERE op = 'rpush' AND value IS NOT NULL)
GROUP BY cache_key"""

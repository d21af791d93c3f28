"""Lateness of events relative to the order they arrived in.

A row is late when some row that arrived before it carries an event time more
than the watermark delay ahead.  The greatest earlier event time is a prefix
maximum over arrival order, found without a scan over raw messages:

1. rows that arrived at the same instant are reduced to their greatest event
   time, which also combines before the shuffle;
2. instants are scanned in blocks, the blocks' maxima in coarser blocks, and so
   on, so that no scan sees more than ``width`` rows, however dense the traffic;
3. a join on the instant brings the result back to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LEVELS = 2  # blocks of width and of width squared; what is left is a handful of rows


def _with_prior(tops: DataFrame, groups: list[str], width: int, levels: int) -> DataFrame:
    """Add ``_prior``, the greatest ``_top`` at a smaller ``_at``; ``tops`` has one row per group and ``_at``."""
    before = Window.partitionBy(*groups, *(["_block"] if levels else [])).orderBy("_at") \
        .rowsBetween(Window.unboundedPreceding, -1)
    if not levels:
        return tops.withColumn("_prior", F.max("_top").over(before))
    tops = tops.withColumn("_block", F.floor(F.col("_at") / width))
    blocks = tops.groupBy(*groups, F.col("_block").alias("_at")).agg(F.max("_top").alias("_top"))
    carried = _with_prior(blocks, groups, width, levels - 1).select(
        *groups, F.col("_at").alias("_block"), F.col("_prior").alias("_carried"))
    return (tops.withColumn("_inside", F.max("_top").over(before)).join(carried, [*groups, "_block"])
            .withColumn("_prior", F.greatest("_inside", "_carried")).drop("_block", "_inside", "_carried"))


def strict_prefix_max(df: DataFrame, value: str, order: str, width: int = 100_000,
                      groups: list[str] | None = None, out: str = "prior_max") -> DataFrame:
    """Add ``out``: the greatest ``value`` over rows with a strictly smaller ``order``, a whole number.

    Rows with equal ``order`` do not see each other.  Many rows with one
    ``order`` meet in a join, where Spark splits them, not in a window.
    """
    groups = groups or []
    tops = df.groupBy(*groups, F.col(order).alias("_at")).agg(F.max(value).alias("_top"))
    prior = _with_prior(tops, groups, width, _LEVELS).select(
        *groups, F.col("_at").alias(order), F.col("_prior").alias(out))
    return df.join(prior, [*groups, order])


def late_flags(decoded: DataFrame, delay_ms: int = 3000, block_size: int = 100_000) -> DataFrame:
    """``partition, offset, event_time, late`` for decoded orders.

    Rows arriving before a row are those at a smaller offset in any partition.
    ``late`` is true when the greatest earlier event time minus ``delay_ms``
    is later than the row's event time.
    """
    rows = decoded.select("partition", "offset", F.col("order_time_series").alias("ms"))
    with_prior = strict_prefix_max(rows, "ms", "offset", block_size)
    late = F.coalesce(F.col("prior_max") - F.lit(delay_ms) > F.col("ms"), F.lit(False))
    return with_prior.select("partition", "offset", F.timestamp_millis("ms").alias("event_time"),
                             late.alias("late"))


def late_row_audit(decoded: DataFrame, delay_ms: int = 3000,
                   block_micros: int = 100_000, offset_block: int = 100_000,
                   time_col: str = "order_time_series") -> DataFrame:
    """Accepted, late and worst lag per event-time hour, by arrival order.

    A row arrived before another when its broker timestamp is smaller, or
    when it is in the same partition at a smaller offset.  ``time_col`` holds
    the event time in epoch milliseconds.
    """
    rows = decoded.select("partition", "offset", F.unix_micros("timestamp").alias("arrival"),
                          F.col(time_col).alias("ms"))
    by_time = strict_prefix_max(rows, "ms", "arrival", block_micros, out="prior_by_time")
    by_offset = strict_prefix_max(by_time, "ms", "offset", offset_block, ["partition"], "prior_in_partition")
    prior = F.greatest("prior_by_time", "prior_in_partition")
    lag = prior - F.col("ms")
    flagged = by_offset.select(
        F.timestamp_millis(F.col("ms") - F.pmod(F.col("ms"), F.lit(3_600_000))).alias("hour_start"),
        F.coalesce(lag > delay_ms, F.lit(False)).alias("late"), lag.alias("lag"))
    return flagged.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("late").alias("late_rows"),
        F.coalesce(F.max(F.when(F.col("late"), F.col("lag"))), F.lit(0)).cast("bigint").alias("max_lag_ms"))

"""Streaming day-to-date dashboards over the live category feed.

Sales arrive up to many minutes late, so the board of a tick can change after
it was first shown.  Each micro-batch therefore:

1. adds its per-tick sums (``operators.dashboard.tick_sums``) to the state of
   each local day it touches -- the day's snapshot of every category, quiet ones
   included, merged from time to time (``sinks.changes``), so a batch opens the
   same few files after a year as on the first day;
2. recomputes, from that state, the board of every tick at or after its
   earliest sale in each day it touched, writes the rows to
   ``<root>/board/batch_id=<n>`` and prints or publishes its lines.

The final board is, per tick, the row of the newest batch that wrote it.
State per day is bounded by ticks x categories, never by traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import LOCAL_UTC_OFFSET, offset_millis
from ..functions.money import EXACT, MONEY_SUM, round_money
from ..operators import dashboard as D
from ..sinks.changes import ChangeLog
from ..sinks.snapshots import write_snapshot
from .runner import start


def day_windows_stream(sales: DataFrame, utc_offset: str = LOCAL_UTC_OFFSET) -> DataFrame:
    """Exact sum per category per local-day window, updated as sales arrive (no watermark)."""
    start_offset = f"{-offset_millis(utc_offset) // 1000} seconds"
    rows = sales.filter(F.col("category").isNotNull() & F.col("price").isNotNull())
    return (rows.groupBy(F.window("ts", "1 day", "1 day", start_offset).alias("w"), "category")
            .agg(F.sum(F.col("price").try_cast(EXACT)).alias("exact"))
            .select(F.col("w.start").alias("day_start"), "category", "exact"))


def stream_day_to_date(sales: DataFrame, root: str, trigger: dict | None = None,
                       utc_offset: str = LOCAL_UTC_OFFSET) -> StreamingQuery:
    """Update-mode day totals; each batch's changed rows go to ``<root>/updates/batch_id=<n>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch, f"{root}/updates", batch_id)

    return start(day_windows_stream(sales, utc_offset).writeStream.outputMode("update").foreachBatch(write),
                 f"{root}/checkpoints/day_to_date", trigger)


def day_to_date_result(spark: SparkSession, root: str) -> DataFrame:
    """Latest value per (day, category) across all update batches, rounded to cents."""
    updates = spark.read.parquet(f"{root}/updates")
    latest = updates.groupBy("day_start", "category").agg(F.max_by("exact", "batch_id").alias("exact"))
    return latest.select("day_start", "category", round_money(F.col("exact")).alias("amount"))


def stream_dashboard(spark: SparkSession, sales: DataFrame, root: str, k: int = 3,
                     trigger: dict | None = None, utc_offset: str = LOCAL_UTC_OFFSET,
                     publish=None) -> StreamingQuery:
    """Live dashboard: per tick the grand total and top ``k`` categories.

    ``publish(lines_df, batch_id)`` receives each batch's report lines
    (``as_of, line``); by default nothing is printed.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        sums = D.tick_sums(batch, utc_offset=utc_offset).persist()
        # Only ticks at or after the batch's earliest sale of each day can change.
        # The days are today, and yesterday if sales came late.
        since = {row["day"]: row["tick"] for row in sums.groupBy("day").agg(F.min("tick").alias("tick")).collect()}
        history = None
        for day in since:
            log = ChangeLog(spark, f"{root}/state/day={day}", _tick_totals)
            log.write(sums.filter(F.col("day") == day), batch_id)
            state = log.read(before=batch_id + 1, merged=False)
            history = state if history is None else history.unionByName(state)
        if history is not None:
            state = _tick_totals(D.carried_in(history, since)).persist()  # read for its ticks, its keys and its sums
            board = D.board_from_tick_sums(state, utc_offset=utc_offset, since=since)
            if publish is not None:
                board = board.repartition("as_of").persist()  # rows and lines both go by tick
            write_snapshot(D.dashboard_rows(board, "category", k), f"{root}/board", batch_id)
            if publish is not None:
                publish(D.report_lines(board, "category", k, utc_offset), batch_id)
                board.unpersist()
            state.unpersist()
        sums.unpersist()

    return start(sales.writeStream.foreachBatch(write), f"{root}/checkpoints/dashboard", trigger)


def _tick_totals(sums: DataFrame) -> DataFrame:
    return sums.groupBy("day", "bucket", "tick", "key").agg(F.sum("tick_sum").cast(EXACT).alias("tick_sum"))


def dashboard_result(spark: SparkSession, root: str) -> DataFrame:
    """The final board: per tick, the row of the newest batch that wrote it."""
    rows = spark.read.parquet(f"{root}/board")
    newest = Window.partitionBy("as_of").orderBy(F.col("batch_id").desc())
    return (rows.withColumn("_r", F.row_number().over(newest)).filter(F.col("_r") == 1)
            .select("as_of", F.col("total").cast(MONEY_SUM).alias("total"), "top1", "top2", "top3"))

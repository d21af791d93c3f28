"""Day-to-date dashboard: each category's sales since local midnight, every tick.

A tick is a fixed slice of time (1 s for the live feed, 60 s for orders).  A
tick is observed when a sale falls in it; at every observed tick the board
shows every category that sold earlier that day, including quiet ones, with
its exact sum rounded half-up to cents after summing.

Plan, designed so no task's work grows with traffic:

1. pre-aggregate sales per (day, category, tick) -- at most 86,400 rows per
   category and day whatever the traffic;
2. build the grid of (observed tick, category that sold earlier that day) by
   joining observed ticks to each category's hours on (day, hour);
3. a running sum per (day, category) over ticks fills every grid row.

The join emits exactly the output rows (ticks x categories present).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import LOCAL_UTC_OFFSET, offset_millis
from ..functions.money import EXACT, MONEY_SUM, round_money
from ..functions.time import local_text

DAY_MS = 86_400_000


def _ticks(df: DataFrame, ts_col: str, tick_ms: int, bucket_ms: int, utc_offset: str) -> DataFrame:
    local = F.unix_millis(ts_col) + F.lit(offset_millis(utc_offset))
    return df.select(
        "*",
        F.floor(local / DAY_MS).alias("day"),
        F.floor(F.pmod(local, F.lit(DAY_MS)) / bucket_ms).cast("int").alias("bucket"),
        F.floor(local / tick_ms).alias("tick"))


def tick_sums(sales: DataFrame, *, ts_col: str = "ts", key_col: str = "category",
              amount_col: str = "price", tick_ms: int = 1000,
              utc_offset: str = LOCAL_UTC_OFFSET, bucket_ms: int = 3_600_000) -> DataFrame:
    """Exact sales per (local day, hour bucket, tick, key): the dashboard's compact state.

    Rows with a null key, amount or time are ignored.  A (day, tick, key) may
    appear more than once when state from several batches is combined.
    """
    rows = sales.filter(F.col(key_col).isNotNull() & F.col(amount_col).isNotNull()
                        & F.col(ts_col).isNotNull())
    ticked = _ticks(rows.select(ts_col, key_col, F.col(amount_col).try_cast(EXACT).alias("_amt")),
                    ts_col, tick_ms, bucket_ms, utc_offset)
    return ticked.groupBy("day", "bucket", "tick", F.col(key_col).alias("key")).agg(
        F.sum("_amt").alias("tick_sum"))


def _since_tick(since: dict[int, int]) -> Column:
    """The first tick to show of a row's ``day``; null for other days."""
    return F.create_map(*[F.lit(x).cast("bigint") for pair in since.items() for x in pair])[F.col("day")]


def carried_in(sums: DataFrame, since: dict[int, int]) -> DataFrame:
    """``tick_sums`` rows, with all ticks before ``since`` as the one before it.

    ``since`` maps each day to its first tick to show.  Earlier ticks count only
    by their sum, so a key's rows of the day so far add up to one.
    """
    first = _since_tick(since)
    earlier = F.col("tick") < first
    return sums.select("day", F.when(earlier, 0).otherwise(F.col("bucket")).alias("bucket"),
                       F.when(earlier, first - 1).otherwise(F.col("tick")).alias("tick"), "key", "tick_sum")


def board_from_tick_sums(sums: DataFrame, *, key_col: str = "category", tick_ms: int = 1000,
                         utc_offset: str = LOCAL_UTC_OFFSET, bucket_ms: int = 3_600_000,
                         since: dict[int, int] | None = None) -> DataFrame:
    """``as_of, <key_col>, amount`` at every observed tick from ``tick_sums`` rows.

    The grid of (observed tick, key) rows comes from joining the observed
    ticks with each key's buckets on (day, bucket), so no task sees more than
    one bucket of one day.  A running sum partitioned by (day, key) and
    ordered by tick then fills every grid row; such a partition holds at most
    two rows per tick of one day, whatever the traffic.

    ``since`` (a first tick by day) limits the output to the ticks of those
    days from then on, the only ones a batch of new sales can change.
    """
    per_tick = sums.groupBy("day", "bucket", "tick", "key").agg(F.sum("tick_sum").alias("tick_sum"))
    first = per_tick.groupBy("day", "key").agg(F.min(F.struct("tick", "bucket")).alias("f"))
    last_bucket = int(DAY_MS // bucket_ms - 1)
    key_buckets = first.select("day", "key", F.col("f.tick").alias("first_tick"), F.explode(
        F.sequence(F.col("f.bucket"), F.lit(last_bucket))).alias("bucket"))
    observed = per_tick.select("day", "bucket", "tick").distinct()
    if since is not None:
        observed = observed.filter(F.col("tick") >= _since_tick(since))
    grid = (observed.join(key_buckets, ["day", "bucket"])
            .filter(F.col("tick") >= F.col("first_tick"))
            .select("day", "tick", "key", F.lit(None).cast(per_tick.schema["tick_sum"].dataType)
                    .alias("tick_sum"), F.lit(1).alias("is_grid")))
    changes = per_tick.select("day", "tick", "key", "tick_sum", F.lit(0).alias("is_grid"))
    running = Window.partitionBy("day", "key").orderBy("tick", "is_grid") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = changes.unionByName(grid).withColumn("value", F.sum("tick_sum").over(running))
    as_of = F.timestamp_millis((F.col("tick") + 1) * tick_ms - offset_millis(utc_offset))
    return (filled.filter(F.col("is_grid") == 1)
            .select(as_of.alias("as_of"), F.col("key").alias(key_col),
                    round_money(F.col("value")).alias("amount")))


def day_to_date(sales: DataFrame, *, ts_col: str = "ts", key_col: str = "category",
                amount_col: str = "price", tick_ms: int = 1000,
                utc_offset: str = LOCAL_UTC_OFFSET, bucket_ms: int = 3_600_000) -> DataFrame:
    """``as_of, <key_col>, amount`` at every observed tick, quiet keys carried forward.

    ``as_of`` is the tick's end; ``amount`` is the exact sum of the key's
    amounts that local day before ``as_of``, rounded half-up to cents.
    """
    sums = tick_sums(sales, ts_col=ts_col, key_col=key_col, amount_col=amount_col,
                     tick_ms=tick_ms, utc_offset=utc_offset, bucket_ms=bucket_ms)
    return board_from_tick_sums(sums, key_col=key_col, tick_ms=tick_ms,
                                utc_offset=utc_offset, bucket_ms=bucket_ms)


def day_to_date_total(board: DataFrame) -> DataFrame:
    """Grand total per tick: the sum of the rounded per-key totals."""
    return board.groupBy("as_of").agg(F.sum("amount").cast(MONEY_SUM).alias("total"))


def top_keys(board: DataFrame, key_col: str = "category", k: int = 3) -> DataFrame:
    """The ``k`` largest totals per tick, ties by key ascending; rank 1 is largest."""
    order = Window.partitionBy("as_of").orderBy(F.col("amount").desc(), F.col(key_col).asc())
    return (board.withColumn("rank", F.row_number().over(order).cast("int"))
            .filter(F.col("rank") <= k).select("as_of", "rank", key_col, "amount"))


def ranked(board: DataFrame, key_col: str = "goods_type") -> DataFrame:
    """Every key with its rank per tick (1 is largest, ties by key ascending)."""
    order = Window.partitionBy("as_of").orderBy(F.col("amount").desc(), F.col(key_col).asc())
    return board.withColumn("rank", F.row_number().over(order).cast("int"))


def dashboard_rows(board: DataFrame, key_col: str = "category", k: int = 3) -> DataFrame:
    """One row per tick: ``as_of, total, top1..topk`` (null when fewer keys).

    The total, the ranks and the pivot all partition by tick, so the plan
    needs a single exchange.
    """
    by_tick = Window.partitionBy("as_of")
    order = by_tick.orderBy(F.col("amount").desc(), F.col(key_col).asc())
    ranked = board.select("as_of", key_col,
                          F.sum("amount").over(by_tick).alias("total"),
                          F.row_number().over(order).alias("rank"))
    return (ranked.filter(F.col("rank") <= k).groupBy("as_of")
            .agg(F.max("total").cast(MONEY_SUM).alias("total"),
                 *[F.max(F.when(F.col("rank") == r, F.col(key_col))).alias(f"top{r}")
                   for r in range(1, k + 1)]))


def report_lines(board: DataFrame, key_col: str = "category", k: int = 3,
                 utc_offset: str = LOCAL_UTC_OFFSET) -> DataFrame:
    """One text line per tick: local time, grand total and the ordered top ``k``."""
    totals = day_to_date_total(board)
    top = top_keys(board, key_col, k).groupBy("as_of").agg(
        F.array_sort(F.collect_list(F.struct("rank", key_col, "amount"))).alias("top"))
    items = F.transform("top", lambda t: F.concat(t[key_col], F.lit("="), t["amount"].cast("string")))
    line = F.concat(local_text("as_of", utc_offset), F.lit(" total="), F.col("total").cast("string"),
                    F.lit(" top="), F.array_join(items, ", "))
    return totals.join(top, "as_of").select("as_of", line.alias("line"))

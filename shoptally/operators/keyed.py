"""Keyed analytics over a key-value cache's command log.

The log has one row per command (``cmd_id, ts, op, cache_key, field, value,
amount, score, ttl_ms``) and commands apply in ``(ts, cmd_id)`` order.  Each
operator answers, for all keys at once, a question a cache client would ask
one key at a time: counter values, floored balances, leaderboards, current
values, lifetimes and list contents.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import LOCAL_UTC_OFFSET
from ..functions.time import local_day

COUNTER_DELTAS = {"incr": None, "incrby": 1, "decrby": -1, "hincrby": 1, "hdecrby": -1}
HASH_OPS = ["hincrby", "hdecrby"]

# Commands of one key are cut into blocks of this many microseconds of issue
# time, so that prefix scans of a hot key run in many tasks.
SCAN_BLOCK_MICROS = 60 * 1_000_000


def position() -> Column:
    """Apply order of a command."""
    return F.struct("ts", "cmd_id")


def _signed_amount(op: Column) -> Column:
    amount = F.coalesce(F.col("amount"), F.lit(0))
    return (F.when(op == "incr", F.lit(1))
            .when(op.isin("incrby", "hincrby"), amount)
            .when(op.isin("decrby", "hdecrby"), -amount))


def counter_totals(commands: DataFrame) -> DataFrame:
    """Signed counter value and command count per key and hash field."""
    op = F.col("op")
    rows = commands.filter(op.isin(list(COUNTER_DELTAS))).select(
        "cache_key", F.when(op.isin(HASH_OPS), F.col("field")).alias("field"),
        _signed_amount(op).alias("delta"))
    return rows.groupBy("cache_key", "field").agg(
        F.sum("delta").cast("bigint").alias("total"), F.count(F.lit(1)).alias("commands"))


def floored_balance(commands: DataFrame, block_micros: int = SCAN_BLOCK_MICROS) -> DataFrame:
    """Balance of each key after every ``incr``/``incrby``/``decrby``; never below zero.

    With prefix sums ``S`` (``S_0 = 0``) the floored balance after command
    ``i`` is ``S_i - min(0, min_{j<=i} S_j)``.  The prefix scan is blocked:
    sums and minima inside each (key, time block) come from a window, block
    totals are scanned per key (one row per block), and a join on (key,
    block) adds the carried-in sum and minimum.
    """
    op = F.col("op")
    rows = commands.filter(op.isin("incr", "incrby", "decrby")).select(
        "cmd_id", "ts", "cache_key", F.coalesce(_signed_amount(op), F.lit(0)).alias("delta"),
        F.floor(F.unix_micros("ts") / block_micros).alias("block"))
    inside = Window.partitionBy("cache_key", "block").orderBy("ts", "cmd_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.select("*", F.sum("delta").over(inside).alias("local_sum")) \
        .withColumn("local_min", F.min("local_sum").over(inside))
    blocks = local.groupBy("cache_key", "block").agg(
        F.sum("delta").alias("block_sum"), F.min("local_sum").alias("block_min"))
    before = Window.partitionBy("cache_key").orderBy("block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    carried = (blocks.withColumn("start_sum", F.coalesce(F.sum("block_sum").over(before), F.lit(0)))
               .withColumn("start_min", F.least(F.lit(0), F.coalesce(
                   F.min(F.col("start_sum") + F.col("block_min")).over(before), F.lit(0))))
               .select("cache_key", "block", "start_sum", "start_min"))
    joined = local.join(carried, ["cache_key", "block"])
    balance = (F.col("start_sum") + F.col("local_sum")
               - F.least(F.col("start_min"), F.col("start_sum") + F.col("local_min")))
    return joined.select("cmd_id", "cache_key", balance.cast("bigint").alias("balance"))


def final_scores(commands: DataFrame) -> DataFrame:
    """Final score per board and member: the last ``zadd`` plus later ``zincrby``s.

    A member never set starts at 0.  The last set position comes from one
    aggregate; a join on (board, member) then sums the increments after it
    (adaptive skew-join handling splits a hot member).
    """
    op = F.col("op")
    rows = commands.filter(op.isin("zadd", "zincrby") & F.col("field").isNotNull()
                           & F.col("score").isNotNull()).select(
        "cache_key", F.col("field").alias("member"), op, "score", position().alias("pos"))
    last_set = rows.filter(op == "zadd").groupBy("cache_key", "member").agg(
        F.max_by("score", "pos").alias("set_score"), F.max("pos").alias("set_pos"))
    increments = rows.filter(op == "zincrby").select("cache_key", "member", "score", "pos")
    later = (increments.join(last_set, ["cache_key", "member"], "left")
             .filter(F.col("set_pos").isNull() | (F.col("pos") > F.col("set_pos")))
             .groupBy("cache_key", "member").agg(F.sum("score").alias("added")))
    members = rows.select("cache_key", "member").distinct()
    return (members.join(last_set, ["cache_key", "member"], "left")
            .join(later, ["cache_key", "member"], "left")
            .select("cache_key", "member",
                    (F.coalesce("set_score", F.lit(0.0)) + F.coalesce("added", F.lit(0.0)))
                    .alias("score")))


def leaderboard(scores: DataFrame, start: int = 0, end: int = 9) -> DataFrame:
    """Members of each board ranked by score descending (ties: member descending).

    ``start`` and ``end`` are inclusive 0-based ranks; negative values count
    from the end.  When both bounds count from the same side, the range is the
    top of the descending or ascending order and Spark keeps only that many
    rows per board in every task before the shuffle (WindowGroupLimit); a
    range counted from the end is then renumbered with the board's size from
    a separate count.
    """
    desc = Window.partitionBy("cache_key").orderBy(F.col("score").desc(), F.col("member").desc())
    if start >= 0 and end >= 0:
        # The limit must be on the row number itself for Spark to cut each task's rows to it.
        ranked = scores.withColumn("_place", F.row_number().over(desc)).filter(F.col("_place") <= end + 1)
        picked = ranked.filter(F.col("_place") > start).withColumn("rank", (F.col("_place") - 1).cast("int"))
    elif start < 0 and end < 0:
        asc = Window.partitionBy("cache_key").orderBy(F.col("score").asc(), F.col("member").asc())
        from_end = scores.withColumn("_back", F.row_number().over(asc)).filter(F.col("_back") <= -start)
        sizes = scores.groupBy("cache_key").agg(F.count(F.lit(1)).alias("_n"))
        picked = (from_end.filter(F.col("_back") >= -end).join(sizes, "cache_key")
                  .withColumn("rank", (F.col("_n") - F.col("_back")).cast("int")))
    else:
        ranked = scores.withColumn("rank", (F.row_number().over(desc) - 1).cast("int")) \
            .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("cache_key")))
        lo = F.lit(start) if start >= 0 else F.col("_n") + start
        hi = F.lit(end) if end >= 0 else F.col("_n") + end
        picked = ranked.filter((F.col("rank") >= lo) & (F.col("rank") <= hi))
    return picked.select("cache_key", "rank", "member", "score")


def score_range_count(scores: DataFrame, lo: float, hi: float) -> DataFrame:
    """Members per board with ``lo <= score <= hi``, and all members of the board."""
    return scores.groupBy("cache_key").agg(
        F.count_if(F.col("score").between(lo, hi)).alias("in_range"),
        F.count(F.lit(1)).alias("members"))


def visitor_sketches(visits: DataFrame, utc_offset: str = LOCAL_UTC_OFFSET,
                     lg_k: int = 14) -> DataFrame:
    """Mergeable HyperLogLog sketch of visitors per page and local day."""
    return visits.groupBy("page", local_day("ts", utc_offset).alias("day")).agg(
        F.hll_sketch_agg("visitor_id", lg_k).alias("sketch"))


def daily_unique_visitors(visits: DataFrame, utc_offset: str = LOCAL_UTC_OFFSET) -> DataFrame:
    """Estimated distinct non-null visitors per page and local day."""
    return visitor_sketches(visits, utc_offset).select(
        "page", "day", F.hll_sketch_estimate("sketch").alias("visitors"))


def merge_visitor_sketches(sketches: DataFrame, by: list[str]) -> DataFrame:
    """Estimated distinct visitors over the union of the sketches per ``by``."""
    return sketches.groupBy(*by).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("visitors"))


def daily_unique_visitors_exact(visits: DataFrame, utc_offset: str = LOCAL_UTC_OFFSET) -> DataFrame:
    """Exact distinct non-null visitors per page and local day."""
    return visits.groupBy("page", local_day("ts", utc_offset).alias("day")).agg(
        F.count_distinct("visitor_id").alias("visitors"))


def latest_state(commands: DataFrame) -> DataFrame:
    """Plain values and hash fields that survive all writes and deletes.

    One aggregate per slot (key, field; field null for a plain value) gives
    its last write and last ``hdel``; one per key gives its ``del``, ``set``
    and ``hset`` positions.  A slot survives when its last write comes after
    every removal that reaches it: ``del`` of the key, a
    ``delprefix`` matching the key, ``hset`` on the key (plain values),
    ``set`` of the key or ``hdel`` of the field (hash fields).  Prefix deletes
    are matched by exploding each written key into its prefixes and joining
    on equality, so no key is compared with every prefix.
    """
    op = F.col("op")
    pos = position()
    cmds = commands.filter(op.isin("set", "hset", "hdel", "del", "delprefix"))
    write = op.isin("set", "hset")
    slot_rows = cmds.filter(op.isin("set", "hset", "hdel")).select(
        "cache_key", F.when(op != "set", F.col("field")).alias("field"), "value", write.alias("write"),
        pos.alias("pos"))
    last_write = (slot_rows.groupBy("cache_key", "field")
             .agg(F.max_by(F.when(F.col("write"), F.struct("value")), F.when(F.col("write"), F.col("pos")))
                  .getField("value").alias("value"),
                  F.max(F.when(F.col("write"), F.col("pos"))).alias("written"),
                  F.max(F.when(~F.col("write"), F.col("pos"))).alias("hdel_pos"))
             .filter(F.col("written").isNotNull()))
    key_events = cmds.filter(op.isin("set", "hset", "del")).groupBy("cache_key").agg(
        F.max(F.when(op == "del", pos)).alias("del_pos"),
        F.max(F.when(op == "set", pos)).alias("set_pos"),
        F.max(F.when(op == "hset", pos)).alias("hset_pos"))
    prefix_dels = cmds.filter(op == "delprefix").groupBy(F.col("cache_key").alias("prefix")).agg(
        F.max(pos).alias("prefix_pos"))
    keys = last_write.select("cache_key").distinct()
    prefixes = (keys.select("cache_key", F.explode(F.sequence(F.lit(0), F.length("cache_key"))).alias("n"))
                .select("cache_key", F.expr("substring(cache_key, 1, n)").alias("prefix")))
    key_prefix_dels = prefixes.join(prefix_dels, "prefix").groupBy("cache_key").agg(
        F.max("prefix_pos").alias("prefix_pos"))
    slots = (last_write.join(key_events, "cache_key", "left")
             .join(key_prefix_dels, "cache_key", "left"))
    removed = F.greatest(
        F.col("del_pos"), F.col("prefix_pos"),
        F.when(F.col("field").isNull(), F.col("hset_pos")),
        F.when(F.col("field").isNotNull(), F.col("set_pos")),
        F.when(F.col("field").isNotNull(), F.col("hdel_pos")))
    return (slots.filter(removed.isNull() | (F.col("written") > removed))
            .select("cache_key", "field", "value"))


def hash_field_map(state: DataFrame) -> DataFrame:
    """All current fields of each hash key as one map (keys sorted)."""
    return (state.filter(F.col("field").isNotNull()).groupBy("cache_key")
            .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("field", "value"))))
                 .alias("fields")))


def instant_millis(text: str) -> int:
    """Epoch milliseconds of an ISO date-time; one without an offset is read as UTC."""
    moment = datetime.fromisoformat(text.replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return int(moment.timestamp() * 1000)


def active_as_of(commands: DataFrame, as_of: str) -> DataFrame:
    """Keys whose latest ``expire`` (at or before ``as_of``) has not run out at ``as_of``.

    ``as_of`` is an ISO date-time; without an offset it is UTC.
    """
    at_ms = F.lit(instant_millis(as_of))
    rows = commands.filter((F.col("op") == "expire") & F.col("ttl_ms").isNotNull()
                           & (F.unix_millis("ts") <= at_ms))
    latest = rows.groupBy("cache_key").agg(
        F.max_by(F.struct("ts", "ttl_ms"), position()).alias("e"))
    expires_ms = F.unix_millis("e.ts") + F.col("e.ttl_ms")
    out = latest.select("cache_key", expires_ms.alias("expires_ms"))
    return (out.filter(F.col("expires_ms") > at_ms)
            .select("cache_key", F.timestamp_millis("expires_ms").alias("expires_at"),
                    (F.col("expires_ms") - at_ms).alias("remaining_ms")))


def _appends(commands: DataFrame) -> DataFrame:
    return commands.filter((F.col("op") == "rpush") & F.col("value").isNotNull()).select(
        "cache_key", "value", position().alias("pos"))


def ordered_history(commands: DataFrame) -> DataFrame:
    """Every list's appended values in order, and their number."""
    items = F.array_sort(F.collect_list(F.struct("pos", "value")))
    return (_appends(commands).groupBy("cache_key")
            .agg(items.alias("_items"), F.count(F.lit(1)).alias("length"))
            .select("cache_key", F.col("_items.value").alias("items"), "length"))


def ordered_history_last_n(commands: DataFrame, n: int = 20) -> DataFrame:
    """The last ``n`` values appended to each list (oldest first) and the list length.

    The rank filter is planned as a WindowGroupLimit, which keeps only ``n``
    rows per key in every task before the shuffle, so a hot list never
    travels whole.
    """
    appends = _appends(commands)
    newest = Window.partitionBy("cache_key").orderBy(F.col("pos").desc())
    last = (appends.withColumn("_r", F.row_number().over(newest)).filter(F.col("_r") <= n)
            .groupBy("cache_key").agg(F.array_sort(F.collect_list(F.struct("pos", "value"))).alias("_items")))
    lengths = appends.groupBy("cache_key").agg(F.count(F.lit(1)).alias("length"))
    return last.join(lengths, "cache_key").select(
        "cache_key", F.col("_items.value").alias("items"), "length")

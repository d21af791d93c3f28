"""Streaming order and sign-up statistics.

One decoded stream feeds every dimension at once: events are fanned out to
``(dimension, member)`` rows before a single watermarked window aggregate,
so the topic is aggregated in one stateful operator instead of one shuffle
per dimension.  Closed windows are emitted once (append mode).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import (LOCAL_UTC_OFFSET, ORDER_WATERMARK, ORDER_WINDOW, REGISTRATION_WATERMARK,
                      REGISTRATION_WINDOW, SLOT_WATERMARK)
from ..functions.money import MONEY_SUM, money
from ..functions.time import event_time, local_day, slot_label
from ..operators import ingest as I
from ..operators import quality as Q
from ..operators import registrations as R
from ..operators import sales as S
from ..operators import totals as T
from ..operators.dimensions import OVERALL, counted_orders, order_dimension_rows, user_dimension_rows
from ..sinks.kv import publish
from ..sinks.snapshots import latest_snapshot, write_snapshot
from .decoded import accepted_orders, accepted_users, land_decoded
from .repair import committed_corrections, corrected_totals
from .runner import start, window_settings

ORDER_JOB_DIMENSIONS = [OVERALL, "gender", "goods_type", "brand", "user_name"]
ORDER_TOTAL_DIMENSIONS = [OVERALL, "gender", "goods_type", "brand"]
USER_JOB_DIMENSIONS = [OVERALL, "gender", "address", "age"]


def decoded_orders(messages: DataFrame) -> DataFrame:
    """Accepted orders of a message stream, with partition and offset."""
    return I.decode_orders(messages)


def closed_order_windows(orders: DataFrame, dims: list[str], delay: str = ORDER_WATERMARK,
                         size: str = ORDER_WINDOW) -> DataFrame:
    """Closed windows of a stream of orders per (dimension, member), emitted once."""
    rows = order_dimension_rows(orders, dims).withWatermark("event_time", delay)
    return S.window_sales(rows, size, ["dimension", "member"])


def order_windows_stream(messages: DataFrame, dims: list[str], delay: str = ORDER_WATERMARK,
                         size: str = ORDER_WINDOW) -> DataFrame:
    """Closed windows of an order topic per (dimension, member), emitted once."""
    return closed_order_windows(decoded_orders(messages), dims, delay, size)


def brand_windows_stream(messages: DataFrame, delay: str = ORDER_WATERMARK,
                         size: str = ORDER_WINDOW) -> DataFrame:
    """Closed one-minute windows per brand: ``window_start, window_end, member, units, amount``."""
    return order_windows_stream(messages, ["brand"], delay, size).drop("dimension")


def high_value_spend_stream(messages: DataFrame, threshold: float = 3000.0,
                            delay: str = ORDER_WATERMARK, size: str = ORDER_WINDOW) -> DataFrame:
    """Per-buyer spend on orders above ``threshold`` per closed window.

    The watermark advances on every decoded order; low-value orders fall into
    one extra group per window, dropped after aggregation.
    """
    rows = (counted_orders(decoded_orders(messages))
            .select((F.col("total_price") > F.lit(threshold)).alias("high"), "user_name",
                    money("total_price").alias("amount"),
                    event_time("order_time_series").alias("event_time"))
            .withWatermark("event_time", delay))
    key = F.struct(F.col("high"), F.when(F.col("high"), F.col("user_name")).alias("user_name"))
    return (rows.groupBy(F.window("event_time", size).alias("w"), key.alias("k"))
            .agg(F.sum("amount").cast(MONEY_SUM).alias("amount"))
            .filter(F.col("k.high"))
            .select(F.col("w.start").alias("window_start"), F.col("k.user_name").alias("user_name"),
                    "amount"))


def closed_gender_minutes(orders: DataFrame, delay: str = SLOT_WATERMARK,
                          size: str = ORDER_WINDOW) -> DataFrame:
    """Units per gender per closed one-minute window of a stream of orders."""
    rows = (orders
            .filter(F.col("order_time_series").isNotNull() & F.col("num").isNotNull())
            .select("gender", "num", event_time("order_time_series").alias("event_time"))
            .withWatermark("event_time", delay))
    return (rows.groupBy(F.window("event_time", size).alias("w"), "gender")
            .agg(F.sum("num").cast("bigint").alias("units"))
            .select(F.col("w.start").alias("window_start"), "gender", "units"))


def gender_minutes_stream(messages: DataFrame, delay: str = SLOT_WATERMARK,
                          size: str = ORDER_WINDOW) -> DataFrame:
    """Units per gender per closed one-minute window of an order topic."""
    return closed_gender_minutes(decoded_orders(messages), delay, size)


def registration_windows_stream(messages: DataFrame, dims: list[str],
                                delay: str = REGISTRATION_WATERMARK,
                                size: str = REGISTRATION_WINDOW) -> DataFrame:
    """Closed sign-up windows of a topic per (dimension, member)."""
    return closed_registration_windows(I.decode_users(messages), dims, delay, size)


def closed_registration_windows(users: DataFrame, dims: list[str], delay: str = REGISTRATION_WATERMARK,
                                size: str = REGISTRATION_WINDOW) -> DataFrame:
    """Closed windows of a stream of sign-ups; last source by (time, partition, offset)."""
    rows = user_dimension_rows(users, dims, [F.col("partition"), F.col("offset")]) \
        .withWatermark("event_time", delay)
    return R.window_registrations(rows, size, ["dimension", "member"], ["partition", "offset"])


def registration_quality_stream(messages: DataFrame, delay: str = REGISTRATION_WATERMARK,
                                size: str = REGISTRATION_WINDOW,
                                utc_offset: str = LOCAL_UTC_OFFSET) -> DataFrame:
    """Checked and failed counts per sign-up rule per closed window."""
    users = I.decode_users(messages).withColumn(
        "event_time", event_time("register_time_series")).withWatermark("event_time", delay)
    rules = Q.registration_rules(utc_offset)
    counts = users.groupBy(F.window("event_time", size).alias("w")).agg(
        F.count(F.lit(1)).alias("checked"),
        *[F.count_if(~cond).alias(f"f_{i}") for i, cond in enumerate(rules.values())])
    entries = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"f_{i}").alias("failed"))
                        for i, name in enumerate(rules)])
    return counts.select(F.col("w.start").alias("window_start"), "checked", F.inline(entries)) \
        .select("window_start", "rule", "checked", "failed")


def append_to_files(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder (exactly once through the file sink log)."""
    return start(df.writeStream.format("parquet").option("path", path).outputMode("append"),
                 checkpoint, trigger, settings=window_settings())


# Whole jobs ---------------------------------------------------------------


def _windows_writer(spark: SparkSession, table: str, totals_root: str | None,
                    measures: dict[str, str], totals_dims: list[str], seed: DataFrame | None,
                    utc_offset: str, store_entries=None, store_client=None):
    """foreachBatch writer: closed windows to the day-partitioned table, then totals.

    With ``store_client`` (a factory, see ``sinks.kv.publish``) the totals of
    the members that changed are also published to the live store, as
    absolute values, after the snapshot is committed.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.withColumn("day", local_day("window_start", utc_offset))
                .withColumn("batch_id", F.lit(batch_id).cast("bigint"))).persist()
        try:
            if rows.isEmpty():
                return  # no window closed: the table and the totals stay as they are
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("day", "batch_id").parquet(table))
            if totals_root is None:
                return
            new = (rows.filter(F.col("dimension").isin(totals_dims))
                   .groupBy("dimension", "member").agg(*[F.sum(m).alias(m) for m in measures]))
            base = latest_snapshot(spark, totals_root, before=batch_id)
            if base is None:
                base = seed if seed is not None else new.limit(0)
            fresh = T.accumulate_totals(base, new, ["dimension", "member"], measures)
            write_snapshot(fresh, totals_root, batch_id)
            if store_client is not None:
                corrections = committed_corrections(spark, os.path.dirname(totals_root))
                totals = corrected_totals(latest_snapshot(spark, totals_root, before=batch_id + 1), corrections, measures)
                publish(store_entries(totals.join(new.select("dimension", "member"), ["dimension", "member"], "left_semi")),
                        store_client)
        finally:
            rows.unpersist()
    return write


def order_metrics_job(spark: SparkSession, messages: DataFrame, root: str,
                      stored_totals: DataFrame | None = None, trigger: dict | None = None,
                      delay: str = ORDER_WATERMARK, utc_offset: str = LOCAL_UTC_OFFSET,
                      store_client=None) -> list[StreamingQuery]:
    """The order statistics job.

    * decoded messages, and rejected ones with a reason -> ``<root>/decoded``
      (see ``streaming.decoded``); all else reads from there;
    * closed one-minute windows of every dimension -> ``<root>/windows``,
      partitioned by local day and batch id;
    * running totals (stored totals plus all closed windows) ->
      ``<root>/totals/batch_id=<n>``, absolute values per batch, and to the
      live store through ``store_client`` when one is given.
      ``streaming.repair`` adds what came too late for its window.

    Checkpoints live in ``<root>/checkpoints``; restarting with the same
    ``root`` resumes exactly where the last committed batch ended.
    """
    landed = land_decoded(messages, I.classify_orders, root, trigger)
    windows = closed_order_windows(accepted_orders(spark, root, trigger), ORDER_JOB_DIMENSIONS, delay)
    writer = _windows_writer(spark, f"{root}/windows", f"{root}/totals", T.ORDER_MEASURES,
                             ORDER_TOTAL_DIMENSIONS, stored_totals, utc_offset,
                             T.order_store_entries, store_client)
    q_windows = start(windows.writeStream.outputMode("append").foreachBatch(writer),
                      f"{root}/checkpoints/windows", trigger)
    return [landed, q_windows]


def registration_metrics_job(spark: SparkSession, messages: DataFrame, root: str,
                             stored_totals: DataFrame | None = None, trigger: dict | None = None,
                             delay: str = REGISTRATION_WATERMARK,
                             utc_offset: str = LOCAL_UTC_OFFSET,
                             store_client=None) -> list[StreamingQuery]:
    """The sign-up statistics job: one parse, 30-second windows and totals, as for orders."""
    landed = land_decoded(messages, I.classify_users, root, trigger)
    windows = closed_registration_windows(accepted_users(spark, root, trigger), USER_JOB_DIMENSIONS, delay)
    writer = _windows_writer(spark, f"{root}/windows", f"{root}/totals", T.USER_MEASURES,
                             USER_JOB_DIMENSIONS, stored_totals, utc_offset,
                             T.user_store_entries, store_client)
    q_windows = start(windows.writeStream.outputMode("append").foreachBatch(writer),
                      f"{root}/checkpoints/windows", trigger)
    return [landed, q_windows]


def order_slot_profile_job(spark: SparkSession, messages: DataFrame, root: str,
                           stored: DataFrame | None = None, trigger: dict | None = None,
                           delay: str = SLOT_WATERMARK,
                           utc_offset: str = LOCAL_UTC_OFFSET) -> StreamingQuery:
    """Add each closed minute's units per gender into the time-of-day slot profile.

    ``stored`` holds ``slot, gender, units`` rows of the stored profile.  Each
    batch writes the merged profile (long form) to ``<root>/profiles/batch_id=<n>``.
    """
    minutes = gender_minutes_stream(messages, delay)

    def write(batch: DataFrame, batch_id: int) -> None:
        new = (batch.select(slot_label("window_start", utc_offset).alias("slot"), "gender", "units"))
        base = latest_snapshot(spark, f"{root}/profiles", before=batch_id)
        if base is None:
            base = stored if stored is not None else new.limit(0)
        merged = (base.select("slot", "gender", "units").unionByName(new)
                  .groupBy("slot", "gender").agg(F.sum("units").cast("bigint").alias("units")))
        write_snapshot(merged, f"{root}/profiles", batch_id)

    return start(minutes.writeStream.outputMode("append").foreachBatch(write),
                 f"{root}/checkpoints/profiles", trigger, settings=window_settings())


def latest_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The newest merged slot profile as one JSON map per slot."""
    snapshot = latest_snapshot(spark, f"{root}/profiles")
    return T.merge_count_maps(snapshot, snapshot.limit(0))

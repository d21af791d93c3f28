"""The live order job: as windows close, their sums go to the key-value store.

Two streams read the decoded orders.  One closes its minutes early and updates
the running totals, the buyer ranking and the stamp of the latest window; the
other waits a little longer and updates the time-of-day profile.  Both write
absolute values: what the store held before the batch, plus the batch.  The
store numbers each stream's batches, so a replayed batch finds the same values
before it and writes the same ones again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import (HIGH_VALUE_THRESHOLD, KV_ORDER_LATEST_WINDOW, KV_ORDER_RANKING, KV_ORDER_SLOT_PROFILE,
                      KV_ORDER_TOTAL, LOCAL_UTC_OFFSET, ORDER_WATERMARK, ORDER_WINDOW, SLOT_WATERMARK)
from ..functions.money import MONEY_SUM, money
from ..functions.time import event_time, slot_label
from ..operators import ingest as I
from ..operators import totals as T
from ..operators.dimensions import counted_orders
from ..sinks.kv import StoreTable, publish
from .decoded import accepted_orders, land_decoded
from .metrics import closed_gender_minutes
from .runner import start

TOTALS, PROFILE = "totals", "profile"
PUBLISHED = [*T.ORDER_NUMBER_KEYS, KV_ORDER_LATEST_WINDOW, KV_ORDER_SLOT_PROFILE]


def order_store(spark: SparkSession, root: str) -> StoreTable:
    """The store that the job in ``root`` writes."""
    return StoreTable(spark, f"{root}/store", [TOTALS, PROFILE])


def uniform_entries(kv_store: DataFrame) -> DataFrame:
    """Stored values in the form in which they are published: whole units, amounts with two decimals, and slot
    profiles as JSON with sorted keys and whole counts.  Text that holds no number stays as it is."""
    profiles = T.stored_slot_profiles(kv_store)
    key, number = F.col("kv_key"), F.col("value").try_cast(MONEY_SUM)
    text = F.when(key.isin(T.ORDER_NUMBER_KEYS), T.number_text(key, number))
    return (kv_store.filter(key != KV_ORDER_SLOT_PROFILE).select("kv_key", "field", F.coalesce(text, "value").alias("value"))
            .unionByName(T.profile_entries(T.merge_count_maps(profiles, profiles.limit(0)))))


def entry_windows(orders: DataFrame, delay: str = ORDER_WATERMARK, size: str = ORDER_WINDOW,
                  threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Closed windows of a stream of orders as sums per store entry: ``window_end, kv_key, field, number``.

    One order counts for the overall totals, for each dimension whose member it
    names, and above ``threshold`` for its buyer's rank.
    """
    def entry(key: str, field: Column, number: Column) -> Column:
        return F.struct(F.lit(key).alias("kv_key"), field.cast("string").alias("field"), number.cast(MONEY_SUM).alias("number"))

    units, amount = F.col("num"), F.col("amount")
    entries = [entry(f"{KV_ORDER_TOTAL}.units", F.lit(None), units), entry(f"{KV_ORDER_TOTAL}.amount", F.lit(None), amount)]
    for d in T.ORDER_TOTAL_DIMENSIONS:
        entries += [F.when(F.col(d).isNotNull(), entry(f"orders.{d}.{m}", F.col(d), x))
                    for m, x in (("units", units), ("amount", amount))]
    buyer = F.col("user_name").isNotNull() & (F.col("total_price") > F.lit(threshold))
    entries.append(F.when(buyer, entry(KV_ORDER_RANKING, F.col("user_name"), amount)))
    priced = counted_orders(orders).withColumn("amount", money("total_price"))  # once for all entries
    rows = priced.select(event_time("order_time_series").alias("event_time"),
                         F.inline(F.array_compact(F.array(*entries)))).withWatermark("event_time", delay)
    return (rows.groupBy(F.window("event_time", size).alias("w"), "kv_key", "field")
            .agg(F.sum("number").cast(MONEY_SUM).alias("number"))
            .select(F.col("w.end").alias("window_end"), "kv_key", "field", "number"))


def updated_totals(store: DataFrame, windows: DataFrame) -> DataFrame:
    """Entries after adding newly closed windows: stored number (none: 0) plus their sums, and the latest window."""
    latest = (windows.filter(F.col("kv_key") == f"{KV_ORDER_TOTAL}.units")
              .agg(F.max(F.struct("window_end", "number")).alias("w")).filter("w IS NOT NULL"))
    stamp = F.concat_ws(":", F.unix_millis("w.window_end"), F.col("w.number").cast("bigint"))
    return T.added_entries(store, windows, T.ORDER_NUMBER_KEYS).unionByName(
        latest.select(F.lit(KV_ORDER_LATEST_WINDOW).alias("kv_key"), F.lit(None).cast("string").alias("field"),
                      stamp.alias("value")))


def updated_profiles(store: DataFrame, minutes: DataFrame, utc_offset: str = LOCAL_UTC_OFFSET) -> DataFrame:
    """Slot profiles after adding newly closed minutes, for the slots that these fall in."""
    new = minutes.select(slot_label("window_start", utc_offset).alias("slot"), "gender", "units")
    stored = T.stored_slot_profiles(store).join(new.select("slot").distinct(), "slot", "left_semi")
    return T.profile_entries(T.merge_count_maps(stored, new))


def _store_writer(store: StoreTable, name: str, updated, store_client):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            if rows.isEmpty():
                return  # no window has closed
            store.write(updated(store.read(name, before=batch_id), rows), name, batch_id)
            if store_client is not None:
                publish(store.changes(name, batch_id), store_client)
        finally:
            rows.unpersist()
    return write


def order_publish_job(spark: SparkSession, messages: DataFrame, root: str, kv_store: DataFrame,
                      trigger: dict | None = None, store_client=None) -> list[StreamingQuery]:
    """Publish totals, buyer ranking, latest-window stamp and time-of-day profile of an order topic.

    ``kv_store`` is what the store holds when the job first starts.  The store is
    ``order_store(spark, root)``; with ``store_client`` (see ``sinks.kv.publish``)
    each batch's entries also go to a live one.  An error of either fails the
    batch, which is then repeated.  Rejected messages are kept with a reason (see
    ``streaming.decoded``).  A restart with the same ``root`` resumes.
    """
    store = order_store(spark, root)
    store.load(uniform_entries(kv_store))
    landed = land_decoded(messages, I.classify_orders, root, trigger)

    def stream(windows: DataFrame, name: str, updated) -> StreamingQuery:
        return start(windows.writeStream.foreachBatch(_store_writer(store, name, updated, store_client)),
                     f"{root}/checkpoints/{name}", trigger)

    return [landed,
            stream(entry_windows(accepted_orders(spark, root, trigger)), TOTALS, updated_totals),
            stream(closed_gender_minutes(accepted_orders(spark, root, trigger), SLOT_WATERMARK), PROFILE, updated_profiles)]

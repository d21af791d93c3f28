"""Running totals, profiles and key-value publishing over orders and the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import KV_ORDER_LATEST_WINDOW, KV_ORDER_RANKING, KV_ORDER_TOTAL
from ..functions.money import money_text
from ..operators import registrations as R
from ..operators import sales as S
from ..operators import totals as T
from ..session import run_dir
from ..sinks import kv
from ..sinks.snapshots import latest_snapshot, write_snapshot
from ..sources.tables import read_table


def _orders(spark, data_dir):
    return read_table(spark, data_dir, "order_events")


def _store(spark, data_dir):
    return read_table(spark, data_dir, "kv_store")


def accumulate_totals(spark: SparkSession, data_dir: str, append: bool = True) -> DataFrame:
    """Stored order totals plus all-time sums of the landed orders, per dimension."""
    deltas = S.sales_by_all_dimensions(_orders(spark, data_dir), S.TOTAL_DIMENSIONS)
    previous = T.stored_order_totals(_store(spark, data_dir))
    return T.accumulate_totals(previous, deltas, ["dimension", "member"], T.ORDER_MEASURES, append)


def merge_count_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored slot profiles merged with the landed orders' units per gender and slot."""
    new = S.slot_units_by_gender(_orders(spark, data_dir))
    return T.merge_count_maps(T.stored_slot_profiles(_store(spark, data_dir)), new)


def metric_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-brand totals as text entries, one per measure."""
    return T.metric_entries(S.sales_by(_orders(spark, data_dir), "brand"))


def dimension_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows in which a dimension's members do not add up to the overall total."""
    orders = S.order_windows(_orders(spark, data_dir))
    users = R.registration_windows(read_table(spark, data_dir, "registrations"))
    return (T.reconcile_windows(orders, ["units", "amount"], "orders")
            .unionByName(T.reconcile_windows(users, ["registrations"], "registrations")))


def refresh_totals(spark: SparkSession, snapshot_root: str, batch_id: int,
                   new_windows: DataFrame, seed: DataFrame | None = None) -> DataFrame:
    """Add closed windows to the latest totals snapshot and write snapshot ``batch_id``.

    Only the new windows are read, never the history: the previous snapshot
    already holds everything before them.  Rewriting the same batch id gives
    the same snapshot, because the base is the snapshot before ``batch_id``.
    """
    base = latest_snapshot(spark, snapshot_root, before=batch_id)
    if base is None:
        base = seed
    deltas = new_windows.groupBy("dimension", "member").agg(
        F.sum("units").alias("units"), F.sum("amount").alias("amount"))
    if base is None:
        base = deltas.limit(0)
    fresh = T.accumulate_totals(base, deltas, ["dimension", "member"], T.ORDER_MEASURES)
    path = write_snapshot(fresh, snapshot_root, batch_id)
    return spark.read.parquet(path)


def totals_snapshot_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build a closed-window table, then refresh totals from it in two steps.

    Step 0 seeds the snapshot with the stored totals plus all windows of the
    days before the latest day; step 1 adds only the latest day's windows.
    """
    root = root or run_dir(spark, "totals_snapshots")
    windows_path = f"{root}/windows"
    windows = S.order_windows(_orders(spark, data_dir), S.TOTAL_DIMENSIONS)
    windows.write.mode("overwrite").partitionBy("day").parquet(windows_path)
    table = spark.read.parquet(windows_path)
    last_day = table.agg(F.max("day")).first()[0]
    seed = T.stored_order_totals(_store(spark, data_dir))
    snapshots = f"{root}/totals"
    refresh_totals(spark, snapshots, 0, table.filter(F.col("day") < F.lit(last_day)), seed)
    return refresh_totals(spark, snapshots, 1, table.filter(F.col("day") >= F.lit(last_day)))


def kv_scalar_sink(spark: SparkSession, data_dir: str, root: str | None = None,
                   batch_id: int = 0) -> DataFrame:
    """Publish the overall totals (add) and the latest-window stamp (replace).

    The store snapshot of ``batch_id`` holds absolute values computed from the
    stored ones, so writing the same batch again rewrites the same snapshot.
    """
    root = root or run_dir(spark, "kv_store")
    store = _store(spark, data_dir)
    previous = T.stored_order_totals(store).filter(F.col("dimension") == "default")
    deltas = S.sales_by(_orders(spark, data_dir), "default").select(
        F.lit("default").alias("dimension"), "member", "units", "amount")
    totals = T.accumulate_totals(previous, deltas, ["dimension", "member"], T.ORDER_MEASURES)
    updates = (T.metric_entries(totals)
               .select(F.concat_ws(".", F.lit(KV_ORDER_TOTAL), "measure").alias("kv_key"),
                       F.lit(None).cast("string").alias("field"), "value")
               .unionByName(S.latest_window_units(_orders(spark, data_dir)).select(
                   F.lit(KV_ORDER_LATEST_WINDOW).alias("kv_key"),
                   F.lit(None).cast("string").alias("field"), "value")))
    keys = [f"{KV_ORDER_TOTAL}.units", f"{KV_ORDER_TOTAL}.amount", KV_ORDER_LATEST_WINDOW]
    path = kv.write_store(store, updates, root, batch_id)
    return spark.read.parquet(path).filter(F.col("kv_key").isin(keys)).select("kv_key", "value")


def kv_hash_sink(spark: SparkSession, data_dir: str, root: str | None = None,
                 batch_id: int = 0) -> DataFrame:
    """Publish per-member totals of gender, goods type, brand and the buyer ranking."""
    root = root or run_dir(spark, "kv_store")
    store = _store(spark, data_dir)
    orders = _orders(spark, data_dir)
    previous = T.stored_order_totals(store).filter(F.col("dimension") != "default")
    deltas = S.sales_by_all_dimensions(orders, T.ORDER_TOTAL_DIMENSIONS)
    totals = T.accumulate_totals(previous, deltas, ["dimension", "member"], T.ORDER_MEASURES)
    member_updates = T.metric_entries(totals, ["dimension", "member"]).select(
        F.concat_ws(".", F.lit("orders"), "dimension", "measure").alias("kv_key"),
        F.col("member").alias("field"), "value")
    ranking_prev = store.filter(F.col("kv_key") == KV_ORDER_RANKING).select(
        F.lit("ranking").alias("dimension"), F.col("field").alias("member"),
        F.col("value").try_cast("decimal(28,2)").alias("amount"))
    ranking_new = S.high_value_spend_by_user(orders).select(
        F.lit("ranking").alias("dimension"), F.col("user_name").alias("member"), "amount")
    ranking = T.accumulate_totals(ranking_prev, ranking_new, ["dimension", "member"],
                                  {"amount": "decimal(28,2)"})
    ranking_updates = ranking.select(F.lit(KV_ORDER_RANKING).alias("kv_key"),
                                     F.col("member").alias("field"),
                                     money_text(F.col("amount")).alias("value"))
    updates = member_updates.unionByName(ranking_updates)
    keys = ([f"orders.{d}.{m}" for d in T.ORDER_TOTAL_DIMENSIONS for m in ("units", "amount")]
            + [KV_ORDER_RANKING])
    path = kv.write_store(store, updates, root, batch_id)
    return (spark.read.parquet(path).filter(F.col("kv_key").isin(keys))
            .select("kv_key", "field", "value"))


def all_store_entries(store: DataFrame, orders: DataFrame, users: DataFrame) -> DataFrame:
    """Every published running total after adding the landed orders and sign-ups to the store."""
    sales = T.order_store_entries(S.sales_by_all_dimensions(orders, S.TOTAL_DIMENSIONS).filter("member IS NOT NULL"))
    ranking = S.high_value_spend_by_user(orders).filter("user_name IS NOT NULL").select(
        F.lit(KV_ORDER_RANKING).alias("kv_key"), F.col("user_name").alias("field"), F.col("amount").alias("number"))
    dims = ["default", *T.USER_TOTAL_DIMENSIONS]
    signups = T.user_store_entries(R.registrations_by_all_dimensions(users, dims).filter("member IS NOT NULL"))
    numbers = sales.unionByName(signups).select("kv_key", "field", F.col("value").try_cast("decimal(28,2)").alias("number"))
    stamp = S.latest_window_units(orders).select(
        F.lit(KV_ORDER_LATEST_WINDOW).alias("kv_key"), F.lit(None).cast("string").alias("field"), "value")
    profiles = T.merge_count_maps(T.stored_slot_profiles(store), S.slot_units_by_gender(orders))
    return (T.added_entries(store, numbers.unionByName(ranking), T.ORDER_NUMBER_KEYS + T.USER_NUMBER_KEYS, all_stored=True)
            .unionByName(stamp).unionByName(T.profile_entries(profiles)))


def kv_store_publish_round_trip(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish all running totals to a store, read them back, and do both again for the same batch.

    Per entry of the store: the text ``before``, as ``published``, and as
    ``replayed``, both read from the store.
    """
    root = root or run_dir(spark, "kv_round_trip")
    store = kv.StoreTable(spark, f"{root}/store", ["totals"])
    store.load(_store(spark, data_dir))
    for name in ("published", "replayed"):
        found = store.read("totals", before=0)  # what the batch finds, also when it is written again
        store.write(all_store_entries(found, _orders(spark, data_dir), read_table(spark, data_dir, "registrations")),
                    "totals", 0)
        store.read().write.parquet(f"{root}/{name}")
    sides = {"before": _store(spark, data_dir), **{name: spark.read.parquet(f"{root}/{name}")
                                                   for name in ("published", "replayed")}}
    rows = None
    for name, entries in sides.items():
        side = entries.select("kv_key", "field", F.lit(name).alias("side"), "value")
        rows = side if rows is None else rows.unionByName(side)
    return rows.groupBy("kv_key", "field").agg(
        *[F.max(F.when(F.col("side") == name, F.col("value"))).alias(name) for name in sides])

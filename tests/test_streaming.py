"""Streaming: watermark behaviour, restart from a checkpoint, idempotent sinks."""

import os
import tempfile

from pyspark.sql import functions as F
from shoptally.sinks.snapshots import latest_snapshot
from shoptally.sources.schemas import MESSAGE_SCHEMA
from shoptally.sources.topic import topic_source
from shoptally.streaming import metrics
from shoptally.streaming.runner import WINDOW_PARTITIONS, finish


def order_message(ms, num, user="u", brand="b"):
    # Made-up order message for the tests.
    return ('{"orderId":"o","userName":"%s","gender":"F","goodsType":"t","brand":"%s",'
            '"orderTimeSeries":%d,"num":%d,"totalPrice":1.0}' % (user, brand, ms, num))


def write_batch_file(spark, root, index, messages, first_offset=0):
    rows = [("orders", 0, first_offset + i, None, m) for i, m in enumerate(messages)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{root}/input/b{index:05d}")


def run_windows(spark, root):
    stream = metrics.brand_windows_stream(topic_source(spark, path=f"{root}/input/b*/*.parquet"))
    finish(metrics.append_to_files(stream, f"{root}/out", f"{root}/checkpoints/out"))


def test_watermark_drops_rows_of_closed_windows(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = [[(1000, 1), (62999, 2)], [(2000, 4)], [(63000, 8)], [(3000, 16)], [(123000, 32)]]
    offset = 0
    emitted = []
    for i, rows in enumerate(files):
        write_batch_file(spark, root, i, [order_message(ms, n) for ms, n in rows], offset)
        offset += len(rows)
        run_windows(spark, root)  # one trigger per file, as a live stream would see them
        emitted.append({r.window_start.timestamp(): r.units for r in spark.read.parquet(f"{root}/out").collect()}
                       if i >= 2 else {})
    final = {int(k): v for k, v in emitted[-1].items()}
    assert final == {0: 5, 60: 10}
    assert emitted[2] == {0.0: 5}


def test_restart_equals_uninterrupted_run(spark):
    batches = [[order_message(60_000 * b + 1000 * i, 1, brand=f"b{i % 3}") for i in range(20)]
               for b in range(6)]
    whole = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, msgs in enumerate(batches):
        write_batch_file(spark, whole, i, msgs, 20 * i)
    run_windows(spark, whole)
    for i, msgs in enumerate(batches):
        write_batch_file(spark, parts, i, msgs, 20 * i)
        if i == 2:
            run_windows(spark, parts)  # stop after half the topic ...
    run_windows(spark, parts)          # ... and resume from the checkpoint
    a = spark.read.parquet(f"{whole}/out")
    b = spark.read.parquet(f"{parts}/out")
    assert b.count() == b.select("window_start", "member").distinct().count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_order_job_totals_survive_restart(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    batches = [[order_message(60_000 * b + 500 * i, i % 3 + 1, user=f"u{i % 4}") for i in range(10)]
               for b in range(4)]
    for i, msgs in enumerate(batches[:2]):
        write_batch_file(spark, root, i, msgs, 10 * i)
    messages = lambda: topic_source(spark, path=f"{root}/input/b*/*.parquet")
    finish(*metrics.order_metrics_job(spark, messages(), f"{root}/job"))
    for i, msgs in enumerate(batches[2:], start=2):
        write_batch_file(spark, root, i, msgs, 10 * i)
    finish(*metrics.order_metrics_job(spark, messages(), f"{root}/job"))
    windows = spark.read.parquet(f"{root}/job/windows")
    assert windows.count() == windows.select("dimension", "member", "window_start").distinct().count()
    totals = {(r.dimension, r.member): r.units for r in latest_snapshot(spark, f"{root}/job/totals").collect()}
    closed = (windows.filter(F.col("dimension").isin(metrics.ORDER_TOTAL_DIMENSIONS))
              .groupBy("dimension", "member").agg(F.sum("units").alias("u")).collect())
    assert totals == {(r.dimension, r.member): r.u for r in closed}
    assert totals[("default", "default")] == sum(i % 3 + 1 for i in range(10)) * 3  # last window open


def test_stream_dedupe_keeps_first_copy_across_batches(spark):
    from shoptally.streaming import dedupe
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    a, b = order_message(1000, 1), order_message(2000, 2)
    rows = [("orders", 0, 0, "2026-01-01 00:00:00", a), ("orders", 0, 1, "2026-01-01 00:00:01", b)]
    later = [("orders", 0, 2, "2026-01-01 00:00:05", a), ("orders", 0, 3, "2026-01-01 00:00:06", a)]
    for i, batch in enumerate([rows, later]):
        (spark.createDataFrame(batch, "topic string, partition int, offset long, timestamp string, value string")
         .selectExpr("topic", "partition", "offset", "to_timestamp(timestamp) AS timestamp", "value")
         .coalesce(1).write.parquet(f"{root}/input/b{i:05d}"))
    finish(*dedupe.first_copies_job(spark, topic_source(spark, path=f"{root}/input/b*/*.parquet"), f"{root}/job"))
    assert {r.value: r.replays for r in dedupe.distinct_orders(spark, f"{root}/job").collect()} == {a: 2, b: 0}


class RecordingClient:
    """A stand-in store client, made up for the test: one file of commands per partition and batch."""

    def __init__(self, folder):
        import os
        import time
        import uuid
        self.out = open(os.path.join(folder, f"{time.time_ns()}-{uuid.uuid4().hex}.txt"), "w")

    def set(self, key, value):
        self.out.write(f"{key}\t\t{value}\n")

    def hset(self, key, field, value):
        self.out.write(f"{key}\t{field}\t{value}\n")

    def close(self):
        self.out.close()


def test_many_shuffle_partitions_do_not_split_window_state(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_batch_file(spark, root, 0, [order_message(ms, 1) for ms in (1000, 70_000, 200_000)])
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        run_windows(spark, root)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert len(os.listdir(f"{root}/checkpoints/out/state/0")) <= WINDOW_PARTITIONS + 1  # and one for its metadata
    assert spark.read.parquet(f"{root}/out").count() == 2

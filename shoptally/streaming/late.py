"""What the order windows lose to late rows, counted batch by batch.

Spark closes a window once the greatest event time of the batches before is
past its end by the watermark's delay, and drops rows that come for it later.
Beside the windows, the same stream passes its rows on: those whose window was
closed before their batch began are counted, so what was emitted and what was
dropped add up to all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import ORDER_WINDOW
from ..functions.time import event_time
from ..operators import ingest as I
from ..operators.dimensions import counted_orders
from ..sinks.snapshots import latest_snapshot, write_snapshot
from .runner import start, window_settings


def _per_window(rows: DataFrame, size: str) -> DataFrame:
    return (rows.groupBy(F.window("event_time", size).alias("w"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("units").cast("bigint").alias("units"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "rows", "units"))


def late_windows_job(spark: SparkSession, messages: DataFrame, root: str, delay_ms: int = 3000,
                     size: str = ORDER_WINDOW, trigger: dict | None = None) -> StreamingQuery:
    """Write closed windows to ``<root>/windows`` and what each micro-batch dropped to ``<root>/dropped``.

    Both are folders by batch id with ``window_start, window_end, rows, units``;
    a batch that dropped nothing has an empty one.  ``<root>/greatest`` holds the
    greatest event time so far.
    """
    # Dealt out once parsed: both uses below then read the same shuffle, and each message is parsed once.
    orders = counted_orders(I.decode_orders(messages)).select("order_time_series", "num").repartition("order_time_series")
    rows = orders.select(event_time("order_time_series").alias("event_time"), F.col("num").alias("units")) \
        .withWatermark("event_time", f"{delay_ms} milliseconds")
    came = rows.select(F.unix_millis("event_time").alias("ms"), F.col("units").cast("bigint").alias("units"))
    both = _per_window(rows, size).unionByName(came, allowMissingColumns=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            before = latest_snapshot(spark, f"{root}/greatest", before=batch_id)
            greatest = before.first()["ms"] if before is not None else None
            came = batch.filter("ms IS NOT NULL")
            late = _per_window(came.select(F.timestamp_millis("ms").alias("event_time"), "units"), size).filter(
                F.unix_millis("window_end") <= F.lit(greatest).cast("bigint") - delay_ms)
            write_snapshot(batch.filter("ms IS NULL").drop("ms"), f"{root}/windows", batch_id)
            write_snapshot(late, f"{root}/dropped", batch_id)
            write_snapshot(came.agg(F.greatest(F.max("ms"), F.lit(greatest).cast("bigint")).alias("ms")),
                           f"{root}/greatest", batch_id)
        finally:
            batch.unpersist()

    return start(both.writeStream.foreachBatch(write), f"{root}/checkpoints/late", trigger, settings=window_settings())


def dropped_windows(spark: SparkSession, root: str) -> DataFrame:
    """Rows and units dropped so far, per window that lost any."""
    return (spark.read.parquet(f"{root}/dropped").groupBy("window_start")
            .agg(F.sum("rows").alias("dropped_rows"), F.sum("units").alias("dropped_units")))

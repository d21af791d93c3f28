"""Event time and lateness on the order stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import ORDER_WATERMARK
from ..functions.time import event_time
from ..operators import ingest as I
from ..operators.lateness import strict_prefix_max
from ..sinks.snapshots import latest_snapshot, write_snapshot
from .runner import start


def with_event_time(messages: DataFrame, delay: str = ORDER_WATERMARK) -> DataFrame:
    """Decoded orders stamped with ``event_time`` and a bounded out-of-order watermark."""
    decoded = I.decode_orders(messages)
    return decoded.withColumn("event_time", event_time("order_time_series")) \
        .withWatermark("event_time", delay)


def late_flags_job(spark: SparkSession, messages: DataFrame, root: str, delay_ms: int = 3000,
                   trigger: dict | None = None) -> StreamingQuery:
    """Flag each decoded order that trails an earlier-arriving event time by more than the delay.

    Earlier means a smaller offset in any partition, whether in an earlier
    micro-batch (carried as a one-row snapshot of the greatest event time) or
    in the same one (a blocked prefix maximum).  Flags go to
    ``<root>/flags/batch_id=<n>``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("partition", "offset", F.col("order_time_series").alias("ms")).persist()  # parsed once
        try:
            before = latest_snapshot(spark, f"{root}/max", before=batch_id)
            carried = before.first()["ms"] if before is not None else None
            inside = strict_prefix_max(rows, "ms", "offset")
            prior = F.greatest("prior_max", F.lit(carried).cast("bigint"))
            late = F.coalesce(prior - F.lit(delay_ms) > F.col("ms"), F.lit(False))
            flags = inside.select("partition", "offset", F.timestamp_millis("ms").alias("event_time"),
                                  late.alias("late"))
            write_snapshot(flags, f"{root}/flags", batch_id)
            seen = rows.agg(F.max("ms").alias("ms")).select(
                F.greatest("ms", F.lit(carried).cast("bigint")).alias("ms"))
            write_snapshot(seen, f"{root}/max", batch_id)
        finally:
            rows.unpersist()

    return start(I.decode_orders(messages).writeStream.foreachBatch(write),
                 f"{root}/checkpoints/flags", trigger)

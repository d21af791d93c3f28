"""Closing the days of the sales dashboard from a feed that delivers late and more than once.

A sale counts once, as its earliest delivery states it, on the local day it was
made.  The earliest delivery may be the last to arrive, so no sale is ever
final: each batch adds its deliveries to a table that stands for the earliest
one of each sale, and the days are summed from that table.  A late sale, or an
earlier delivery of a known one, so corrects a closed day as well as an open
one, and neither the order of arrival nor the ends of the micro-batches matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import LOCAL_UTC_OFFSET
from ..functions.money import EXACT, exact, has_cents, round_money
from ..functions.time import DAY_MS, local_day_start
from ..sinks.changes import ChangeLog
from ..sinks.snapshots import committed_ids, write_snapshot
from .runner import start

_NEVER = 2 ** 63 - 1


def _rejection() -> F.Column:
    missing = [F.when(F.col(c).isNull(), F.lit(f"{c} is missing")) for c in ("sale_id", "ts", "category", "price")]
    return F.coalesce(*missing, F.when(~has_cents("price"), F.lit("price is out of range")))


def _earliest(deliveries: DataFrame) -> DataFrame:
    """The first delivery of each sale; ties of time go to the smaller ``delivery_id``."""
    first = F.min(F.struct("delivered_us", "delivery_id", "day_ms", "category", "price", "live"))
    return deliveries.groupBy("sale_id").agg(first.alias("first")).select("sale_id", "first.*")


def _sales(spark: SparkSession, root: str) -> ChangeLog:
    return ChangeLog(spark, f"{root}/sales", _earliest)


def sales_day_close_job(spark: SparkSession, deliveries: DataFrame, root: str, trigger: dict | None = None,
                        utc_offset: str = LOCAL_UTC_OFFSET) -> StreamingQuery:
    """Keep the sums of each local day right, whatever comes late or again.

    ``deliveries`` is a stream of ``delivery_id, delivered_at, sale_id, ts,
    category, price``.  Those without a sale id, time, category or usable price go
    to ``<root>/rejected/batch_id=<n>`` with a ``reason``.  A delivery without
    ``delivered_at`` counts as later than all others.
    """
    day = F.unix_millis(local_day_start("ts", utc_offset))
    log = _sales(spark, root)

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = batch.withColumn("reason", _rejection())
        write_snapshot(checked.filter("reason IS NOT NULL"), f"{root}/rejected", batch_id)
        log.write(checked.filter("reason IS NULL").select(
            "sale_id", F.coalesce(F.unix_micros("delivered_at"), F.lit(_NEVER)).alias("delivered_us"),
            F.coalesce("delivery_id", F.lit(_NEVER)).alias("delivery_id"), day.alias("day_ms"), "category", "price",
            F.coalesce(F.unix_micros("delivered_at") < (day + DAY_MS) * 1000, F.lit(False)).alias("live")), batch_id)

    return start(deliveries.writeStream.foreachBatch(write), f"{root}/checkpoints/day_close", trigger)


def closed_days(spark: SparkSession, root: str) -> DataFrame | None:
    """Sales of each day and category, and their amount as last shown live and as it is now; None before the first batch."""
    sales = _sales(spark, root).read()
    amount = exact("price")
    return sales and sales.groupBy("day_ms", "category").agg(
        F.count(F.lit(1)).alias("sales"), F.sum(F.when(F.col("live"), amount).otherwise(0)).cast(EXACT).alias("live_amount"),
        F.sum(amount).cast(EXACT).alias("final_amount")).select(
        F.timestamp_millis("day_ms").alias("day_start"), "category", "sales",
        round_money(F.col("live_amount")).alias("live_amount"), round_money(F.col("final_amount")).alias("final_amount"))


def rejected_deliveries(spark: SparkSession, root: str) -> DataFrame | None:
    """The deliveries that were rejected, each with its reason; None before the first batch."""
    ids = committed_ids(spark, f"{root}/rejected")
    return spark.read.parquet(*[f"{root}/rejected/batch_id={i}" for i in ids]) if ids else None

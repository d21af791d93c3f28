"""Orders of a topic once per distinct message, however late a copy comes.

Producers send a message again after an error, in any partition and up to days
later, and a partition may lag behind the others for hours.  So no copy is
recognised by time: the digests of all messages seen stay in the stream's
state, on the executors' disks and in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import ingest as I
from ..sinks.snapshots import write_snapshot
from ..sources.schemas import ORDER_COLUMNS
from .decoded import accepted_orders, land_decoded
from .runner import STATE_ON_DISK, start


def first_copies_job(spark: SparkSession, messages: DataFrame, root: str,
                     trigger: dict | None = None) -> list[StreamingQuery]:
    """Emit each distinct accepted message once, in the batch of its first copy, and count the replays.

    Per micro-batch, ``<root>/orders/batch_id=<n>`` gets the orders that are new,
    with their text, and ``<root>/replays/batch_id=<n>`` the number of further
    copies by ``digest``.  Rejected messages are kept with a reason (see
    ``streaming.decoded``).
    """
    landed = land_decoded(messages, I.classify_orders, root, trigger, keep_values=True)
    copies = accepted_orders(spark, root, trigger)
    order = F.struct("value", *ORDER_COLUMNS).alias("order")
    firsts = copies.select("digest", order).dropDuplicates(["digest"])
    # All copies pass beside the first ones, as digests alone, so both are of the same micro-batch.
    both = firsts.unionByName(copies.select("digest"), allowMissingColumns=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            new = F.col("order").isNotNull()
            write_snapshot(rows.filter(new).select("digest", "order.*"), f"{root}/orders", batch_id)
            further = F.count_if(~new) - F.count_if(new)
            write_snapshot(rows.groupBy("digest").agg(further.alias("replays")).filter("replays > 0"),
                           f"{root}/replays", batch_id)
        finally:
            rows.unpersist()

    return [landed, start(both.writeStream.foreachBatch(write), f"{root}/checkpoints/copies", trigger,
                          settings=STATE_ON_DISK)]


def distinct_orders(spark: SparkSession, root: str) -> DataFrame:
    """The orders of ``first_copies_job`` so far, with their text and the number of ``replays``."""
    replays = spark.read.parquet(f"{root}/replays").groupBy("digest").agg(F.sum("replays").alias("replays"))
    orders = spark.read.parquet(f"{root}/orders").join(replays, "digest", "left")
    return orders.select("value", *ORDER_COLUMNS, F.coalesce("replays", F.lit(0)).cast("bigint").alias("replays"))

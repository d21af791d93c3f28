"""Relaying a raw order topic as a clean one, while it runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators import ingest as I
from .decoded import accepted_orders, land_decoded
from .runner import start


def order_relay_job(spark: SparkSession, messages: DataFrame, root: str, *, path: str | None = None,
                    servers: str | None = None, topic: str | None = None,
                    trigger: dict | None = None) -> list[StreamingQuery]:
    """Publish each valid order of ``messages`` as uniform JSON, to a folder or to a Kafka topic.

    Messages are decoded once into ``<root>/decoded``, where the rejected ones
    stay with partition, offset and reason.  Every accepted one, replays
    included, is published as one unkeyed message.  In a folder a restart
    neither loses nor repeats any; Kafka may see a message again after a failure.
    """
    if not (path or (servers and topic)):
        raise ValueError("order_relay_job needs a path or servers and topic")
    landed = land_decoded(messages, I.classify_orders, root, trigger)
    writer = I.encode_orders(accepted_orders(spark, root, trigger)).writeStream
    if servers:
        writer = writer.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
    else:
        writer = writer.format("parquet").option("path", path)
    return [landed, start(writer, f"{root}/checkpoints/relay", trigger)]

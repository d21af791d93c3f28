"""Publishing typed events back to a topic as JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators.ingest import encode_orders


def publish_orders(orders: DataFrame, *, path: str | None = None,
                   servers: str | None = None, topic: str | None = None) -> DataFrame:
    """Write one unkeyed JSON message per order to Kafka or to a folder.

    Returns the published ``value`` column (lazy).
    """
    messages = encode_orders(orders)
    if servers:
        (messages.write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).save())
    elif path:
        messages.write.mode("overwrite").parquet(path)
    else:
        raise ValueError("publish_orders needs a path or servers and topic")
    return messages

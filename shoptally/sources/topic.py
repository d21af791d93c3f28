"""Message topics as streams of raw text values with broker coordinates.

In production the topic is read from Kafka.  A folder of landed message files
(Parquet with the ``MESSAGE_SCHEMA`` columns) is read the same way with the
file stream source, one file or more per micro-batch in file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import MESSAGE_SCHEMA

COORDINATES = ["partition", "offset", "timestamp", "value"]


def topic_source(spark: SparkSession, *, path: str | None = None,
                 servers: str | None = None, topic: str | None = None,
                 starting_offsets: str = "earliest",
                 files_per_trigger: int = 1) -> DataFrame:
    """Stream a topic as ``topic, partition, offset, timestamp, value``.

    With ``servers`` and ``topic`` the Kafka source is used (value decoded as
    UTF-8, key and headers ignored).  With ``path`` a folder of landed message
    files is streamed, ``files_per_trigger`` files per micro-batch.
    """
    if servers:
        raw = (spark.readStream.format("kafka")
               .option("kafka.bootstrap.servers", servers)
               .option("subscribe", topic)
               .option("startingOffsets", starting_offsets)
               .load())
        return raw.select(
            "topic", "partition", "offset", "timestamp",
            F.col("value").cast("string").alias("value"))
    if not path:
        raise ValueError("topic_source needs either servers and topic, or path")
    return (spark.readStream.schema(MESSAGE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(path))

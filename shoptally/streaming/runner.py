"""Starting and finishing streaming queries."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Process everything available in micro-batches, then stop.  A long-running
# deployment passes {"processingTime": "5 seconds"} instead.
REPLAY = {"availableNow": True}
# For files that hold a whole micro-batch: small row groups, and a size that grows with the rows even where values
# repeat, so that several tasks read one file.
SPLITTABLE = {"parquet.block.size": str(1024 * 1024), "parquet.enable.dictionary": "false"}


# Late rows are judged by the watermark of the batch before, not of an older one, so that a batch without data
# at a stop changes nothing.  This rules out two stateful operators in one query.
_ONE_WATERMARK = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}
# State kept on the executors' disks, for state that never expires.
STATE_ON_DISK = {"spark.sql.streaming.stateStore.providerClass":
                 "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}

# Partitions of window state, unless the cluster has more cores.
WINDOW_PARTITIONS = 16


def window_settings() -> dict[str, str]:
    """Settings for a stream that keeps nothing but open windows.

    Each state partition costs every micro-batch a task and files in the
    checkpoint, however few windows it holds.  One per core is enough, so the
    session's number is only an upper bound.
    """
    spark = SparkSession.active()
    most = max(WINDOW_PARTITIONS, spark.sparkContext.defaultParallelism)
    return {"spark.sql.shuffle.partitions": str(min(int(spark.conf.get("spark.sql.shuffle.partitions")), most))}


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None,
          name: str | None = None, settings: dict[str, str] | None = None) -> StreamingQuery:
    """Start ``writer`` with a checkpoint and a trigger (default: replay what is there).

    ``settings`` hold for this query alone: a query keeps the session's settings
    of its start, and the session gets its own back.
    """
    conf = SparkSession.active().conf
    settings = _ONE_WATERMARK | (settings or {})
    before = {key: conf.get(key, None) for key in settings}
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or REPLAY))
    if name:
        writer = writer.queryName(name)
    try:
        for key, value in settings.items():
            conf.set(key, value)
        return writer.start()
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


def finish(*queries: StreamingQuery) -> None:
    """Wait for replay-triggered queries to end; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
        error = q.exception()
        if error is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {error}")


def finish_replay(query: StreamingQuery, trigger: dict | None = None) -> StreamingQuery:
    """Wait for a query that replays what is there, so that the next one finds all its output."""
    if (trigger or REPLAY) == REPLAY:
        finish(query)
    return query

"""Snapshot folders named by batch id.

Parquet has no ``MERGE``, so every refresh of a state table is written whole
to ``<root>/batch_id=<n>``.  Rewriting batch ``n`` replaces that folder only,
which makes a replayed batch idempotent, and readers take the latest folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def committed_ids(spark: SparkSession, root: str, after: int | None = None, before: int | None = None,
                  newest: int | None = None) -> list[int]:
    """Batch ids with a committed snapshot below ``root``, newest first, at most ``newest`` of them."""
    fs, path = _fs(spark, root)
    if not fs.exists(path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory()]
    ids = [int(name.split("=", 1)[1]) for name in names if name.startswith("batch_id=")]
    found = []
    for i in sorted(ids, reverse=True):  # only folders of unfinished writes are passed over
        if (after is not None and i <= after) or (newest is not None and len(found) == newest):
            break
        if (before is None or i < before) and fs.exists(path.suffix(f"/batch_id={i}/_SUCCESS")):
            found.append(i)
    return found


def write_snapshot(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> str:
    """Write ``df`` whole as the snapshot of ``batch_id``; returns its folder."""
    target = f"{root}/batch_id={batch_id}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def latest_snapshot(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest snapshot (below ``before`` if given), or None if there is none."""
    newest = committed_ids(spark, root, before=before, newest=1)
    return spark.read.parquet(f"{root}/batch_id={newest[0]}") if newest else None

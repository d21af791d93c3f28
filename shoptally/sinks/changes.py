"""Keyed tables that grow by small batches: changes by batch id, merged from time to time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .snapshots import committed_ids, write_snapshot


class ChangeLog:
    """Each batch writes only its own rows, to ``<root>/changes/batch_id=<n>``.

    ``merge`` reduces rows of several batches to the table they stand for, and
    merging its results again changes nothing else: sums per key, or the latest
    row per key.  When ``every`` folders have gathered, all rows so far are merged
    into ``<root>/merged/batch_id=<n>``, so a reader opens at most ``every``
    folders, however long the job has run.

    A replayed batch replaces its own rows, and the rows read ``before`` it are
    the same as the first time.
    """

    def __init__(self, spark: SparkSession, root: str, merge: Callable[[DataFrame], DataFrame], every: int = 50):
        self.spark, self.root, self.merge, self.every = spark, root, merge, every

    def folders(self, before: int | None = None, merged_before: int | None = None) -> list[str]:
        """The folders that hold all rows of the batches before ``before`` (default: of all)."""
        merged = committed_ids(self.spark, f"{self.root}/merged", before=before if merged_before is None else merged_before, newest=1)
        since = merged[0] if merged else None
        changes = committed_ids(self.spark, f"{self.root}/changes", after=since, before=before)
        return ([f"{self.root}/merged/batch_id={i}" for i in merged]
                + [f"{self.root}/changes/batch_id={i}" for i in changes])

    def read(self, before: int | None = None, merged_before: int | None = None, merged: bool = True) -> DataFrame | None:
        """The merged rows of the batches before ``before`` (default: of all), or None if there are none.

        With ``merged=False`` the rows come as written, for callers that merge them after a step of their own.
        """
        folders = self.folders(before, merged_before)
        if not folders:
            return None
        rows = self.spark.read.parquet(*folders)
        return self.merge(rows) if merged else rows

    def write(self, rows: DataFrame, batch_id: int) -> None:
        write_snapshot(rows, f"{self.root}/changes", batch_id)
        # A replay must not read the merged rows that it is about to replace.
        if len(self.folders(before=batch_id + 1, merged_before=batch_id)) > self.every:
            write_snapshot(self.read(before=batch_id + 1, merged_before=batch_id), f"{self.root}/merged", batch_id)

"""Intermediate tables of one run, in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptally.session import run_dir


class Scratch:
    """Writes steps of a job as Parquet below the shared folder, and drops those no longer needed.

    Tables there survive the loss of executors and cut the plan's lineage.
    Only tables that this object wrote can be dropped.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = run_dir(spark, job)
        self.names: set[str] = set()

    def store(self, name: str, table: DataFrame) -> DataFrame:
        """Write ``table`` and return it as read back."""
        if name in self.names:
            raise ValueError(f"{name} is stored already")
        table.write.parquet(f"{self.root}/{name}")
        self.names.add(name)
        return self.spark.read.schema(table.schema).parquet(f"{self.root}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables stored by this object; nothing may read them afterwards."""
        for name in names:
            self.names.remove(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

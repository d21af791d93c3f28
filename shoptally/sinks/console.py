"""Console output of job results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def console_lines(df: DataFrame, label: str | None = None) -> DataFrame:
    """One ``line`` per row: ``[label: ]col=value, ...`` built by Spark expressions."""
    parts = [F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("None"))) for c in df.columns]
    line = F.concat_ws(", ", *parts)
    if label:
        line = F.concat(F.lit(f"{label}: "), line)
    return df.select(line.alias("line"))


def console_sink(df: DataFrame, label: str | None = None):
    """Print every result row, prefixed with ``label``.

    A stream gets Spark's console sink (returned as a writer to start).  A
    batch result is printed by the tasks that hold it, partition by
    partition, so nothing is gathered on the driver; on a cluster the lines
    land in the executors' standard output.
    """
    if df.isStreaming:
        writer = df.writeStream.format("console").option("truncate", "false")
        if label:
            writer = writer.queryName(label)
        return writer

    def show(rows):
        for row in rows:
            print(row.line, flush=True)

    console_lines(df, label).foreachPartition(show)
    return df

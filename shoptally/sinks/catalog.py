"""Catalog tables: insert-select by position into a target table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def ensure_table(spark: SparkSession, name: str, ddl_columns: str,
                 location: str | None = None) -> None:
    """Create the Parquet catalog table ``name`` if it does not exist."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl_columns}) USING parquet{where}")


def insert_select(spark: SparkSession, source: str | DataFrame, target: str,
                  columns: list[str]) -> None:
    """Append ``columns`` of ``source`` to ``target``, matched by position."""
    rows = spark.table(source) if isinstance(source, str) else source
    rows.select(*columns).write.insertInto(target)

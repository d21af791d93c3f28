"""Decoding, quarantine and publishing of topic messages (batch over landed topics)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest as I
from ..operators.lateness import late_row_audit as late_row_audit_of
from ..session import run_dir
from ..sinks.topic import publish_orders
from ..sources.schemas import ORDER_COLUMNS
from ..sources.tables import read_table


def _order_messages(spark, data_dir):
    return read_table(spark, data_dir, "order_messages")


def drop_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order messages holding at least one character that is not white space."""
    return I.drop_blank(_order_messages(spark, data_dir)).select("partition", "offset", "value")


def decode_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed orders of the accepted order messages, with partition and offset."""
    return I.decode_orders(_order_messages(spark, data_dir))


def decode_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sign-ups of the accepted sign-up messages, with partition and offset."""
    return I.decode_users(read_table(spark, data_dir, "user_messages"))


def split_malformed(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Rejected order messages with one reason each, written to a quarantine table."""
    quarantine = quarantine or run_dir(spark, "order_quarantine")
    I.split_malformed(_order_messages(spark, data_dir)).write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(quarantine)


def message_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted, blank and rejected message counts per topic, partition and outcome."""
    return I.message_reject_report(_order_messages(spark, data_dir),
                                   read_table(spark, data_dir, "user_messages"))


def dedupe_replayed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order messages decoded once per distinct value, with the number of replays."""
    return I.dedupe_replayed_orders_messages(_order_messages(spark, data_dir))


def publish_json(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish landed orders as JSON messages, then decode what was published."""
    target = target or run_dir(spark, "published_orders")
    publish_orders(read_table(spark, data_dir, "order_events"), path=target)
    published = spark.read.parquet(target).select(
        F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"), "value")
    return I.decode_orders(published).select(*ORDER_COLUMNS)


def _landed(spark: SparkSession, rows: DataFrame, job: str) -> DataFrame:
    """``rows`` stored and read back, as the audit reads them several times and each would parse all messages."""
    path = f"{run_dir(spark, job)}/decoded"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def late_row_audit(spark: SparkSession, data_dir: str, delay_ms: int = 3000) -> DataFrame:
    """Accepted order messages per event-time hour, how many arrived late, and the worst lag."""
    classified = I.classify_orders(_order_messages(spark, data_dir))
    decoded = classified.filter(F.col("outcome") == "accepted").select(
        "partition", "offset", "timestamp", "order_time_series")
    return late_row_audit_of(_landed(spark, decoded, "late_orders"), delay_ms)


def registration_late_row_audit(spark: SparkSession, data_dir: str, delay_ms: int = 3000) -> DataFrame:
    """Accepted sign-up messages per event-time hour, how many arrived late, and the worst lag."""
    classified = I.classify_users(read_table(spark, data_dir, "user_messages"))
    decoded = classified.filter(F.col("outcome") == "accepted").select(
        "partition", "offset", "timestamp", "register_time_series")
    return late_row_audit_of(_landed(spark, decoded, "late_users"), delay_ms, time_col="register_time_series")

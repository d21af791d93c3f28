"""Session settings and the shared folder for state, checkpoints and snapshots."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "shoptally",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session configured for the jobs: UTC session time, AQE, no UI.

    On a cluster leave ``master`` and ``checkpoint_dir`` unset; the cluster's
    ``spark.checkpoint.dir`` must name a shared folder.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streaming checkpoints, state snapshots and lineage cuts all live below it,
    so that they survive the loss of any executor.  A local-mode session
    without the setting gets a fresh folder of its own (all its executors run
    on one machine); any other session must name a shared folder.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ...) that every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoptally-"))
        found = sc.getCheckpointDir()
    return found.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/shoptally/{job}/{uuid.uuid4().hex}"

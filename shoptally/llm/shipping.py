"""Sends this package to the executors, so that tasks can import it wherever it is installed."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Have Spark distribute the package's code, once for each application.

    Spark's file server hands the archive out; only the driver reads the folder it is made in.
    """
    application = spark.sparkContext.applicationId
    if application in _shipped:
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    if os.path.isdir(package):  # else it runs from an archive, which came by the same way
        archive = os.path.join(tempfile.mkdtemp(), os.path.basename(package))
        spark.sparkContext.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package)))
    _shipped.add(application)

"""Ready-to-run jobs: each function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the landed tables as ``<name>.parquet``.  Jobs that write
(snapshots, windows tables, sinks) put their output below the session's
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

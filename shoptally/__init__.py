"""shoptally: e-commerce event statistics on Apache Spark.

Decodes order and sign-up messages, sums sales and sign-ups per dimension in
event-time windows, keeps running totals, time-of-day profiles, leaderboards,
unique-visitor counts and a day-to-date dashboard, checks data quality and
publishes results to catalog tables, JDBC databases and key-value stores.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so the same code serves batch tables and Structured
Streaming wherever Spark allows it.
"""

__version__ = "0.1.0"

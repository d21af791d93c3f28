"""Late-row flags and the late-row audit against a direct scan in arrival order."""

import pytest
from pyspark.sql import functions as F

from shoptally.operators import ingest
from shoptally.operators.lateness import late_flags, late_row_audit
from shoptally.sources.tables import read_table


def _decoded(spark, sf_dir, table="order_messages", time_col="order_time_series"):
    classify = ingest.classify_orders if table == "order_messages" else ingest.classify_users
    classified = classify(read_table(spark, sf_dir, table))
    return classified.filter(F.col("outcome") == "accepted").select(
        "partition", "offset", "timestamp", F.col(time_col).alias("order_time_series"))


@pytest.mark.parametrize("table,time_col", [("order_messages", "order_time_series"),
                                            ("user_messages", "register_time_series")])
def test_audit_equals_scan(spark, sf_dir, table, time_col):
    decoded = _decoded(spark, sf_dir, table, time_col)
    rows = decoded.toPandas()
    rows["arrival"] = rows["timestamp"].astype("int64")
    want = {}
    for _, r in rows.iterrows():
        before = rows[(rows.arrival < r.arrival) | ((rows.partition == r.partition) & (rows.offset < r.offset))]
        prior = before.order_time_series.max() if len(before) else None
        hour = r.order_time_series - r.order_time_series % 3_600_000
        n, late, lag = want.get(hour, (0, 0, 0))
        is_late = prior is not None and prior - r.order_time_series > 3000
        want[hour] = (n + 1, late + is_late, max(lag, prior - r.order_time_series) if is_late else lag)
    got = {int(r.ms): (r.rows, r.late_rows, r.max_lag_ms) for r in
           late_row_audit(decoded, offset_block=97).withColumn("ms", F.unix_millis("hour_start")).collect()}
    assert got == want


def test_flags_equal_scan(spark, sf_dir):
    decoded = _decoded(spark, sf_dir)
    rows = decoded.toPandas().sort_values("offset")
    want, best = {}, None
    for offset, group in rows.groupby("offset", sort=True):
        for r in group.itertuples():
            want[(r.partition, r.offset)] = best is not None and best - 3000 > r.order_time_series
        top = group.order_time_series.max()
        best = top if best is None else max(best, top)
    got = {(r.partition, r.offset): r.late for r in late_flags(decoded, block_size=50).collect()}
    assert got == want

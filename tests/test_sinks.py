"""Key-value publishing, console output and catalog insert-select."""

import glob
import json
import os
import tempfile
import uuid

from shoptally.sinks import catalog, console


class FileClient:
    """A stand-in store client, made up for the test: appends each command to a file."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.jsonl")
        self.out = open(self.path, "w")

    def set(self, key, value):
        self.out.write(json.dumps(["set", key, None, value]) + "\n")

    def hset(self, key, field, value):
        self.out.write(json.dumps(["hset", key, field, value]) + "\n")

    def close(self):
        self.out.close()


def test_console_lines(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "n int, s string")
    assert sorted(r.line for r in console.console_lines(df, "label").collect()) == \
        ["label: n=1, s=a", "label: n=2, s=None"]
    assert console.console_sink(df, "label") is df


def test_insert_select_by_position(spark):
    suffix = uuid.uuid4().hex[:8]
    spark.createDataFrame([("x", 2.5)], "a string, b double").selectExpr(
        "a AS id", "CAST(b AS DECIMAL(18,2)) AS amount").createOrReplaceTempView(f"src_{suffix}")
    catalog.ensure_table(spark, f"tgt_{suffix}", "order_id STRING, total_amount DECIMAL(18,2)",
                         tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t")
    catalog.insert_select(spark, f"src_{suffix}", f"tgt_{suffix}", ["id", "amount"])
    catalog.insert_select(spark, f"src_{suffix}", f"tgt_{suffix}", ["id", "amount"])
    rows = [(r.order_id, str(r.total_amount)) for r in spark.table(f"tgt_{suffix}").collect()]
    assert rows == [("x", "2.50"), ("x", "2.50")]


def test_store_batch_rewrite_changes_nothing(spark, sf_dir):
    from shoptally.plans import totals as total_plans
    from shoptally.session import run_dir
    root = run_dir(spark, "kv_rewrite")
    first = sorted(tuple(r) for r in total_plans.kv_hash_sink(spark, sf_dir, root, batch_id=3).collect())
    again = sorted(tuple(r) for r in total_plans.kv_hash_sink(spark, sf_dir, root, batch_id=3).collect())
    assert first == again
    scalar = {r.kv_key: r.value for r in total_plans.kv_scalar_sink(spark, sf_dir, root, batch_id=4).collect()}
    assert scalar == {r.kv_key: r.value for r in
                      total_plans.kv_scalar_sink(spark, sf_dir, root, batch_id=4).collect()}
    assert scalar["orders.total.amount"].count(".") == 1 and len(scalar["orders.total.amount"].split(".")[1]) == 2

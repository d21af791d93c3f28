"""Cache-log analytics against sequential replays of the same commands."""

import pandas as pd
from pyspark.sql import functions as F

from shoptally.operators import keyed
from shoptally.sources.tables import read_table, table_path


def _replay_state(cmds: pd.DataFrame) -> dict:
    state = {}
    for r in cmds.sort_values(["ts", "cmd_id"]).itertuples():
        k = r.cache_key
        if r.op == "set":
            state = {s: v for s, v in state.items() if s[0] != k}
            state[(k, None)] = r.value
        elif r.op == "hset":
            state.pop((k, None), None)
            state[(k, r.field)] = r.value
        elif r.op == "hdel":
            state.pop((k, r.field), None)
        elif r.op == "del":
            state = {s: v for s, v in state.items() if s[0] != k}
        elif r.op == "delprefix":
            state = {s: v for s, v in state.items() if not s[0].startswith(k)}
    return state


def test_latest_state_equals_replay(spark, sf_dir):
    cmds = pd.read_parquet(table_path(sf_dir, "cache_commands"))
    want = _replay_state(cmds)
    got = {(r.cache_key, r.field): r.value
           for r in keyed.latest_state(read_table(spark, sf_dir, "cache_commands")).collect()}
    assert got == want


def test_latest_state_made_up_log(spark):
    # Made-up command log: prefix delete only reaches keys existing at that moment.
    rows = [(1, "set", "state:a", None, "1"), (2, "hset", "state:b", "f", "2"),
            (3, "delprefix", "state:", None, None), (4, "set", "state:a", None, "3"),
            (5, "hset", "state:c", "f", "4"), (6, "set", "state:c", None, "5"),
            (7, "hset", "state:d", "g", ""), (8, "hdel", "state:d", "h", None)]
    df = spark.createDataFrame(rows, "cmd_id long, op string, cache_key string, field string, value string") \
        .selectExpr("cmd_id", "timestamp_seconds(cmd_id) AS ts", "op", "cache_key", "field", "value")
    got = {(r.cache_key, r.field): r.value for r in keyed.latest_state(df).collect()}
    assert got == {("state:a", None): "3", ("state:c", None): "5", ("state:d", "g"): ""}
    fields = {r.cache_key: r.fields for r in keyed.hash_field_map(keyed.latest_state(df)).collect()}
    assert fields == {"state:d": {"g": ""}}


def test_floored_balance_equals_fold_across_blocks(spark, sf_dir):
    cmds = pd.read_parquet(table_path(sf_dir, "cache_commands"))
    cmds = cmds[cmds.op.isin(["incr", "incrby", "decrby"])].sort_values(["ts", "cmd_id"])
    want, balance = {}, {}
    for r in cmds.itertuples():
        amount = 0 if pd.isna(r.amount) else int(r.amount)
        delta = 1 if r.op == "incr" else (amount if r.op == "incrby" else -amount)
        balance[r.cache_key] = max(0, balance.get(r.cache_key, 0) + delta)
        want[r.cmd_id] = balance[r.cache_key]
    df = read_table(spark, sf_dir, "cache_commands")
    for block in (keyed.SCAN_BLOCK_MICROS, 1_000_000):  # small blocks exercise the carry-in
        got = {r.cmd_id: r.balance for r in keyed.floored_balance(df, block).collect()}
        assert got == want


def test_unique_visitors_estimate_within_bound(spark, sf_dir):
    visits = read_table(spark, sf_dir, "page_visits")
    exact = {(r.page, r.day): r.visitors for r in keyed.daily_unique_visitors_exact(visits).collect()}
    approx = {(r.page, r.day): r.visitors for r in keyed.daily_unique_visitors(visits).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(2, 0.03 * n)
    merged = {r.page: r.visitors for r in
              keyed.merge_visitor_sketches(keyed.visitor_sketches(visits), ["page"]).collect()}
    exact_all = {r.page: r.n for r in
                 visits.groupBy("page").agg(F.count_distinct("visitor_id").alias("n")).collect()}
    for page, n in exact_all.items():
        assert abs(merged[page] - n) <= max(2, 0.03 * n)


def test_leaderboard_limits_rows_before_the_shuffle(spark):
    scores = spark.createDataFrame([("b", f"m{i}", float(i)) for i in range(50)], "cache_key string, member string, score double")
    top = keyed.leaderboard(scores, 1, 3)
    assert "WindowGroupLimit" in top._jdf.queryExecution().executedPlan().toString()
    assert [(r.rank, r.member) for r in top.orderBy("rank").collect()] == [(1, "m48"), (2, "m47"), (3, "m46")]

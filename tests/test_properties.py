"""Property tests: random small command logs against sequential folds."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoptally.operators import keyed

SCHEMA = ("cmd_id long, ts timestamp, op string, cache_key string, field string, value string, "
          "amount long, score double, ttl_ms long")
START = datetime(2026, 11, 10)

# Made-up logs: a few keys, increments and decrements, timestamps that often tie.
commands = st.lists(
    st.tuples(st.sampled_from(["incr", "incrby", "decrby"]), st.sampled_from(["a", "b", "hot"]),
              st.integers(min_value=1, max_value=9), st.integers(min_value=0, max_value=240)),
    min_size=1, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(commands)
def test_floored_balance_is_a_sequential_fold(spark, log):
    rows = [(i, START + timedelta(seconds=sec), op, key, None, None, amount, None, None)
            for i, (op, key, amount, sec) in enumerate(log)]
    want, balance = {}, {}
    for cmd_id, ts, op, key, _, _, amount, _, _ in sorted(rows, key=lambda r: (r[1], r[0])):
        delta = 1 if op == "incr" else (amount if op == "incrby" else -amount)
        balance[key] = max(0, balance.get(key, 0) + delta)
        want[cmd_id] = balance[key]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.cmd_id: r.balance for r in keyed.floored_balance(df, block_micros=30_000_000).collect()}
    assert got == want

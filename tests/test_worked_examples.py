"""Small hand-checked examples: window edges, the 3000 threshold, half cents, midnight."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shoptally.operators import dashboard, keyed, registrations, sales
from shoptally.operators.dimensions import project_order_dimension, project_user_dimension
from shoptally.sources.schemas import ORDER_SCHEMA

# 2024-01-01 23:58:00 at UTC+8; made-up orders around local midnight.
BASE = 1704124680000
ROWS = [
    (0, "u1", "F", "digital", "A", 1, 3000.00),
    (59_999, "u2", "M", "digital", "B", 1, 3000.01),
    (60_000, "u1", "F", "home", "C", 2, 4500.50),
    (61_000, "u3", "M", "food", "D", 3, 1.005),
    (90_000, "u4", "F", "bags", "E", 1, 2.02),
    (119_999, "u3", "M", "food", "D", 4, 1.005),
    (120_000, "u2", "M", "home", "C", 1, 5000.00),
]


@pytest.fixture(scope="module")
def orders(spark):
    data = [(f"o{i}", u, g, "item", t, b, None, BASE + ms, None, n, p, "paid", "x", 13800000000)
            for i, (ms, u, g, t, b, n, p) in enumerate(ROWS)]
    return spark.createDataFrame(data, ORDER_SCHEMA)


def pairs(df, key="member"):
    return {r[key]: (r["units"], r["amount"]) for r in df.collect()}


def test_overall_windows(orders):
    got = sales.window_sales(project_order_dimension(orders)).orderBy("window_start").collect()
    assert [(r.units, r.amount) for r in got] == [(2, D("6000.01")), (10, D("4504.54")), (1, D("5000.00"))]


def test_all_time_totals(orders):
    assert pairs(sales.sales_by(orders)) == {"default": (13, D("15504.55"))}
    assert pairs(sales.sales_by(orders, "gender")) == {"F": (4, D("7502.52")), "M": (9, D("8002.03"))}
    assert pairs(sales.sales_by(orders, "goods_type")) == {
        "digital": (2, D("6000.01")), "home": (3, D("9500.50")), "food": (7, D("2.02")), "bags": (1, D("2.02"))}
    assert pairs(sales.sales_by(orders, "brand")) == {
        "A": (1, D("3000.00")), "B": (1, D("3000.01")), "C": (3, D("9500.50")), "D": (7, D("2.02")),
        "E": (1, D("2.02"))}


def test_high_value_excludes_exactly_3000(orders):
    got = {r.user_name: r.amount for r in sales.high_value_spend_by_user(orders).collect()}
    assert got == {"u2": D("8000.01"), "u1": D("4500.50")}


def test_latest_window_stamp(orders):
    assert sales.latest_window_units(orders).first().value == "1704124860000:1"


def test_slots_cross_midnight(orders):
    got = {(r.slot, r.gender): r.units for r in sales.slot_units_by_gender(orders).collect()}
    assert got == {("23.6h", "F"): 4, ("23.6h", "M"): 8, ("0.1h", "M"): 1}


def test_day_to_date_resets_at_midnight(orders):
    sales_rows = orders.select(F.timestamp_millis("order_time_series").alias("ts"),
                               F.col("goods_type").alias("category"), F.col("total_price").alias("price"))
    board = dashboard.day_to_date(sales_rows, tick_ms=60_000)
    end_day1 = BASE + 120_000
    rows = board.withColumn("ms", F.unix_millis("as_of")).collect()
    day1 = {r.category: r.amount for r in rows if r.ms == end_day1}
    assert day1 == {"digital": D("6000.01"), "home": D("4500.50"), "bags": D("2.02"), "food": D("2.01")}
    day2 = {r.category: r.amount for r in rows if r.ms == BASE + 180_000}
    assert day2 == {"home": D("5000.00")}
    grand = {r.ms: r.total for r in
             dashboard.day_to_date_total(board).withColumn("ms", F.unix_millis("as_of")).collect()}
    assert grand[end_day1] == D("10504.54") and grand[BASE + 180_000] == D("5000.00")
    top = dashboard.top_keys(board, "category").withColumn("ms", F.unix_millis("as_of"))
    assert [r.category for r in top.filter(F.col("ms") == end_day1).orderBy("rank").collect()] == \
        ["digital", "home", "bags"]


def test_registration_windows_sum_labels(spark):
    # Made-up sign-ups: (event ms, label, source).
    users = spark.createDataFrame(
        [("a", "F", 0, 1, "web"), ("b", "F", 29_999, 2, "app"), ("c", "F", 30_000, 1, "web")],
        "user_id string, gender string, register_time_series long, register_label int, register_source string")
    got = registrations.window_registrations(project_user_dimension(users)).orderBy("window_start").collect()
    assert [(r.registrations, r.last_source) for r in got] == [(3, "app"), (1, "web")]


def test_counters_and_floored_balance(spark):
    cmds = spark.createDataFrame(
        [(i, f"2026-01-01 00:00:0{i}", op, "bal:k", None, None, amt, None, None)
         for i, (op, amt) in enumerate([("decrby", 1), ("incrby", 5), ("decrby", 7), ("incrby", 3)])],
        "cmd_id long, ts string, op string, cache_key string, field string, value string, "
        "amount long, score double, ttl_ms long").withColumn("ts", F.to_timestamp("ts"))
    assert keyed.counter_totals(cmds).first().total == 0
    balances = [r.balance for r in keyed.floored_balance(cmds).orderBy("cmd_id").collect()]
    assert balances == [0, 5, 0, 3]


def test_leaderboard_and_range_count(spark):
    scores = spark.createDataFrame([("b1", "a", 5.0), ("b1", "b", 9.0), ("b1", "c", 5.0)],
                                   "cache_key string, member string, score double")
    assert [r.member for r in keyed.leaderboard(scores, 0, 1).orderBy("rank").collect()] == ["b", "c"]
    assert [r.member for r in keyed.leaderboard(scores, -2, -1).orderBy("rank").collect()] == ["c", "a"]
    row = keyed.score_range_count(scores, 5, 8).first()
    assert (row.in_range, row.members) == (2, 3)


def test_leaderboard_ranges_agree_with_full_ranking(spark):
    scores = spark.createDataFrame([("b1", m, float(s)) for m, s in
                                    [("a", 5), ("b", 9), ("c", 5), ("d", 1), ("e", 7)]] + [("b2", "z", 3.0)],
                                   "cache_key string, member string, score double")
    full = {(r.cache_key, r.rank): r.member for r in keyed.leaderboard(scores, 0, 99).collect()}
    assert [full[("b1", i)] for i in range(5)] == ["b", "e", "c", "a", "d"]
    for start, end in [(-3, -1), (-2, -2), (1, -2), (-5, 2)]:
        got = {(r.cache_key, r.rank): r.member for r in keyed.leaderboard(scores, start, end).collect()}
        want = {}
        for board, n in [("b1", 5), ("b2", 1)]:
            lo, hi = (start if start >= 0 else n + start), (end if end >= 0 else n + end)
            want.update({(board, r): full[(board, r)] for r in range(max(lo, 0), hi + 1) if r < n})
        assert got == want, (start, end)

"""Orders attributed to sign-ups, on rows made up for the test."""

from shoptally.operators.attribution import BLOCK_MS, signup_source_sales


def test_latest_earlier_signup_takes_the_order(spark):
    late = 50 * BLOCK_MS
    users = spark.createDataFrame(
        [("a", 100, 1, "1"), ("a", 100, 1, "2"), ("a", 100, 1, None), ("a", 100, 0, "9"), ("a", late, 2, "3"),
         ("b", 500, 1, None), ("A", 1, 1, "4"), (None, 1, 1, "5"), ("c", None, 1, "6"), ("a", 100, 1, "2")],
        "user_name string, register_time_series long, register_label int, register_source string")
    orders = spark.createDataFrame(
        [("a", 99, 1, 1.0), ("a", 100, 2, 1.005), ("a", late - 1, 4, 1.0), ("a", late, 8, 1.0), ("a", 9 * late, 16, 1.0),
         ("b", 499, 32, 1.0), ("b", 500, 64, 1.0), ("c", 900, 128, 1.0), (None, 900, 256, 1.0), ("a", None, 512, 1.0)],
        "user_name string, order_time_series long, num int, total_price double")
    got = {(r.signed_up, r.register_source): (r.registrations, r.buyers, r.units, str(r.amount))
           for r in signup_source_sales(orders, users).collect()}
    assert got == {
        (True, "1"): (1, 0, 0, "0.00"), (True, "2"): (2, 1, 6, "2.01"), (True, "3"): (2, 1, 24, "2.00"),
        (True, "4"): (1, 0, 0, "0.00"), (True, "5"): (1, 0, 0, "0.00"), (True, "9"): (0, 0, 0, "0.00"),
        (True, None): (2, 1, 64, "1.00"), (False, None): (0, 3, 1 + 32 + 128 + 256, "4.00")}
    nothing = signup_source_sales(orders.limit(0), users.limit(0)).collect()
    assert [tuple(r)[:5] for r in nothing] == [(False, None, 0, 0, 0)]

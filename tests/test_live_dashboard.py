"""The live dashboard over a made-up sales feed: late sales, odd rows, and what each batch reads."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from shoptally.operators import dashboard as D
from shoptally.streaming import dashboard as SD
from shoptally.streaming.runner import finish

from .conftest import rows_of

MIDNIGHT = datetime(2024, 1, 1, 16, tzinfo=timezone.utc)  # in local time
SCHEMA = "ts timestamp, category string, price double"
# Seconds after midnight, category and price, by batch.
FEED = [
    [(-5, "tea", 1.0), (-2, "pens", 2.5), (3, "tea", 4.0), (3, "tea", 4.0), (9, None, 7.0), (9, "bags", None)],
    [(8, "pens", 1.005), (8, "cups", 1e30), (4000, "tea", 0.5)],
    [(-2, "cups", 3.0), (3, "bags", 0.25), (4000, "hats", 9.0)],  # late for both days
    [(4000, None, 1.0)],
]


def feed(spark, rows):
    return spark.createDataFrame([(MIDNIGHT + timedelta(seconds=s), c, p) for s, c, p in rows], SCHEMA)


def exchanges(plan):
    """Shuffles of a physical plan, without those of what it reads from a cache."""
    children = plan.children()
    return (plan.nodeName() == "Exchange") + sum(exchanges(children.apply(i)) for i in range(children.size()))


def test_live_dashboard_equals_the_board_of_all_sales(spark, tmp_path):
    for i, rows in enumerate(FEED):
        feed(spark, rows).coalesce(1).write.parquet(f"{tmp_path}/in/b{i}")
    sales = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in/b*/*.parquet")
    shown, shuffles = {}, []

    def publish(lines, batch_id):
        shuffles.append(exchanges(lines._jdf.queryExecution().executedPlan().initialPlan()))
        shown.update({r.as_of: r.line for r in lines.collect()})

    finish(SD.stream_dashboard(spark, sales, f"{tmp_path}/job", publish=publish))
    board = D.day_to_date(feed(spark, sum(FEED, [])))
    assert rows_of(SD.dashboard_result(spark, f"{tmp_path}/job").collect()) == rows_of(D.dashboard_rows(board).collect())
    assert shown == {r.as_of: r.line for r in D.report_lines(board).collect()}
    assert len(shown) == 5
    assert shuffles == [0, 0, 0]  # the lines find the board dealt out by tick


def test_ticks_before_the_first_shown_count_by_their_sum(spark):
    sums = D.tick_sums(feed(spark, sum(FEED, [])))
    days = sorted(r.day for r in sums.select("day").distinct().collect())
    since = {days[0]: days[0] * 86_400 + 86_399, days[1]: days[1] * 86_400 + 4000}
    carried = D.carried_in(sums, since)
    earlier = carried.filter(F.col("tick") < F.when(F.col("day") == days[0], since[days[0]]).otherwise(since[days[1]]))
    assert sorted((days.index(r.day), r.key) for r in earlier.select("day", "bucket", "tick", "key").distinct().collect()) == [
        (0, "cups"), (0, "pens"), (0, "tea"), (1, "bags"), (1, "cups"), (1, "pens"), (1, "tea")]
    whole = D.board_from_tick_sums(sums).filter(F.col("as_of") > MIDNIGHT + timedelta(seconds=4000))
    assert rows_of(D.board_from_tick_sums(carried, since=since).collect()) == rows_of(whole.collect())

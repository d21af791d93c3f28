"""Live order jobs over made-up topics: late rows, replays, restarts, and what they publish."""

import json
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from shoptally.operators import ingest
from shoptally.sinks.changes import ChangeLog
from shoptally.sources.schemas import MESSAGE_SCHEMA
from shoptally.sources.topic import topic_source
from shoptally.streaming import day_close, dedupe, late, metrics, publish
from shoptally.streaming.runner import finish

HOUR = 3_600_000


def message(ms, num=1, total=1.0, user="u", gender="F", brand="b", order_id="o"):
    # Made-up order message for the tests.
    return json.dumps({"orderId": order_id, "userName": user, "gender": gender, "goodsType": "food", "brand": brand,
                       "orderTimeSeries": ms, "num": num, "totalPrice": total, "goods": "é 名"}, ensure_ascii=False)


class Topic:
    """A topic of message files, written one micro-batch at a time."""

    def __init__(self, spark, root):
        self.spark, self.root, self.batches, self.offset = spark, root, 0, 0

    def add(self, values, partition=0):
        rows = [("orders", partition, self.offset + i, None, v) for i, v in enumerate(values)]
        self.spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{self.root}/in/b{self.batches:05d}")
        self.batches, self.offset = self.batches + 1, self.offset + len(values)

    def stream(self):
        return topic_source(self.spark, path=f"{self.root}/in/b*/*.parquet")

    def table(self):
        return self.spark.read.parquet(f"{self.root}/in/b*")


@pytest.fixture
def topic(spark, tmp_path):
    return Topic(spark, str(tmp_path))


@pytest.fixture
def one_partition(spark):
    """Many small batches run faster with one shuffle partition."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_change_log_keeps_few_folders_and_survives_replays(spark, tmp_path):
    def summed(rows):
        return rows.groupBy("key").agg(F.sum("n").alias("n"))

    log = ChangeLog(spark, str(tmp_path), summed, every=4)
    assert log.read() is None
    for batch in range(11):
        for _ in range(2 if batch in (3, 7, 8) else 1):  # a batch may be written again, also one that merges
            before = log.read(before=batch)
            assert before is None or before.agg(F.sum("n")).first()[0] == sum(range(batch))
            log.write(spark.createDataFrame([(batch % 3, batch)], "key int, n long"), batch)
        assert len(log.folders()) <= 4
    assert {r.key: r.n for r in log.read().collect()} == {k: sum(b for b in range(11) if b % 3 == k) for k in range(3)}


def test_every_dropped_row_is_counted_in_its_batch(spark, topic, one_partition):
    rng = random.Random(3)
    for b in range(24):
        topic.add([message(20_000 * b + rng.randrange(20_000) - rng.choice([0, 0, 0, 70_000]), rng.randrange(5))
                   for _ in range(3)])
    finish(late.late_windows_job(spark, topic.stream(), topic.root))
    dropped = {r.window_start: (r.dropped_rows, r.dropped_units) for r in late.dropped_windows(spark, topic.root).collect()}
    closed = {r.window_start: (r["rows"], r.units) for r in spark.read.parquet(f"{topic.root}/windows").collect()}
    rows = ingest.decode_orders(topic.table()).groupBy(F.window(F.timestamp_millis("order_time_series"), "60 seconds").alias("w"))
    everything = {r.start: (r.n, r.units) for r in rows.agg(F.count("*").alias("n"), F.sum("num").alias("units"))
                  .select("w.start", "n", "units").collect()}
    assert dropped and set(dropped) <= set(everything)
    for start in set(closed) | set(dropped):
        parts = [x.get(start, (0, 0)) for x in (closed, dropped)]
        if start in closed:
            assert tuple(map(sum, zip(*parts))) == everything[start]
    assert len(spark.read.parquet(f"{topic.root}/greatest").select("batch_id").distinct().collect()) >= 24


def test_late_windows_job_reads_each_message_once(spark, topic):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(value):
        read.add(1)
        return value

    topic.add([message(1000 * i) for i in range(200)])
    messages = topic.stream().withColumn("value", counted("value"))
    finish(late.late_windows_job(spark, messages, topic.root))
    assert spark.read.parquet(f"{topic.root}/windows").agg(F.sum("rows")).first()[0] == 180
    assert read.value == 200


def test_replays_are_recognised_however_late(spark, topic):
    a, b, c = (message(i * HOUR, order_id=str(i)) for i in range(3))
    topic.add([a, b, a, " ", "{bad"])
    topic.add([message(200 * HOUR, order_id="late"), a + " ", "{bad"], partition=1)
    finish(*dedupe.first_copies_job(spark, topic.stream(), f"{topic.root}/job"))
    topic.add([a, c, b, b], partition=2)  # days later, after a restart, in another partition
    finish(*dedupe.first_copies_job(spark, topic.stream(), f"{topic.root}/job"))
    got = {r.value: (r.order_id, r.replays) for r in dedupe.distinct_orders(spark, f"{topic.root}/job").collect()}
    assert got == {a: ("0", 2), b: ("1", 2), c: ("2", 0), a + " ": ("0", 0), message(200 * HOUR, order_id="late"): ("late", 0)}
    per_batch = spark.read.parquet(f"{topic.root}/job/replays").groupBy("batch_id").agg(F.sum("replays").alias("n")).collect()
    assert sorted(r.n for r in per_batch) == [1, 3]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass").endswith("HDFSBackedStateStoreProvider")


def published(spark, job):
    return {(r.kv_key, r.field): r.value for r in publish.order_store(spark, job).read().collect()}


STORED = [("orders.total.units", None, "10"), ("orders.gender.units", "M", "5"), ("orders.user_ranking", "rich", "1.5"),
          ("orders.slot_gender.units", "8.1h", '{"M": "2.00", "F": 1}'), ("other", None, "kept")]


def test_order_job_publishes_to_the_store(spark, topic):
    store = spark.createDataFrame(STORED, "kv_key string, field string, value string")
    minute, job = 60_000, f"{topic.root}/job"
    topic.add([message(0, 2, 3000.0, user="edge"), message(1, 3, 3000.01, user="rich"), message(2, 1, 1.005, gender=None)])
    topic.add([message(2 * minute, 7, 9000.0, user="rich", brand="é")])
    for _ in range(2):  # a restart without new messages changes nothing
        finish(*publish.order_publish_job(spark, topic.stream(), job, store))
    first = {("orders.total.units", None): "16", ("orders.total.amount", None): "6001.02",
             ("orders.gender.units", "M"): "5", ("orders.gender.units", "F"): "5", ("orders.gender.amount", "F"): "6000.01",
             ("orders.goods_type.units", "food"): "6", ("orders.goods_type.amount", "food"): "6001.02",
             ("orders.brand.units", "b"): "6", ("orders.brand.amount", "b"): "6001.02",
             ("orders.user_ranking", "rich"): "3001.51", ("orders.latest_window.units", None): "60000:6",
             ("orders.slot_gender.units", "8.1h"): '{"F":6,"M":2,"null":1}', ("other", None): "kept"}
    assert published(spark, job) == first
    topic.add([message(3 * minute + 4000, 1)])  # closes minute 2 for the totals, not for the profile
    finish(*publish.order_publish_job(spark, topic.stream(), job, store))
    now = published(spark, job)
    assert now["orders.total.units", None] == "23" and now["orders.latest_window.units", None] == f"{3 * minute}:7"
    assert now["orders.user_ranking", "rich"] == "12001.51" and now["orders.brand.amount", "é"] == "9000.00"
    assert now["orders.slot_gender.units", "8.1h"] == first["orders.slot_gender.units", "8.1h"]


class FailingClient:
    """A stand-in for a live store that is down, made up for the test."""

    def set(self, key, value):
        raise ConnectionError("the store is down")

    hset = set_many = set

    def close(self):
        pass


def test_a_store_error_fails_the_batch_and_a_repeat_adds_nothing(spark, topic):
    store = spark.createDataFrame(STORED, "kv_key string, field string, value string")
    job = f"{topic.root}/job"
    topic.add([message(0, 2)])
    topic.add([message(600_000, 7)])
    with pytest.raises(Exception, match="the store is down|Job aborted|failed"):
        finish(*publish.order_publish_job(spark, topic.stream(), job, store, store_client=FailingClient))
    finish(*publish.order_publish_job(spark, topic.stream(), job, store))  # the batch runs again
    now = published(spark, job)
    assert now["orders.total.units", None] == "12" and now["orders.slot_gender.units", "8.1h"] == '{"F":3,"M":2}'


def test_each_sale_counts_once_on_its_day(spark, tmp_path, one_partition):
    midnight = datetime(2026, 11, 10, 16, tzinfo=timezone.utc)  # of the 11th, at UTC+8

    def at(minutes):
        return midnight + timedelta(minutes=minutes)

    # delivery_id, delivered_at, sale_id, ts, category, price: made up for the test
    batches = [
        [(1, at(-9), 1, at(-10), "phones", 1.005), (2, at(5), 2, at(-1), "phones", 2.0), (3, at(6), None, at(5), "phones", 9.0),
         (4, at(7), 3, None, "phones", 9.0), (5, at(8), 4, at(7), "Phones ", 4.0), (6, at(9), 8, at(8), "books", float("nan"))],
        [(7, at(20), 1, at(15), "books", 50.0),  # a replay that differs
         (8, at(21), 3, at(-20), "phones", 3.0),  # whole only now, and for a closed day
         (9, at(-2), 2, at(-3), "books", 2.5)],  # the earlier delivery of sale 2, which came later
        [(10, at(7), 5, at(6), "phones", 5.0), (11, at(7), 5, at(6), "phones", 6.0), (12, at(30), 4, at(7), None, 1.0)],
    ]
    schema = "delivery_id long, delivered_at timestamp, sale_id long, ts timestamp, category string, price double"

    def run(parts, root):
        assert day_close.closed_days(spark, f"{root}/job") is None
        for i, rows in enumerate(parts):  # each batch after a restart
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/in/b{i}")
            stream = spark.readStream.schema(schema).parquet(f"{root}/in/b*")
            finish(day_close.sales_day_close_job(spark, stream, f"{root}/job"))
        found = day_close.closed_days(spark, f"{root}/job").select(
            F.unix_millis("day_start").alias("day"), "category", "sales", "live_amount", "final_amount").collect()
        return sorted((r.day, r.category, r.sales, str(r.live_amount), str(r.final_amount)) for r in found)

    today = int(midnight.timestamp() * 1000)
    want = [(today - 24 * HOUR, "books", 1, "2.50", "2.50"), (today - 24 * HOUR, "phones", 2, "1.01", "4.01"),
            (today, "Phones ", 1, "4.00", "4.00"), (today, "phones", 1, "5.00", "5.00")]
    assert run(batches, str(tmp_path / "a")) == want
    reasons = day_close.rejected_deliveries(spark, str(tmp_path / "a" / "job")).collect()
    assert sorted((r.delivery_id, r.reason) for r in reasons) == [
        (3, "sale_id is missing"), (4, "ts is missing"), (6, "price is out of range"), (12, "category is missing")]
    assert run([[row for rows in reversed(batches) for row in rows]], str(tmp_path / "b")) == want


def test_a_batch_of_many_files_is_decoded_into_one(spark, topic, one_partition):
    """The windows then see the micro-batches of the topic, so no row is late for another file of its own batch."""
    minute = 60_000
    for at in (9, 0, 5, 2):  # one micro-batch, as its files are read together
        topic.add([message(at * minute)])
    topic.add([message(20 * minute)])
    stream = topic_source(spark, path=f"{topic.root}/in/b*/*.parquet", files_per_trigger=4)
    finish(*metrics.order_metrics_job(spark, stream, f"{topic.root}/job"))
    decoded = spark.read.parquet(f"{topic.root}/job/decoded")
    assert decoded.select(F.input_file_name()).distinct().count() == 2
    windows = spark.read.parquet(f"{topic.root}/job/windows").filter("dimension = 'brand'")
    assert sorted(r.ms for r in windows.select((F.unix_millis("window_start") / minute).cast("int").alias("ms")).collect()) == [0, 2, 5, 9]


def test_sales_need_no_state_per_key_in_python(spark, tmp_path):
    schema = "delivery_id long, delivered_at timestamp, sale_id long, ts timestamp, category string, price double"
    spark.range(100).selectExpr("id AS delivery_id", "timestamp_seconds(id) AS delivered_at", "id % 50 AS sale_id",
                                "timestamp_seconds(id) AS ts", "'books' AS category", "1.5D AS price").write.parquet(f"{tmp_path}/in")
    query = day_close.sales_day_close_job(spark, spark.readStream.schema(schema).parquet(f"{tmp_path}/in"), f"{tmp_path}/job")
    finish(query)
    assert not query.lastProgress["stateOperators"]
    assert [(r.sales, str(r.final_amount)) for r in day_close.closed_days(spark, f"{tmp_path}/job").collect()] == [(50, "75.00")]

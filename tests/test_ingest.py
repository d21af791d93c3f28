"""Message decoding: every message gets exactly one outcome; typed fields are checked."""

from pyspark.sql import functions as F

from shoptally.operators import ingest
from shoptally.plans import ingest as plans
from shoptally.sources.schemas import ORDER_COLUMNS
from shoptally.sources.tables import read_table

FULL = ('"orderId":"1","userName":"n","orderTimeSeries":1000,"totalPrice":5.5')
# Made-up messages covering each decoding rule.
CASES = [
    ("   \t\n", "blank"),
    ("　", "blank"),
    ("", "blank"),
    (None, "blank"),
    ('{"num":', "malformed"),
    ("null", "malformed"),
    ('[{"num":1}]', "malformed"),
    ('"text"', "malformed"),
    ("{}", "missing_field"),
    ('{"NUM":1,' + FULL + "}", "missing_field"),
    ('{"num":null,' + FULL + "}", "missing_field"),
    ('{"num":"2",' + FULL + ',"extra":30}', "accepted"),
    ("{'num':1," + FULL + "}", "accepted"),
    ('{num:1,' + FULL + "}", "accepted"),
    ('{"num":2.0,' + FULL + "}", "accepted"),
    ('{"num":2.5,' + FULL + "}", "bad_value"),
    ('{"num":true,' + FULL + "}", "bad_value"),
    ('{"num":1,"phone":"12a",' + FULL + "}", "bad_value"),
    ('{"num":1,' + FULL + "} trailing", "accepted"),
]


def messages(spark, values):
    return spark.createDataFrame([("orders", 0, i, None, v) for i, v in enumerate(values)],
                                 "topic string, partition int, offset long, timestamp timestamp, value string")


def test_outcomes(spark):
    got = ingest.classify_orders(messages(spark, [v for v, _ in CASES])).orderBy("offset").collect()
    assert [r.outcome for r in got] == [o for _, o in CASES]
    whole = [r for r in got if r.value and r.value.startswith('{"num":2.0')][0]
    assert whole.num == 2 and whole.total_price == 5.5 and whole.order_time_series == 1000


def test_age_number_kept_as_text(spark):
    value = '{"userId":"u","age":30,"registerLabel":1,"registerTimeSeries":5}'
    row = ingest.decode_users(messages(spark, [value])).first()
    assert row.age == "30" and row.register_label == 1


def test_every_message_lands_once(spark, sf_dir):
    raw = read_table(spark, sf_dir, "order_messages")
    total = raw.count()
    accepted = ingest.decode_orders(raw).count()
    blank = raw.count() - ingest.drop_blank(raw).count()
    rejected = ingest.split_malformed(raw).count()
    assert accepted + blank + rejected == total
    report = plans.message_reject_report(spark, sf_dir)
    per_topic = {r.topic: r.n for r in report.groupBy("topic").agg(F.sum("messages").alias("n")).collect()}
    assert per_topic["orders"] == total


def test_publish_round_trip(spark, sf_dir):
    orders = read_table(spark, sf_dir, "order_events")
    counted = orders.filter(F.col("order_time_series").isNotNull() & F.col("num").isNotNull()
                            & F.col("total_price").isNotNull())
    back = plans.publish_json(spark, sf_dir)
    assert back.select(*ORDER_COLUMNS).exceptAll(counted.select(*ORDER_COLUMNS)).count() == 0
    assert counted.select(*ORDER_COLUMNS).exceptAll(back).count() == 0


def test_dedupe_keeps_first_copy(spark):
    values = ['{"num":1,' + FULL + "}", '{"num":1,' + FULL + "}", '{"num": 1,' + FULL + "}"]
    got = ingest.dedupe_replayed_orders_messages(messages(spark, values)).orderBy("offset").collect()
    assert [(r.offset, r.replays) for r in got] == [(0, 1), (2, 0)]


def test_each_field_is_converted_once(spark):
    messages = spark.createDataFrame([(0, 0, "{}")], "partition int, offset long, value string")
    before = spark.conf.get("spark.sql.debug.maxToStringFields")
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        plan = ingest.decode_orders(messages)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.debug.maxToStringFields", before)
    assert plan.count("from_json") == 1
    assert 0 < plan.count("decimal(38,10)") <= 30  # three whole numbers, each tried in two ways

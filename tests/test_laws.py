"""Laws that hold whatever the data: dimensions add up, partitioning does not matter,
and every batch job copes with nulls, repeated rows and repeated keys."""

import inspect

import pytest
from pyspark.sql import functions as F

from shoptally.operators import sales
from shoptally.plans import dashboard, keyed, orders, quality, registrations
from shoptally.plans import totals as total_plans
from shoptally.sources.tables import read_table

from .conftest import rows_of


def test_dimensions_add_up_to_total(spark, odd_dir):
    all_dims = sales.sales_by_all_dimensions(read_table(spark, odd_dir, "order_events"))
    sums = {r.dimension: (r.u, r.a) for r in all_dims.groupBy("dimension")
            .agg(F.sum("units").alias("u"), F.sum("amount").alias("a")).collect()}
    assert len(set(sums.values())) == 1
    reconciliation = total_plans.dimension_reconciliation(spark, odd_dir)
    assert reconciliation.filter(F.col("mismatched_windows") > 0).count() == 0


def test_two_step_snapshot_refresh_equals_one_step(spark, sf_dir):
    two_steps = rows_of(total_plans.totals_snapshot_refresh(spark, sf_dir).collect())
    one_step = rows_of(total_plans.accumulate_totals(spark, sf_dir).collect())
    assert two_steps == one_step


ZONE_JOBS = [orders.slot_units_by_gender, orders.hourly_sales_by_goods_type, orders.daily_unique_buyers,
             orders.backfill_order_windows, quality.validate_registrations, quality.validate_date_order,
             quality.validate_identity_fields, keyed.daily_unique_visitors_exact, keyed.active_as_of,
             dashboard.goods_type_day_to_date, dashboard.dashboard_report_line]


def _as_instants(df):
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "timestamp" else F.col(f.name)
            for f in df.schema.fields]
    return rows_of(df.select(*cols).collect())


@pytest.mark.parametrize("job", ZONE_JOBS, ids=[j.__name__ for j in ZONE_JOBS])
def test_results_do_not_depend_on_session_zone(spark, odd_dir, job):
    utc = _as_instants(job(spark, odd_dir))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        elsewhere = _as_instants(job(spark, odd_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == elsewhere


def test_hours_and_totals_equal_sums_of_minutes(spark, odd_dir):
    from shoptally.functions.time import local_hour_start
    from shoptally.operators.dimensions import project_order_dimension
    events = read_table(spark, odd_dir, "order_events")
    minutes = sales.window_sales(project_order_dimension(events, "goods_type"))
    by_hour = (minutes.groupBy(local_hour_start("window_start").alias("hour_start"), F.col("member").alias("goods_type"))
               .agg(F.sum("units").alias("units"), F.sum("amount").alias("amount")))
    assert rows_of(by_hour.collect()) == rows_of(sales.hourly_sales(events, "goods_type").collect())
    overall = sales.window_sales(project_order_dimension(events)).agg(F.sum("units"), F.sum("amount")).first()
    total = sales.sales_by(events).first()
    assert (overall[0], overall[1]) == (total.units, total.amount)


def test_published_totals_survive_a_replayed_batch(spark, sf_dir):
    from shoptally.plans import totals
    from shoptally.sources.tables import read_table
    rows = {(r.kv_key, r.field): r for r in totals.kv_store_publish_round_trip(spark, sf_dir).collect()}
    stored = {(r.kv_key, r.field) for r in read_table(spark, sf_dir, "kv_store").collect()}
    assert stored <= set(rows)
    assert all(r.published is not None and r.published == r.replayed for r in rows.values())
    scalars = {(r.kv_key, None): r.value for r in totals.kv_scalar_sink(spark, sf_dir).collect()}
    hashes = {(r.kv_key, r.field): r.value for r in totals.kv_hash_sink(spark, sf_dir).collect()}
    profiles = {("orders.slot_gender.units", r.slot): r.profile for r in totals.merge_count_maps(spark, sf_dir).collect()}
    for key, value in {**scalars, **hashes, **profiles}.items():
        assert rows[key].published == value, key

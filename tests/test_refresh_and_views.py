"""Scheduled refresh timer, full-refresh loads and SQL views over staging."""

from __future__ import annotations

import time

from duck import assert_same, bag
from tillroll import jobs
from tillroll.operators import changes_sql
from tillroll.plans import marts, staging
from tillroll.sources import landing
from tillroll.sources.store import TableStore
from tillroll.sources.tables import load_raw, read_table
from tillroll.streaming import refresh


def test_timer_stream_ticks_and_converges(spark, sf001, tmp_path):
    raw = load_raw(spark, sf001)
    store = TableStore(spark, str(tmp_path / "lake"))
    marts.write_fact(store, marts.fact_orders(raw.order_items, raw.orders))
    query = refresh.start_scheduled_refresh(store, lambda: read_table(spark, sf001, "order_item_changes"),
                                            lambda: raw.orders, str(tmp_path / "ckpt"), interval="1 second")
    deadline = time.time() + 240
    while time.time() < deadline:
        if len([c for c in store.commits("fact_orders") if "batch_id" in c.meta]) >= 2:
            break
        time.sleep(1)
    query.stop()
    assert len([c for c in store.commits("fact_orders") if "batch_id" in c.meta]) >= 2
    assert_same(marts.read_fact(store), sf001, changes_sql.MERGE_FACT_ORDERS_SQL)


def test_full_refresh_is_idempotent(spark, sf001, tmp_path):
    store = TableStore(spark, str(tmp_path))
    lines = read_table(spark, sf001, "landing_lines")
    landing.full_refresh(store, lines)
    first = bag(store.read("raw_orders").collect())
    versions = landing.full_refresh(store, lines)
    assert versions["raw_orders"] == 2 and bag(store.read("raw_orders").collect()) == first


def test_staging_views_answer_sql(spark, sf001):
    names = staging.register_views(load_raw(spark, sf001), prefix="t_")
    assert "t_stg_orders" in names
    n = spark.sql("SELECT COUNT(*) FROM t_stg_order_items i JOIN t_stg_orders o ON i.order_id = o.order_id").first()[0]
    assert n == load_raw(spark, sf001).order_items.join(load_raw(spark, sf001).orders, "order_id").count()


def test_repeated_tick_rewrites_nothing(spark, sf0001):
    """The second tick finds the values of the first one, so its version is made of the same files."""
    jobs.scheduled_refresh_fact(spark, sf0001)
    *_, start, first, second = jobs.job_store(spark, sf0001, "scheduled_refresh_fact").commits("fact_orders")
    assert first.folders != start.folders
    assert second.folders == first.folders

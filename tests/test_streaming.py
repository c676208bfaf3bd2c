"""Streams: results equal the batch semantics whatever the batch split, after restarts and replays."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from duck import assert_same, bag, run_sql
from tillroll import jobs
from tillroll.operators import changes_sql
from tillroll.schemas import ORDER_ITEMS, ORDERS
from tillroll.sources import landing
from tillroll.sources.store import TableStore
from tillroll.sources.tables import load_raw, read_table, table_path
from tillroll.streaming import  daily_revenue, ingest, monthly_revenue


def split_feed(spark, path: str, parts: int, folder: str, by: str | None = None) -> list[str]:
    """Write a table as ``parts`` files: random rows per file, or ranges of column ``by`` in order."""
    df = spark.read.parquet(path)
    staged = f"{folder}/staged"
    if by is None:
        df.withColumn("_r", F.rand(7)).repartition(parts, "_r").drop("_r").write.parquet(staged)
    else:
        df.repartitionByRange(parts, by).sortWithinPartitions(by).write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    return [f"{staged}/{f}" for f in files]


def arrive(files: list[str], inbox: str) -> None:
    os.makedirs(inbox, exist_ok=True)
    for f in files:
        shutil.copy(f, inbox)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="stream-", dir="/tmp")


def test_daily_stream_split_equals_whole(spark, sf001, scratch):
    store = TableStore(spark, f"{scratch}/lake")
    files = split_feed(spark, table_path(sf001, "order_item_changes"), 5, scratch)
    arrive(files, f"{scratch}/inbox")
    daily_revenue.start(store, f"{scratch}/inbox", f"{scratch}/ckpt", max_files_per_trigger=1).awaitTermination()
    assert_same(daily_revenue.DAILY.read(store), sf001, changes_sql.STREAM_DAILY_REVENUE_SQL)


def test_ingest_stream_lines_of_a_file_in_several_batches(spark, sf001, scratch):
    store = TableStore(spark, f"{scratch}/lake")
    files = split_feed(spark, table_path(sf001, "landing_lines"), 4, scratch)
    for run in (files[:1], files[1:]):  # each run loads what there is, with bad lines and headers still to come
        arrive(run, f"{scratch}/inbox")
        ingest.start(store, f"{scratch}/inbox", f"{scratch}/ckpt", max_files_per_trigger=2).awaitTermination()
        ingest.load_new_lines(store)
        ingest.load_new_lines(store)  # without new lines, nothing is loaded twice
        lines = spark.read.parquet(f"{scratch}/inbox")
        expected = landing.load_dataset(lines, "order_items")
        assert bag(ingest.read_raw(store).collect()) == bag(expected.rows.collect())
        assert bag(ingest.read_rejected(store).collect()) == bag(expected.rejected.collect())


@pytest.mark.parametrize("crash_at", [ingest.LINES, ingest.RAW, ingest.REJECTED])
def test_ingest_completes_after_a_crash(spark, sf0001, scratch, monkeypatch, crash_at):
    lines = read_table(spark, sf0001, "landing_lines")
    files = sorted(r.file_path for r in lines.select("file_path").distinct().collect())
    first, second = lines.where(F.col("file_path").isin(files[::2])), lines.where(F.col("file_path").isin(files[1::2]))
    publish = TableStore.publish

    def crash(self, name, *args, **kwargs):
        if name == crash_at:
            raise OSError("stopped here by the test")
        return publish(self, name, *args, **kwargs)

    monkeypatch.setattr(TableStore, "publish", crash)
    store = TableStore(spark, f"{scratch}/lake")
    with pytest.raises(OSError):
        ingest.apply_batch(store, first, 0)
        ingest.load_new_lines(store)
    monkeypatch.setattr(TableStore, "publish", publish)
    store = TableStore(spark, f"{scratch}/lake")
    ingest.apply_batch(store, first, 0)  # Spark delivers a batch again that it doesn't know to be done
    ingest.apply_batch(store, second, 1)
    ingest.load_new_lines(store)
    expected = landing.load_dataset(lines, "order_items")
    assert bag(ingest.read_raw(store).collect()) == bag(expected.rows.collect())
    assert bag(ingest.read_rejected(store).collect()) == bag(expected.rejected.collect())


def test_orders_that_come_after_their_lines(spark, sf0001, scratch):
    """Two runs, with some orders arriving for the second one, end like one run over everything."""
    for name in ("order_items", "customers", "products", "order_item_changes"):
        shutil.copy(f"{sf0001}/{name}.parquet", scratch)
    orders = spark.read.parquet(f"{sf0001}/shop_orders.parquet")
    orders.where("order_id % 7 <> 0").coalesce(1).write.parquet(f"{scratch}/shop_orders.parquet")
    for job in (jobs.stream_upsert_fact, jobs.stream_monthly_revenue):
        job(spark, scratch)
    orders.where("order_id % 7 = 0").coalesce(1).write.mode("append").parquet(f"{scratch}/shop_orders.parquet")
    assert_same(jobs.stream_upsert_fact(spark, scratch), sf0001, changes_sql.STREAM_UPSERT_FACT_SQL)
    once = bag(jobs.stream_upsert_fact(spark, scratch).collect())
    assert once == bag(jobs.stream_upsert_fact(spark, sf0001).collect())
    again, fresh = jobs.stream_monthly_revenue(spark, scratch), jobs.stream_monthly_revenue(spark, sf0001)
    assert bag(again.drop("orders_estimate").collect()) == bag(fresh.drop("orders_estimate").collect())


MONTHLY_NEW_REVENUE_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_item_changes WHERE op = 'I'),
o AS (SELECT DISTINCT ON (order_id) order_id, order_date FROM shop_orders WHERE order_id IS NOT NULL)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(SUM(line_total) AS DOUBLE) AS new_revenue,
       COUNT(DISTINCT d.order_id) AS orders, COUNT(*) AS new_lines
FROM d JOIN o USING (order_id) GROUP BY 1"""


def test_monthly_stream_split(spark, sf001, scratch):
    raw = load_raw(spark, sf001)
    store = TableStore(spark, f"{scratch}/lake")
    files = split_feed(spark, table_path(sf001, "order_item_changes"), 3, scratch, by="change_seq")
    for f in reversed(files):  # the newest changes land first; each run resumes the checkpoint
        arrive([f], f"{scratch}/inbox")
        monthly_revenue.start(store, f"{scratch}/inbox", raw.orders, f"{scratch}/ckpt").awaitTermination()
    got = {r.month: r for r in monthly_revenue.MONTHLY.read(store).collect()}
    _, expected = run_sql(sf001, MONTHLY_NEW_REVENUE_SQL)
    assert set(got) == {e[0] for e in expected}
    for month, revenue, orders, lines in expected:
        assert got[month].new_revenue == pytest.approx(revenue)
        assert got[month].new_lines == lines
        assert abs(got[month].orders_estimate - orders) <= max(1, 0.03 * orders)

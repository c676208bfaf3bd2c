"""Duplicate customers, seasonal forecasts, active customers, late orders, best sellers and the overview report.

Names, addresses and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import D, day, write_tables
from test_streaming import arrive, split_feed
from tillroll import jobs
from tillroll.plans import activity, cube, forecast, late_orders, marts, scores, seasonal
from tillroll.sources.store import TableStore
from tillroll.sources.tables import load_raw, read_table, table_path
from tillroll.streaming import best_sellers

CUSTOMERS = "customer_id long, first_name string, last_name string, email string, city string, country string"


def one_error_apart(a, b):
    """Whether two names are equal after adding, removing, replacing or swapping one character."""
    edits = {b}
    for i in range(len(b) + 1):
        edits |= {b[:i] + b[i + 1:], b[:i] + b[i + 1:i + 2] + b[i:i + 1] + b[i + 2:]}
        edits |= {b[:i] + c + b[i + k:] for c in set(a) for k in (0, 1)}
    return a in edits


def same_persons(rows):
    """Person of each id, comparing all pairs of rows."""
    clean = lambda x: None if x is None else x.strip().lower()
    group = {r[0]: {r[0]} for r in rows if r[0] is not None}
    for i, a in enumerate(rows):
        for b in rows[:i]:
            if a[0] is None or b[0] is None:
                continue
            email = a[3] is not None and b[3] is not None and clean(a[3]) == clean(b[3])
            place = None not in (*a[1:3], *a[4:], *b[1:3], *b[4:]) and [clean(x) for x in a[4:]] == [clean(x) for x in b[4:]]
            if email or (place and one_error_apart(*(f"{clean(r[1])} {clean(r[2])}" for r in (a, b)))):
                merged = group[a[0]] | group[b[0]]
                for member in merged:
                    group[member] = merged
    return {k: (min(g), len(g)) for k, g in group.items()}


def months(n, start=dt.date(2022, 1, 1)):
    return [dt.date(start.year + (start.month - 1 + i) // 12, (start.month - 1 + i) % 12 + 1, 1) for i in range(n)]


HISTORY = "category string, month date, revenue double"


def test_a_repeated_year_is_continued(spark):
    year = [75.0, 100.0, 100.0, 90.0, 100.0, 130.0, 100.0, 100.0, 80.0, 110.0, 140.0, 160.0]
    rows = [(f"{n} months", m, year[i % 12]) for n in (24, 31, 60) for i, m in enumerate(months(n))]
    rows += [("short", m, 1.0) for m in months(23)] + [("gone", m, 0.0) for m in months(30)] + [(None, m, 5.0) for m in months(24)]
    rows += [("gaps", m, 10.0) for i, m in enumerate(months(40)) if i % 12 == 0]
    found = defaultdict(list)
    for r in seasonal.forecast_seasonal(spark.createDataFrame(rows, HISTORY), periods=14).orderBy("month").collect():
        assert r.lower_revenue <= r.predicted_revenue <= r.upper_revenue
        found[r.category].append(r)
    assert set(found) == {"24 months", "31 months", "60 months", "gone", "gaps", None}
    for n in (24, 31, 60):
        assert [r.month for r in found[f"{n} months"]] == months(n + 14)[n:]
        assert [r.predicted_revenue for r in found[f"{n} months"]] == pytest.approx([year[i % 12] for i in range(n, n + 14)], rel=0.05)
    assert all(r.predicted_revenue == 0 for r in found["gone"])


def test_season_beats_the_straight_line(spark, sf001):
    """Every month of the last year is forecast from the months before it."""
    known = defaultdict(dict)
    for r in forecast.category_history(jobs.star_rows(jobs._star(spark, sf001))).where("category is not null").collect():
        known[r.category][r.month] = r.revenue
    rows, actual = [], {}
    for category, revenue in known.items():
        for back in range(1, 13) if len(revenue) >= 36 else ():
            past = sorted(revenue)[:-back]
            rows += [(f"{category} {back}", m, revenue[m]) for m in past]
            actual[f"{category} {back}"] = revenue[sorted(revenue)[-back]]
    history = spark.createDataFrame(rows, HISTORY)
    line = {r.category: r.predicted_revenue for r in forecast.forecast(forecast.fit_trend(history, group="category"), 1, group="category").collect()}
    curve = {r.category: r for r in seasonal.forecast_seasonal(history, 1).collect()}
    assert sum(abs(curve[k].predicted_revenue - y) for k, y in actual.items()) < 0.8 * sum(abs(line[k] - y) for k, y in actual.items())
    assert sum(curve[k].lower_revenue <= y <= curve[k].upper_revenue for k, y in actual.items()) > 0.7 * len(actual)


def test_active_customers_of_any_range(spark, data_root):
    source = f"{data_root}/odd"
    raw = load_raw(spark, source)
    bought = defaultdict(set)
    for r in marts.fact_orders(raw.order_items, raw.orders).where("order_date is not null and customer_id is not null").select("order_date", "customer_id").distinct().collect():
        bought[r.order_date].add(r.customer_id)
    count = lambda last, n: len(set().union(*(bought.get(last - dt.timedelta(k), ()) for k in range(n))))
    rows = jobs.rolling_active_customers(spark, source).collect()
    assert [r.day for r in rows] == [min(bought) + dt.timedelta(k) for k in range((max(bought) - min(bought)).days + 1)]
    for r in rows:
        for n, estimate in ((7, r.active_7), (30, r.active_30), (365, r.active_365)):
            exact = count(r.day, n)
            assert abs(estimate - exact) <= max(1, 0.05 * exact) and (estimate == 0) == (exact == 0)
    daily = jobs.job_store(spark, source, jobs.MARTS).read("daily_customers")
    last = rows[-1].day
    assert activity.active_between(daily, last - dt.timedelta(99), last).first().active == pytest.approx(count(last, 100), rel=0.05)
    assert activity.active_between(daily, dt.date(1999, 1, 1), dt.date(1999, 2, 1)).first().active == 0
    assert activity.rolling_active_customers(daily.limit(0)).count() == 0


def test_late_orders(spark):
    at = lambda hours: dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hours)
    rows = [(100 * i + j, at(i + j * 10), i, s) for i in range(40) for j, s in enumerate(["Pending", " shipped", "Delivered"])]
    rows += [(9_000, at(0), 90, "pending"), (9_001, at(5), 90, "PENDING "), (9_002, at(70), 90, "shipped"), (9_003, at(60), 90, "delivered"), (9_003, at(60), 90, "delivered")]
    rows += [(9_100, at(20), 91, "Shipped"), (9_200, at(0), 92, None), (9_201, at(0), 92, "lost"), (9_300, at(99), 93, "delivered")]
    found = late_orders.late_orders(spark.createDataFrame(rows, "change_id long, changed_at timestamp, order_id long, status string"))
    got = sorted((r.change_id, r.status, r.left_at is None, r.hours, r.usual_hours) for r in found.collect())
    # A change stamped before an earlier one takes effect with it; a status that no order has left says nothing.
    assert got == [(9_000, "pending", False, 70.0, 10.0), (9_100, "shipped", True, 79.0, 10.0)]


def test_best_sellers_in_several_runs(spark, sf001, tmp_path):
    changes = read_table(spark, sf001, "order_item_changes").where("op = 'I' and product_id is not null and quantity > 0").dropDuplicates(["change_seq"])
    exact = {(r.month, r.product_id): r.n for r in changes.groupBy(F.trunc("changed_at", "month").alias("month"), "product_id").agg(F.sum("quantity").alias("n")).collect()}
    totals = Counter()
    for (month, _), n in exact.items():
        totals[month] += n
    files = split_feed(spark, table_path(sf001, "order_item_changes"), 4, str(tmp_path))
    store, share = TableStore(spark, f"{tmp_path}/lake"), 0.04
    for part in (files[:3], files[3:]):
        arrive(part, f"{tmp_path}/inbox")
        best_sellers.start(store, f"{tmp_path}/inbox", f"{tmp_path}/ckpt", share=share, max_files_per_trigger=2).awaitTermination()
    found = {(r.month, r.product_id): r.units_estimate for r in best_sellers.best_sellers(store, share).collect()}
    assert found and all(k in found for k, n in exact.items() if n >= share * totals[k[0]])
    for key, estimate in found.items():
        assert exact[key] >= 0.9 * share * totals[key[0]] and abs(estimate - exact[key]) <= 0.1 * share * totals[key[0]]


def test_counters_are_few_and_near(spark):
    rng = random.Random(3)
    month, kept, exact = day("2025-01-01"), [], Counter()
    for _ in range(6):
        batch = Counter(min(int(rng.paretovariate(0.9)), 500) for _ in range(2_000))
        exact += batch
        rows = [*kept, *((month, p, n) for p, n in batch.items()), (month, None, batch.total())]
        kept = [tuple(r) for r in best_sellers.merged(spark.createDataFrame(rows, "month date, product_id long, units long"), 50).collect()]
        counts = {p: n for _, p, n in kept}
        assert len(counts) <= 51 and counts.pop(None) == exact.total()
        assert all(0 <= n - counts.get(p, 0) <= exact.total() / 50 for p, n in exact.items())


@pytest.mark.parametrize("n", [0, 1, 4, 997])
def test_scores_of_few_and_tied_customers(spark, n):
    rng = random.Random(n)
    rows = [(i, day("2025-01-01") + dt.timedelta(rng.randrange(9)), rng.randrange(1, 4), D(rng.randrange(100_000)) / 100) for i in range(n)]
    found = scores.rfm_scores(spark.createDataFrame(rows, "customer_id long, last_order_date date, order_count long, net decimal(28,2)"))
    score = lambda k, own: 1 + 5 * sum(r[k] < own for r in rows) // n
    assert {r.customer_id: (r.recency_score, r.frequency_score, r.monetary_score) for r in found.collect()} == {r[0]: tuple(score(k, r[k]) for k in (1, 2, 3)) for r in rows}


def test_overview_as_text(spark, tmp_path):
    folder = write_tables(
        tmp_path / "raw", customers=[(1, "Ada", "Lane", "ada@example.com", None, "Rome", "Italy", day("2022-05-01"))],
        products=[(10, "A lamp with a very long name", "Home", "Brisa", D("49.99"), 5), (11, "Desk", None, "Okavo", D("150.00"), 30)],
        shop_orders=[(100, 1, day("2024-01-10"), "on hold", "PayPal"), (101, 1, None, None, "PayPal")],
        order_items=[(1000, 100, 10, 2, D("49.99"), D("0.00"), D("1234.50")), (1001, 101, 11, 1, D("150.00"), None, D("-20.00")), (1002, 101, 12, 1, None, None, None)])
    rows = {(r.section, r.label): r.value for r in jobs.overview_report(spark, folder, out_dir=str(tmp_path / "out")).collect()}
    assert rows == {
        ("kpi", "Total Revenue"): "$1,214.50", ("kpi", "Total Orders"): "2", ("kpi", "Total Customers"): "1", ("kpi", "Total Products"): "3", ("kpi", "Avg Order Value"): "$607.25",
        ("monthly revenue", "Jan 2024"): "$1,234.50", ("monthly revenue", "—"): "$-20.00", ("monthly orders", "Jan 2024"): "1", ("monthly orders", "—"): "1",
        ("category revenue", "Home"): "$1,234.50", ("category revenue", "—"): "$-20.00", ("order status", "on hold"): "1", ("order status", "—"): "2"}
    table = lambda name: spark.read.option("header", True).csv(str(tmp_path / "out" / name))
    assert ("100", "Ada Lane", "A lamp with a very lon", "Home", "$1,234.50", "On Hold") in [tuple(r) for r in table("recent_orders").collect()]
    assert {"Order ID", "Net Sales", "Payment", "BRAND"} < set(table("all_orders").columns) and "PRODUCT_PRICE" not in table("all_orders").columns


def test_second_refresh_changes_nothing(spark, sf0001):
    first = sorted(map(str, jobs.run_incremental_elt(spark, sf0001).collect()))
    store = jobs.job_store(spark, sf0001, "incremental_elt")
    audit = store.read("load_audit").collect()
    assert sorted(map(str, jobs.run_incremental_elt(spark, sf0001).collect())) == first
    assert store.read("load_audit").collect() == audit and len(audit) == 3


def test_cube_counts_keys_without_multiplying_lines(spark):
    """Orders and customers with lines in several combinations count once in each subset; batches of two rows part them."""
    rng = random.Random(5)
    some = lambda *values: rng.choice([None, *values])
    lines = [(some(day("2024-01-05"), day("2024-02-01")), some("Toys", "Books"), some("DE", "FR"), some("PayPal"), some(*range(9)), some(*range(5)), 1, D("2.50"))
             for _ in range(200)]
    rows = spark.createDataFrame(lines, "order_date date, category string, country string, payment_method string, order_id long, customer_id long, "
                                        "quantity int, net_sales decimal(10,2)")
    wanted = defaultdict(lambda: (set(), set(), []))
    for date, *values, order, customer, _, _ in lines:
        values = [date and date.replace(day=1), *values]
        for subset in range(16):
            names = ",".join(d for i, d in enumerate(cube.DIMENSIONS) if subset >> i & 1)
            orders, customers, all_lines = wanted[names, *(v if subset >> i & 1 else None for i, v in enumerate(values))]
            orders.add(order)
            customers.add(customer)
            all_lines.append(1)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "2")
    try:
        found = cube.sales_cube(rows)
        counted = {tuple(r)[:5]: tuple(r)[5:] for r in found.collect()}
    finally:
        spark.conf.set(setting, before)
    assert counted == {k: (len(o - {None}), len(c - {None}), len(n), 2.5 * len(n)) for k, (o, c, n) in wanted.items()}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [step for step in plan.splitlines() if "Expand" in step and ("order_id" in step or "customer_id" in step)]


def test_late_orders_deal_changes_by_order_alone(spark, sf0001):
    late = late_orders.late_orders(read_table(spark, sf0001, "order_status_changes"))
    dealt = [step for step in late._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning(order_id" in step]
    assert dealt and not [step for step in dealt if "change_id" in step.partition("hashpartitioning(")[2].partition(")")[0]]

"""Rows that a change surely leaves as they are take no part in its joins."""

from __future__ import annotations

from pyspark.sql import functions as F
from tillroll.plans import incremental

FACT = ("order_item_id long, order_id long, order_date date, customer_id long, product_id long, quantity int, unit_price decimal(10,2), "
        "discount_percent decimal(5,2), line_total decimal(10,2), status string, payment_method string, gross_sales decimal(21,2), net_sales decimal(10,2)")


def test_current_lines_join_only_lines_that_may_have_changed(spark):
    """A line without a key is kept, even if the feed has a change without one."""
    lines = spark.range(300).selectExpr("nullif(id, 299) as order_item_id", "id as order_id", "1L as product_id", "1 as quantity",
                                        "2.00BD as unit_price", "0.00BD as discount_percent", "2.00BD as line_total")
    feed = lines.where("order_id in (5, 6, 299)").selectExpr(
        "*", "order_id as change_seq", "if(order_id = 5, 'D', 'U') as op", "timestamp'2024-01-01' as changed_at").withColumn("quantity", F.lit(7))
    now = incremental.current_lines(lines, feed)
    assert "_may_match" in now._jdf.queryExecution().analyzed().toString()
    rows = [(r.order_item_id, r.quantity) for r in now.collect()]
    assert len(rows) == 300 and (None, 1) in rows and (6, 7) in rows and 5 not in dict(rows)

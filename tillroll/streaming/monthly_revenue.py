"""Streaming monthly revenue of newly inserted order lines, by order month.

Every line counts in the month of its order, however late it arrives. Lines whose order is
missing wait until it comes. Distinct orders are estimated with a HyperLogLog++ sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.calendar import month_start
from tillroll.schemas import ORDER_ITEM_CHANGES
from tillroll.sources.store import TableStore
from tillroll.streaming.common import applied, run_stream
from tillroll.streaming.new_lines import Totals, apply_batch

MONTHLY = Totals(
    table="monthly_new_revenue", period="month", date="order_date", start=month_start,
    measures={
        "new_revenue": "cast(sum(line_total) as double)",
        "orders_estimate": "approx_count_distinct(order_id, 0.01)",
        "new_lines": "count(*)",
    })


WAITING = "lines_waiting_for_their_order"


def _one_order(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", "order_date").where("order_id is not null").dropDuplicates(["order_id"])


def start(store: TableStore, changes_path: str, orders: DataFrame, checkpoint_dir: str, **options) -> StreamingQuery:
    order_ids = orders.select("order_id")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        inserted = batch.where("op = 'I'")
        if not applied(store, WAITING, MONTHLY.table, batch_id):
            waiting = inserted.join(order_ids, "order_id", "left_anti").select("change_seq", "order_id", "line_total")
            store.publish(WAITING, waiting, append=True, stream=(MONTHLY.table, batch_id))
        apply_batch(store, MONTHLY, inserted.join(_one_order(orders), "order_id"), batch_id)

    return run_stream(store.spark, changes_path, ORDER_ITEM_CHANGES, each_batch, checkpoint_dir, **options)


def settle_late_orders(store: TableStore, orders: DataFrame) -> None:
    """Count the lines whose order has come since they were read (call at the end of each run)."""
    if not store.exists(WAITING):
        return
    waiting = store.read(WAITING)
    found = waiting.join(_one_order(orders), "order_id")
    if not found.isEmpty():
        apply_batch(store, MONTHLY, found, None)
        store.publish(WAITING, waiting.join(orders.select("order_id"), "order_id", "left_anti").select(*waiting.columns))

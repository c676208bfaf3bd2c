"""Streaming daily totals of newly inserted order lines by change day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.schemas import ORDER_ITEM_CHANGES
from tillroll.sources.store import TableStore
from tillroll.streaming.common import run_stream
from tillroll.streaming.new_lines import Totals, apply_batch

DAILY = Totals(
    table="daily_new_lines", period="change_day", date="change_day", start=F.col,
    measures={
        "new_lines": "count(distinct change_seq)",
        "new_orders": "count(distinct order_id)",
        "new_revenue": "cast(sum(line_total) as double)",
    })


def start(store: TableStore, changes_path: str, checkpoint_dir: str, **options) -> StreamingQuery:
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(store, DAILY, batch.where("op = 'I'").withColumn("change_day", F.to_date("changed_at")), batch_id)

    return run_stream(store.spark, changes_path, ORDER_ITEM_CHANGES, each_batch, checkpoint_dir, **options)

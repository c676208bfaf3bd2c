"""Scheduled fact refresh: the keyed upsert run on a fixed timer.

Each tick merges the latest inserted or updated line images of the change
feed (joined to their orders) into the fact. Because every tick reads the
full current feed and the upsert is keyed, repeated ticks with unchanged
inputs rewrite matched rows with the values they already hold and insert
nothing: the fact converges however often the schedule fires.

The timer is a Structured Streaming query over the built-in ``rate`` source
with a processing-time trigger, so a tick fires every interval whether or
not new changes arrived; ``refresh_tick`` is the one-off catch-up run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators import changes, merge
from tillroll.sources.store import TableStore

DEFAULT_INTERVAL = "5 minutes"


def refresh_tick(store: TableStore, item_changes: DataFrame, orders: DataFrame, *, name: str = "fact_orders",
                 meta: dict | None = None) -> int:
    source = merge.merge_source(changes.latest_item_images(item_changes), orders)
    return merge.upsert_fact(store, source, name=name, meta={"source": "scheduled_refresh", **(meta or {})})


def start_scheduled_refresh(store: TableStore, read_changes, read_orders, checkpoint_dir: str, *,
                            interval: str = DEFAULT_INTERVAL, name: str = "fact_orders") -> StreamingQuery:
    """Start the timer stream; each micro-batch runs one tick against freshly read inputs.

    ``read_changes`` and ``read_orders`` are callables returning the current
    inputs, so every tick sees the latest data.
    """
    spark = store.spark
    timer = spark.readStream.format("rate").option("rowsPerSecond", 1).load()

    def tick(_: DataFrame, batch_id: int) -> None:
        refresh_tick(store, read_changes(), read_orders(), name=name, meta={"batch_id": batch_id})

    return (timer.writeStream.foreachBatch(tick)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(processingTime=interval)
            .start())

"""Running totals of newly inserted order lines by period, from the change feed read as a stream.

Distinct counts cannot be merged from partial aggregates, and late rows must count in the
period they belong to however late they arrive. So the stream keeps the inserted lines, one row
for each change, partitioned by month. A micro-batch appends its lines and recomputes the
totals of its months alone. A replay finds its lines there and adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start
from tillroll.sources.store import TableStore
from tillroll.streaming.common import add_rows, audit, batch_stats, replace_rows, rows_in, values_of

MONTH = "line_month"


@dataclass(frozen=True)
class Totals:
    """Totals by ``period`` kept in ``table``; ``date`` is the date by which a line is counted."""

    table: str
    period: str
    date: str
    start: Callable[[str], Column]
    measures: dict[str, str]   # SQL expression of each total

    @property
    def lines(self) -> str:
        return f"{self.table}_lines"

    def of(self, lines: DataFrame) -> DataFrame:
        sums = [F.expr(sql).alias(name) for name, sql in self.measures.items()]
        return lines.groupBy(MONTH, self.start(self.date).alias(self.period)).agg(*sums)

    def read(self, store: TableStore) -> DataFrame:
        return store.read(self.table).select(self.period, *self.measures)


def apply_batch(store: TableStore, totals: Totals, inserted: DataFrame, batch_id: int | None) -> None:
    """Count lines: ``change_seq``, ``order_id``, ``line_total`` and the date column. Those counted before are left out.

    ``batch_id`` is that of the micro-batch, or None for lines that an earlier one has set aside.
    """
    batch = inserted.select("change_seq", totals.date, "order_id", "line_total", month_start(totals.date).alias(MONTH)).persist()
    try:
        rows_read, max_seq = batch_stats(batch, "change_seq")
        if rows_read == 0:
            return
        months = values_of(batch, MONTH)
        fresh = batch.dropDuplicates(["change_seq"])
        lines = fresh
        if store.exists(totals.lines):
            known = rows_in(store.read(totals.lines), MONTH, months)
            fresh = fresh.join(known.select("change_seq"), "change_seq", "left_anti").select(*known.columns)
            lines = known.unionByName(fresh)
        rows_applied = fresh.count()
        stream = None if batch_id is None else (totals.table, batch_id)
        replace_rows(store, totals.table, totals.of(lines), MONTH, months, stream)
        if rows_applied:
            add_rows(store, totals.lines, fresh, MONTH, months)
        if batch_id is not None:
            audit(store, source="order_item_changes", target=totals.table, batch_id=batch_id, rows_read=rows_read,
                  rows_applied=rows_applied, max_change_seq=max_seq)
    finally:
        batch.unpersist()

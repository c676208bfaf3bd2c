"""Ingest uploaded order-line CSV files continuously, with whole-file rejection.

Landing lines arrive as a stream. The lines of one file may arrive in several micro-batches or runs, and nothing says
which one is its last. So all lines are kept, by the folder they were uploaded to, and at the end of a run the folders
that have new lines are loaded again with the rules of the batch load. A file thus gains the rows of lines that come
later, and loses all its rows if one of them is bad.

Each table records the last micro-batch whose lines it holds, so a run that stops anywhere is completed by the next
one, and no line is loaded twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.schemas import LANDING_LINES, ORDER_ITEMS
from tillroll.sources import landing
from tillroll.sources.store import TableStore
from tillroll.streaming.common import applied, audit, replace_rows, rows_in, run_stream, values_of

STREAM = "landing_lines"
LINES = "uploaded_lines"
RAW = "raw_order_items"
REJECTED = "rejected_files"
DATASET = "order_items"
FOLDER = "upload_folder"


def apply_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Keep the lines of a micro-batch."""
    if not applied(store, LINES, STREAM, batch_id):
        lines = batch.where(F.col("dataset") == DATASET).select(*LANDING_LINES.names, F.lit(batch_id).cast("bigint").alias("batch_id"), _folder())
        store.publish(LINES, lines, partition_by=[FOLDER], append=True, stream=(STREAM, batch_id))


def _folder():
    return F.regexp_replace("file_path", "/[^/]*$", "").alias(FOLDER)


def _last(store: TableStore, name: str) -> int:
    latest = store.latest(name)
    return latest.streams.get(STREAM, -1) if latest else -1


def load_new_lines(store: TableStore) -> None:
    """Load the files that have new lines (call once the stream has consumed everything)."""
    newest, done = _last(store, LINES), min(_last(store, RAW), _last(store, REJECTED))
    if done >= newest:
        return
    lines = store.read(LINES)
    new = lines.where(F.col("batch_id") > done)
    touched = values_of(new, FOLDER)
    result = landing.load_dataset(rows_in(lines, FOLDER, touched), DATASET, keep=["file_path"])
    result.checked.persist()
    try:
        replace_rows(store, RAW, result.rows.select(*ORDER_ITEMS.names, _folder()), FOLDER, touched, (STREAM, newest))
        replace_rows(store, REJECTED, result.rejected.select("*", _folder()), FOLDER, touched, (STREAM, newest))
        files = result.files.join(new.select("file_path"), "file_path", "left_semi")
        read, loaded = files.agg(F.coalesce(F.sum("data_lines"), F.lit(0)), F.coalesce(F.sum("loaded_rows"), F.lit(0))).first()
    finally:
        result.checked.unpersist()
    audit(store, source="landing_lines", target=RAW, batch_id=newest, rows_read=read, rows_applied=loaded, max_change_seq=None)


def read_raw(store: TableStore) -> DataFrame:
    return store.read(RAW).select(*ORDER_ITEMS.names) if store.exists(RAW) else store.spark.createDataFrame([], ORDER_ITEMS)


def read_rejected(store: TableStore) -> DataFrame:
    """Files that have no rows because of a bad line, those withdrawn later included."""
    return store.read(REJECTED).drop(FOLDER)


def start(store: TableStore, lines_path: str, checkpoint_dir: str, **options) -> StreamingQuery:
    return run_stream(store.spark, lines_path, LANDING_LINES,
                      lambda batch, batch_id: apply_batch(store, batch, batch_id), checkpoint_dir, **options)

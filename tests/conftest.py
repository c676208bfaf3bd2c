"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import datetime as dt
import os
import sys
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from tillroll.session import build_session


def _data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tillroll-tests-", dir="/tmp")
    session = build_session("local[4]", app_name="tillroll-tests", **{
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    })
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


# Arrow types of the raw tables, for writing literal fixture tables.
ARROW = {
    "customers": pa.schema([("customer_id", pa.int64()), ("first_name", pa.string()), ("last_name", pa.string()),
                            ("email", pa.string()), ("phone", pa.string()), ("city", pa.string()),
                            ("country", pa.string()), ("signup_date", pa.date32())]),
    "products": pa.schema([("product_id", pa.int64()), ("product_name", pa.string()), ("category", pa.string()),
                           ("brand", pa.string()), ("price", pa.decimal128(10, 2)), ("stock", pa.int32())]),
    "shop_orders": pa.schema([("order_id", pa.int64()), ("customer_id", pa.int64()), ("order_date", pa.date32()),
                              ("status", pa.string()), ("payment_method", pa.string())]),
    "order_items": pa.schema([("order_item_id", pa.int64()), ("order_id", pa.int64()), ("product_id", pa.int64()),
                              ("quantity", pa.int32()), ("unit_price", pa.decimal128(10, 2)),
                              ("discount_percent", pa.decimal128(5, 2)), ("line_total", pa.decimal128(10, 2))]),
    "order_item_changes": pa.schema([("change_seq", pa.int64()), ("op", pa.string()),
                                     ("changed_at", pa.timestamp("us", tz="UTC")), ("order_item_id", pa.int64()),
                                     ("order_id", pa.int64()), ("product_id", pa.int64()), ("quantity", pa.int32()),
                                     ("unit_price", pa.decimal128(10, 2)), ("discount_percent", pa.decimal128(5, 2)),
                                     ("line_total", pa.decimal128(10, 2))]),
    "customer_updates": pa.schema([("update_id", pa.int64()), ("op", pa.string()),
                                   ("updated_at", pa.timestamp("us", tz="UTC")), ("customer_id", pa.int64()),
                                   ("first_name", pa.string()), ("last_name", pa.string()), ("email", pa.string()),
                                   ("phone", pa.string()), ("city", pa.string()), ("country", pa.string()),
                                   ("signup_date", pa.date32())]),
    "landing_lines": pa.schema([("file_path", pa.string()), ("dataset", pa.string()), ("line_number", pa.int32()),
                                ("line", pa.string())]),
}


def write_tables(folder, **tables) -> str:
    """Write literal rows (lists of tuples) as raw Parquet tables; missing tables are written empty."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in ARROW.items():
        rows = tables.get(name, [])
        cols = list(zip(*rows)) if rows else [[] for _ in schema]
        arrays = [pa.array(list(c), type=f.type) for c, f in zip(cols, schema)]
        pq.write_table(pa.Table.from_arrays(arrays, schema=schema), f"{folder}/{name}.parquet")
    return str(folder)


def D(x: str) -> Decimal:
    return Decimal(x)


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)

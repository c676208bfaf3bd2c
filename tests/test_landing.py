"""CSV landing loads against a brute-force parser written with the csv module."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from conftest import write_tables
from landing_reference import load as reference_load
from tillroll.sources import landing
from tillroll.sources.tables import read_table

DATASETS = ["customers", "products", "orders", "order_items"]


def _rows(folder):
    t = pq.read_table(f"{folder}/landing_lines.parquet").to_pylist()
    return [(r["file_path"], r["dataset"], r["line_number"], r["line"]) for r in t]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("dataset", DATASETS)
def test_load_matches_reference(spark, data_root, scale, dataset):
    folder = f"{data_root}/{scale}"
    expected, status = reference_load(_rows(folder), dataset)
    lines = read_table(spark, folder, "landing_lines")
    result = landing.load_dataset(lines, dataset)
    assert Counter(tuple(r) for r in result.rows.collect()) == Counter(expected)
    files = {r.file_path: (r.data_lines, r.status) for r in landing.validate_files(lines, dataset).collect()}
    assert files == status
    rejected = {r.file_path for r in result.rejected.collect()}
    assert rejected == {p for p, (_, s) in status.items() if s == "rejected"}


# Made-up upload lines covering quoting, header variants and bad values.
LINES = [
    ("f1.csv", "products", 1, " Product_Id ,PRODUCT_NAME,category,price,stock,source_system"),
    ("f1.csv", "products", 2, '1,"Lamp, large",Home,12.345,3,erp'),
    ("f1.csv", "products", 3, '2,"Say ""hi""",Toys,,-4,erp'),
    ("f1.csv", "products", 4, ""),
    ("f2.csv", "products", 1, "product_id,product_name,price"),
    ("f2.csv", "products", 2, "3,Desk,12,5"),          # comma decimal: extra field
    ("f3.csv", "products", 1, "product_id,price"),
    ("f3.csv", "products", 2, "4,n/a"),
    ("f4.csv", "products", 1, "product_id,price"),
    ("f4.csv", "products", 2, "5,123456789.00"),       # does not fit DECIMAL(10,2)
    ("f5.csv", "products", 1, "product_id,stock"),
    ("f5.csv", "products", 2, "6,99999999999"),        # out of INT range
    ("f6.csv", "customers", 1, "customer_id,signup_date,email"),
    ("f6.csv", "customers", 2, "7,2024-13-45,a@example.com"),
    ("f7.csv", "customers", 1, "customer_id,signup_date,email"),
    ("f7.csv", "customers", 2, "8,2024-02-29, B@Example.com "),
]


def test_literal_lines(spark, tmp_path):
    folder = write_tables(tmp_path, landing_lines=LINES)
    lines = read_table(spark, folder, "landing_lines")
    products = sorted(tuple(r) for r in landing.load_dataset(lines, "products").rows.collect())
    from decimal import Decimal
    assert products == [(1, "Lamp, large", "Home", None, Decimal("12.35"), 3),
                        (2, 'Say "hi"', "Toys", None, None, -4)]
    customers = [tuple(r) for r in landing.load_dataset(lines, "customers").rows.collect()]
    assert len(customers) == 1 and customers[0][0] == 8 and customers[0][3] == " B@Example.com "
    status = {r.file_path: (r.status, r.data_lines, r.loaded_rows) for r in landing.load_validation(lines).collect()}
    assert status["f1.csv"] == ("loaded", 2, 2)
    assert {k for k, v in status.items() if v[0] == "rejected"} == {"f2.csv", "f3.csv", "f4.csv", "f5.csv", "f6.csv"}
    first_bad = {r.file_path: r.first_bad_line for r in landing.load_dataset(lines, "products").rejected.collect()}
    assert first_bad == {"f2.csv": 2, "f3.csv": 2, "f4.csv": 2, "f5.csv": 2}


def test_wide_lines_and_long_fields(spark, tmp_path):
    names = [f"extra_{i}" for i in range(40)] + ["product_id", "product_name", "price"]
    long_text = "a,b" * 50_000
    rows = [("wide.csv", "products", 1, ",".join(names)),
            ("wide.csv", "products", 2, "," * 40 + f'7,"{long_text}",1.50'),
            ("wide.csv", "products", 3, "," * 40 + '8,"' + '""' * 5_000 + '",2.50')]
    lines = read_table(spark, write_tables(tmp_path, landing_lines=rows), "landing_lines")
    loaded = {r.product_id: (r.product_name, float(r.price)) for r in landing.load_dataset(lines, "products").rows.collect()}
    assert loaded == {7: (long_text, 1.5), 8: ('"' * 5_000, 2.5)}
    assert landing.load_validation(lines).first().loaded_rows == 2

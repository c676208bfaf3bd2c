"""CSV files on disk (plain and gzip) and the display helpers."""

from __future__ import annotations

import datetime as dt
import gzip
from decimal import Decimal

from tillroll.functions import display
from tillroll.sources.csv_files import load_csv_files


def test_csv_files_plain_and_gzip(spark, tmp_path):
    # Made-up upload files: shuffled mixed-case header, an extra column, a quoted comma, a bad number.
    (tmp_path / "a.csv").write_text("PRICE,product_id,Product_Name,source_system\n"
                                    '12.5,1,"Lamp, tall",erp\n9,2,Mug,erp\n')
    with gzip.open(tmp_path / "b.csv.gz", "wt") as fh:
        fh.write("product_id,price\n3,abc\n")
    result = load_csv_files(spark, str(tmp_path), "products")
    rows = sorted(tuple(r) for r in result.rows.collect())
    assert rows == [(1, "Lamp, tall", None, None, Decimal("12.50"), None),
                    (2, "Mug", None, None, Decimal("9.00"), None)]
    assert [(r.first_bad_line, r.bad_line) for r in result.rejected.collect()] == [(2, "3,abc")]


def test_display_helpers(spark):
    df = spark.createDataFrame([("ada", None, 1234.5, "2025-02-30", dt.date(2025, 1, 1))],
                               "a string, b string, x double, d string, m date")
    row = df.select(
        display.name_or_blank(df.a, df.b), display.title_label(df.a), display.currency(df.x),
        display.currency(df.b.cast("double")), display.lenient_date(df.d), display.month_label(df.m),
        display.prefix(df.a, 2), display.zero_safe_ratio(df.x, df.b.cast("double")), display.integer_text(df.x),
    ).first()
    assert tuple(row) == ("ada ", "Ada", "$1,234.50", "-", None, "Jan 2025", "ad", 0.0, "1,234")
    assert display.upper_columns(df).columns == ["A", "B", "X", "D", "M"]
    projected = display.display_projection(df, drop=("b", "zz"), rename={"a": "name", "q": "w"})
    assert projected.columns == ["name", "x", "d", "m"]

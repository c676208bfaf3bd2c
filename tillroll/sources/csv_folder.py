"""Load a folder of CSV exports into the four raw tables.

The folder holds one or more files for each table, named after it (``orders.csv``,
``orders-2.csv.gz``) or in a folder of that name. All files of a table have the same header.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.landing import DATASET_SCHEMAS
from tillroll.sources.store import TableStore

# A quoted field may hold commas, line breaks and doubled quotes. Values stay as they are
# written; a file whose header differs from the others' stops the load.
CSV_OPTIONS = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "enforceSchema": False, "mode": "FAILFAST"}


def read_csv_table(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """One table with its declared columns, matched by name ignoring case; absent columns are NULL.

    A value that does not convert fails the load when it runs, and so does a table without a file.
    """
    path = f"{folder.rstrip('/')}/{dataset}{{,.*,-*}}"
    text = spark.read.options(**CSV_OPTIONS).csv(path)
    names = {c.strip().lower(): c for c in text.columns}
    columns = []
    for field in DATASET_SCHEMAS[dataset].fields:
        value = F.col(f"`{names[field.name]}`") if field.name in names else F.lit(None).cast("string")
        columns.append(F.when(value != "", value).cast(field.dataType).alias(field.name))
    return text.select(*columns)


def profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, filled values and distinct values of every column."""
    parts = []
    for name, df in tables.items():
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns]))
        counts = df.select(cells.alias("cell")).groupBy("cell.column_name", "cell.value").agg(F.count("*").alias("n"))
        per_column = counts.groupBy("column_name").agg(
            F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("filled_values"),
            F.count("value").alias("distinct_values"))
        names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
        filled = names.join(per_column, "column_name", "left").na.fill(0)
        parts.append(filled.select(F.lit(name).alias("table_name"), "column_name", "row_count", "filled_values", "distinct_values"))
    return reduce(DataFrame.unionByName, parts)


def load_csv_folder(store: TableStore, folder: str) -> DataFrame:
    """Replace the four raw tables from a folder of CSV files, and profile what was loaded."""
    for dataset in DATASET_SCHEMAS:
        store.publish(f"raw_{dataset}", read_csv_table(store.spark, folder, dataset))
    return profile({dataset: store.read(f"raw_{dataset}") for dataset in DATASET_SCHEMAS})

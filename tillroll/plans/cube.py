"""One summary of sales for every combination of month, category, country and payment method."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.calendar import month_start

DIMENSIONS = ("sales_month", "category", "country", "payment_method")
# The subsets of the dimensions by the number that ``grouping_id`` gives them: a bit is set for each dimension left out.
SUBSETS = {sum(1 << i for i, d in enumerate(reversed(DIMENSIONS)) if d not in subset): subset
           for size in range(len(DIMENSIONS) + 1) for subset in combinations(DIMENSIONS, size)}


def _distinct_counts(rows: DataFrame, key: str, name: str, **sums: Column) -> DataFrame:
    """``sums`` for each combination of all dimensions, and for each subset how many different keys count there.

    Few values of ``first`` occur, so rows are counted by it before its bits are looked at.
    """
    marked = _with_first(rows, key).withColumn("first", F.when(F.col(key).isNotNull(), F.col("first")).otherwise(0))
    seen = marked.groupBy(*DIMENSIONS, "first").agg(F.count("*").alias("n"), *(value.alias(s) for s, value in sums.items()))
    counts = (F.sum(F.getbit("first", F.lit(g)) * F.col("n")).alias(f"{name}_{g}") for g in range(len(SUBSETS)))
    return seen.groupBy(*DIMENSIONS).agg(*(F.sum(s).alias(s) for s in sums), *counts)


def _with_first(rows: DataFrame, key: str) -> DataFrame:
    """Add ``first``, whose bit g is set if a row is the first of its ``key`` with its values of the subset g.

    So distinct keys can be counted for all subsets by adding up bits, and no row is multiplied for them. The
    rows must be partitioned by the key. Those of one key are held in memory together.
    """
    dimensions, subsets = DIMENSIONS, SUBSETS

    def codes(column: pa.ChunkedArray) -> np.ndarray:
        return pc.dictionary_encode(column, null_encoding="encode").combine_chunks().indices.to_numpy().astype(np.int64)

    def marked(table: pa.Table) -> list[pa.RecordBatch]:
        bits, groups = np.zeros(len(table), dtype=np.int32), {(): codes(table[key])}
        values = {d: codes(table[d]) for d in dimensions}
        for number, subset in subsets.items():
            within = groups[subset[:-1]] * len(table) + values[subset[-1]] if subset else groups[()]
            _, first, groups[subset] = np.unique(within, return_index=True, return_inverse=True)
            bits[first] |= 1 << number
        return table.append_column("first", pa.array(bits)).combine_chunks().to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the last key may go on in the next batch
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if waiting is None else pa.concat_tables([waiting, table])
            begins = np.flatnonzero(np.diff(codes(table[key]))) + 1
            end = int(begins[-1]) if len(begins) else 0
            waiting = table.slice(end)
            if end:
                yield from marked(table.slice(0, end))
        if waiting is not None and len(waiting):
            yield from marked(waiting)

    together = rows.sortWithinPartitions(key)
    return together.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("first", T.IntegerType())]))


def sales_cube(star_rows: DataFrame) -> DataFrame:
    """Orders, customers, items and revenue for each of the 16 subsets of the dimensions.

    ``grouped_by`` names the subset; the other dimensions are NULL. Lines are added up for each combination of all
    dimensions before anything is multiplied for the subsets.
    """
    lines = star_rows.select(month_start("order_date").alias("sales_month"), *DIMENSIONS[1:], "order_id", "customer_id", "quantity", "net_sales")
    sold = _distinct_counts(lines.drop("customer_id").repartition("order_id"), "order_id", "orders", items=F.sum("quantity"), net=F.sum("net_sales"))
    # A few customers may have a large share of all lines, so these are reduced before they come together.
    customers = lines.where("customer_id is not null").select("customer_id", *DIMENSIONS).distinct().repartition("customer_id")
    buyers = _distinct_counts(customers, "customer_id", "customers")
    combinations_sold = sold.unionByName(buyers, allowMissingColumns=True)

    def of_subset(name: str) -> Column:
        return F.element_at(F.array(*(F.coalesce(F.sum(f"{name}_{g}"), F.lit(0)) for g in range(len(SUBSETS)))), (F.grouping_id() + 1).cast("int"))

    cube = combinations_sold.cube(*DIMENSIONS).agg(
        *(F.grouping(d).alias(f"_{d}") for d in DIMENSIONS), of_subset("orders").alias("order_count"), of_subset("customers").alias("customer_count"),
        F.sum("items").alias("items_sold"), F.sum("net").cast("double").alias("net_revenue"))
    names = F.concat_ws(",", *(F.when(F.col(f"_{d}") == 0, d) for d in DIMENSIONS))
    return cube.select(names.alias("grouped_by"), *DIMENSIONS, "order_count", "customer_count", "items_sold", "net_revenue")

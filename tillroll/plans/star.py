"""Star rows: fact lines with their product and customer attributes, under a filter set.

Both dimensions are left-joined on their id. A dimension id stored twice
repeats the line, and a line without a matching dimension row keeps NULL
attributes, so every dashboard answer sees exactly the rows a SQL star query
would. Join strategy is left to the planner: a dimension whose estimated size
is under ``spark.sql.autoBroadcastJoinThreshold`` is broadcast, a larger one
is shuffled, and AQE re-plans from the real shuffle sizes (splitting a hot
product or customer id with skew-join handling).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.filters import NO_FILTERS, Filters
from tillroll.functions.segments import price_segment
from tillroll.plans import marts
from tillroll.sources.tables import RawTables

STAR_COLUMNS = (
    "order_item_id", "order_id", "order_date", "customer_id", "product_id", "quantity", "unit_price",
    "discount_percent", "line_total", "status", "payment_method", "gross_sales", "net_sales",
    "dim_product_id", "product_name", "category", "brand", "product_price", "price_segment",
    "dim_customer_id", "first_name", "last_name", "email", "city", "country", "signup_date",
)


@dataclass(frozen=True)
class Star:
    """The fact and its two dimensions (lazy DataFrames).

    ``rows`` optionally holds the already joined star rows, e.g. a reporting
    table written once per load by :func:`write_star_rows`. Dashboard answers
    then scan it (pruning order months for date filters) instead of joining the
    fact to both dimensions for every question. ``sold`` optionally holds the
    fact with its customers' attributes.
    """

    fact: DataFrame
    products: DataFrame
    customers: DataFrame
    rows: DataFrame | None = None
    sold: DataFrame | None = None

    @classmethod
    def from_raw(cls, raw: RawTables) -> "Star":
        return cls(fact=marts.fact_orders(raw.order_items, raw.orders),
                   products=raw.products, customers=raw.customers,
                   sold=marts.fact_rows(raw.order_items, raw.orders, customers=customer_side(raw.customers)))

    def with_rows(self, rows: DataFrame) -> "Star":
        return Star(self.fact, self.products, self.customers, rows, self.sold)


def product_side(products: DataFrame) -> DataFrame:
    return products.select(
        F.col("product_id").alias("dim_product_id"), "product_name", "category", "brand",
        F.col("price").alias("product_price"), price_segment(F.col("price")).alias("price_segment"))


def customer_side(customers: DataFrame) -> DataFrame:
    return customers.select(
        F.col("customer_id").alias("dim_customer_id"), "first_name", "last_name", "email",
        "city", "country", "signup_date")


def sold_rows(star: Star) -> DataFrame:
    """Every fact line left-joined to customers."""
    if star.sold is not None:
        return star.sold
    c = customer_side(star.customers)
    return star.fact.join(c, F.col("customer_id") == c["dim_customer_id"], "left")


def star_rows(star: Star, filters: Filters = NO_FILTERS) -> DataFrame:
    """Every fact line left-joined to products and customers, then filtered.

    The filter is applied after the joins; Catalyst pushes fact-side predicates
    (dates, payment method, status) below the joins into the Parquet scans and
    turns the left join into an inner join when a dimension attribute is
    filtered.
    """
    if star.rows is not None:
        rows = star.rows.select(*STAR_COLUMNS)
    else:
        rows = sold_rows(star).join(product_side(star.products), F.col("product_id") == F.col("dim_product_id"), "left")
    pred = filters.predicate()
    if pred is not None:
        rows = rows.where(pred)
    return rows


STAR_TABLE = "star_rows"


def write_star_rows(store, star: Star, *, meta: dict | None = None) -> int:
    """Publish the joined star rows as a reporting table partitioned by order month."""
    from tillroll.functions.calendar import month_start
    rows = star_rows(star).select(*STAR_COLUMNS).withColumn(marts.FACT_PARTITION, month_start("order_date"))
    return store.publish(STAR_TABLE, rows, partition_by=[marts.FACT_PARTITION], meta=meta)


def read_star(store, star: Star) -> Star:
    """``star`` answering from the written star rows (date filters prune month folders)."""
    return star.with_rows(store.read(STAR_TABLE))

"""Staging projections of the raw tables and cleaned staging customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUSTOMER_COLUMNS = ("customer_id", "first_name", "last_name", "email", "phone", "city", "country", "signup_date")
PRODUCT_COLUMNS = ("product_id", "product_name", "category", "brand", "price", "stock")
ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "status", "payment_method")
ORDER_ITEM_COLUMNS = ("order_item_id", "order_id", "product_id", "quantity", "unit_price",
                      "discount_percent", "line_total")


def stg_customers(customers: DataFrame) -> DataFrame:
    return customers.select(*CUSTOMER_COLUMNS)


def stg_products(products: DataFrame) -> DataFrame:
    return products.select(*PRODUCT_COLUMNS)


def stg_orders(orders: DataFrame) -> DataFrame:
    return orders.select(*ORDER_COLUMNS)


def stg_order_items(order_items: DataFrame) -> DataFrame:
    return order_items.select(*ORDER_ITEM_COLUMNS)


# All white space of Unicode, such as the no-break space and the wide space of East Asian keyboards.
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def standardise_customers(customers: DataFrame) -> DataFrame:
    """Trim outer white space of the text fields; lower-case the e-mail address."""
    trimmed = {c: F.btrim(F.col(c), F.lit(WHITE_SPACE)) for c in CUSTOMER_COLUMNS if c not in ("customer_id", "signup_date")}
    trimmed["email"] = F.lower(trimmed["email"])
    return customers.select(*[trimmed.get(c, F.col(c)).alias(c) for c in CUSTOMER_COLUMNS])


def dedup_customers(customers: DataFrame) -> DataFrame:
    """One standardised row per non-NULL customer id.

    Rows equal after standardising collapse; when the rows of one id still
    differ, the greatest row (compared field by field, signup date first) is
    kept whole, so the choice is deterministic and never mixes rows. ``max`` of
    a struct aggregates with a partial step before the shuffle, so a customer
    id with many rows is combined per task before it moves.
    """
    std = standardise_customers(customers).where(F.col("customer_id").isNotNull())
    ordered = ["signup_date"] + [c for c in CUSTOMER_COLUMNS if c not in ("customer_id", "signup_date")]
    best = (std.groupBy("customer_id")
            .agg(F.max(F.struct(*[F.col(c) for c in ordered])).alias("_row")))
    return best.select("customer_id", *[F.col(f"_row.{c}").alias(c) for c in CUSTOMER_COLUMNS[1:]])


def register_views(raw, prefix: str = "") -> list[str]:
    """Register the raw tables and their staging projections as temporary SQL views.

    Views stay lazy (nothing is computed or stored), so Spark SQL over
    ``stg_orders`` and friends is planned together with whatever reads them.
    """
    views = {
        "customers": raw.customers, "products": raw.products, "shop_orders": raw.orders,
        "order_items": raw.order_items,
        "stg_customers": stg_customers(raw.customers), "stg_products": stg_products(raw.products),
        "stg_orders": stg_orders(raw.orders), "stg_order_items": stg_order_items(raw.order_items),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
    return [prefix + n for n in views]

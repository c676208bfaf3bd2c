"""Clean staging tables: rows that pass every data test, and the others with their reason."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans import quality, staging
from tillroll.sources.store import TableStore
from tillroll.sources.tables import RawTables


@dataclass(frozen=True)
class Rules:
    """What a clean row of a table needs: its key, filled columns, and parents in other clean tables."""

    key: str
    filled: tuple[str, ...] = ()
    parents: tuple[tuple[str, str], ...] = ()   # column, table; NULL has no parent to miss


RULES = {
    "customers": Rules("customer_id", ("email",)),
    "products": Rules("product_id", ("price",)),
    "orders": Rules("order_id", ("customer_id",), (("customer_id", "customers"),)),
    "order_items": Rules("order_item_id", (), (("order_id", "orders"), ("product_id", "products"))),
}
NAMES = {"orders": "shop_orders"}


def judged(rows: DataFrame, rules: Rules, clean: dict[str, DataFrame]) -> DataFrame:
    """Every row with ``outcome`` (missing_value, missing_parent or NULL) and ``reason``, the columns at fault."""
    empty = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in (rules.key, *rules.filled)]))
    orphaned = []
    for column, table in rules.parents:
        known = clean[table].select(F.col(RULES[table].key).alias(f"_{column}"))
        rows = rows.join(known, F.col(column) == F.col(f"_{column}"), "left")
        orphaned.append(F.when(F.col(column).isNotNull() & F.col(f"_{column}").isNull(), F.lit(column)))
    lost = F.array_compact(F.array(*orphaned)) if orphaned else F.array().cast("array<string>")
    outcome = F.when(F.size(empty) > 0, "missing_value").when(F.size(lost) > 0, "missing_parent")
    reason = F.array_join(F.when(F.size(empty) > 0, empty).otherwise(lost), ", ")
    return rows.withColumn("outcome", outcome).withColumn("reason", reason).drop(*[f"_{c}" for c, _ in rules.parents])


def one_per_key(rows: DataFrame, key: str) -> DataFrame:
    """One whole row of each key: the greatest, compared column by column."""
    others = [c for c in rows.columns if c != key]
    best = rows.groupBy(key).agg(F.max(F.struct(*others)).alias("_row"))
    return best.select(key, "_row.*").select(*rows.columns)


def build(store: TableStore, raw: RawTables) -> DataFrame:
    """Write ``clean_<table>`` and ``unusable_<table>`` for the four raw tables and the test report of the clean ones.

    Returns the number of rows of each outcome by table.
    """
    inputs = {"customers": staging.standardise_customers(raw.customers), "products": raw.products,
              "orders": raw.orders, "order_items": raw.order_items}
    clean: dict[str, DataFrame] = {}
    counts = []
    for name, rules in RULES.items():
        rows = judged(inputs[name], rules, clean)
        store.publish(f"unusable_{name}", rows.where("outcome is not null"))
        store.publish(f"clean_{name}", one_per_key(rows.where("outcome is null").drop("outcome", "reason"), rules.key))
        clean[name] = store.read(f"clean_{name}")
        unusable = {r.outcome: r["count"] for r in store.read(f"unusable_{name}").groupBy("outcome").count().collect()}
        total, kept = inputs[name].count(), clean[name].count()
        values, parents = unusable.get("missing_value", 0), unusable.get("missing_parent", 0)
        counts.append((NAMES.get(name, name), total, values, parents, total - values - parents - kept, kept))
    store.publish("data_tests", quality.data_tests(RawTables(**clean)))
    failing = quality.failing_tests(store.read("data_tests"))
    if failing:
        raise quality.DataTestsFailed(failing)
    return store.spark.createDataFrame(counts, "table_name string, input_rows bigint, missing_value_rows bigint, "
                                               "missing_parent_rows bigint, repeated_rows bigint, clean_rows bigint")

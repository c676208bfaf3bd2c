"""Dashboard answers over the filtered star rows.

Every function takes a :class:`~tillroll.plans.star.Star` and a
:class:`~tillroll.filters.Filters` and returns a DataFrame. Grouped measures
are exact DECIMAL sums converted to DOUBLE at the end; distinct counts use
Spark's two-phase distinct aggregation (partial aggregation before the
shuffle, so a hot group never moves all its rows to one task). Top-n answers
sort by the measure and then by the group key, which Spark runs as a
per-partition top-k (TakeOrderedAndProject) instead of a global sort.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.filters import NO_FILTERS, Filters
from tillroll.functions.calendar import month_start
from tillroll.functions.money import as_double, exact_ratio
from tillroll.functions.text import full_name, literal_match_any, normalise_query, regex_match_any
from tillroll.plans.star import Star, customer_side, product_side, sold_rows, star_rows

PRODUCT_GROUP = ("product_name", "category", "brand")


def _net() -> Column:
    return as_double(F.sum("net_sales")).alias("net_revenue")


def _orders() -> Column:
    return F.countDistinct("order_id").alias("order_count")


def _top(df: DataFrame, measure: str, keys: tuple[str, ...] | list[str], n: int | None,
         descending: bool = True) -> DataFrame:
    """First ``n`` rows by ``measure`` (NULL ranks above numbers when descending), keys break ties."""
    m = F.col(measure).desc_nulls_first() if descending else F.col(measure).asc_nulls_last()
    ordered = df.orderBy(m, *[F.col(k).asc_nulls_first() for k in keys])
    return ordered if n is None else ordered.limit(n)


# --- order listing and headline figures -------------------------------------------------

def order_detail(star: Star, filters: Filters = NO_FILTERS, limit: int | None = None) -> DataFrame:
    """Order lines with customer and product attributes; newest first when limited.

    A limited list first finds the orders it shows, by number and date alone. There are at most ``limit`` of them, so
    the tables are then read for these orders only, and no other line is joined with all its attributes.
    """
    rows = star_rows(star, filters)
    newest = [F.col("order_date").desc_nulls_first(), F.col("order_id").desc()]
    if limit is not None:
        shown = {r.order_id for r in rows.select("order_date", "order_id").orderBy(*newest).limit(limit).collect()}
        known = F.col("order_id").isin(*(shown - {None}))
        rows = rows.where(known | F.col("order_id").isNull() if None in shown else known)
    rows = rows.select(
        "order_id", "order_date", "customer_id",
        full_name("first_name", "last_name").alias("customer_name"),
        "email", "city", "country", "product_id", "product_name", "category", "brand", "product_price",
        "quantity", "discount_percent", "line_total", "gross_sales", "net_sales", "status", "payment_method")
    if limit is None:
        return rows
    return rows.orderBy(*newest).limit(limit)


def kpi_overview(star: Star, filters: Filters = NO_FILTERS) -> DataFrame:
    agg = star_rows(star, filters).agg(
        F.sum("net_sales").alias("_net"),
        F.countDistinct("order_id").alias("total_orders"),
        F.countDistinct("customer_id").alias("total_customers"),
        F.countDistinct("product_id").alias("total_products"))
    return agg.select(
        as_double(F.round("_net", 2)).alias("total_revenue"),
        "total_orders", "total_customers", "total_products",
        F.when(F.col("total_orders") == 0, F.lit(0.0))
        .otherwise(as_double(exact_ratio(F.col("_net"), F.col("total_orders")))).alias("average_order_value"))


def total_revenue(star: Star) -> DataFrame:
    return star.fact.agg(as_double(F.round(F.sum("net_sales"), 2)).alias("total_revenue"))


def total_orders(star: Star) -> DataFrame:
    return star.fact.agg(F.countDistinct("order_id").alias("total_orders"))


def approx_total_orders(star: Star, relative_sd: float = 0.004) -> DataFrame:
    """HyperLogLog++ estimate of distinct orders: one fixed-size sketch per task, merged once."""
    return star.fact.agg(
        F.approx_count_distinct("order_id", rsd=relative_sd).cast("bigint").alias("total_orders_estimate"))


# --- time series ---------------------------------------------------------------------------

def monthly_revenue(star: Star, filters: Filters = NO_FILTERS) -> DataFrame:
    return (star_rows(star, filters)
            .groupBy(month_start("order_date").alias("month"))
            .agg(as_double(F.round(F.sum("net_sales"), 2)).alias("net_revenue"), _orders())
            .orderBy(F.col("month").asc_nulls_last()))


def daily_sales(star: Star, filters: Filters = NO_FILTERS) -> DataFrame:
    return (star_rows(star, filters)
            .groupBy(F.col("order_date").alias("day"))
            .agg(_net(), _orders())
            .orderBy(F.col("day").asc_nulls_last()))


def approx_monthly_customers(star: Star, filters: Filters = NO_FILTERS, relative_sd: float = 0.008) -> DataFrame:
    return (star_rows(star, filters)
            .groupBy(month_start("order_date").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd=relative_sd).cast("bigint").alias("customers_estimate"))
            .orderBy(F.col("month").asc_nulls_last()))


def monthly_category_revenue(star: Star, filters: Filters = NO_FILTERS) -> DataFrame:
    return (star_rows(star, filters)
            .groupBy(month_start("order_date").alias("month"), "category")
            .agg(_net(), _orders())
            .orderBy(F.col("month").asc_nulls_last(), F.col("category").asc_nulls_last()))


def cohort_monthly_revenue(star: Star, filters: Filters = NO_FILTERS) -> DataFrame:
    # One row for each order first: the two distinct counts multiply the rows they start from.
    cohort = ["cohort_month", "order_month"]
    return (star_rows(star, filters)
            .groupBy(month_start("signup_date").alias("cohort_month"), month_start("order_date").alias("order_month"), "customer_id", "order_id")
            .agg(F.sum("net_sales").alias("net_sales"))
            .groupBy(*cohort).agg(F.countDistinct("customer_id").alias("active_customers"), _orders(), _net())
            .orderBy(F.col("cohort_month").asc_nulls_last(), F.col("order_month").asc_nulls_last()))


# --- breakdowns ----------------------------------------------------------------------------

def _revenue_by(star: Star, filters: Filters, key: str) -> DataFrame:
    return (star_rows(star, filters).groupBy(key).agg(_net())
            .orderBy(F.col("net_revenue").desc_nulls_first(), F.col(key).asc_nulls_first()))


def category_revenue(star: Star, filters: Filters = NO_FILTERS) -> DataFrame:
    return _revenue_by(star, filters, "category")


def brand_revenue(star: Star, filters: Filters = NO_FILTERS) -> DataFrame:
    return _revenue_by(star, filters, "brand")


def payment_revenue(star: Star, filters: Filters = NO_FILTERS) -> DataFrame:
    return _revenue_by(star, filters, "payment_method")


def revenue_by_country(star: Star, filters: Filters = NO_FILTERS) -> DataFrame:
    return (star_rows(star, filters).groupBy("country").agg(_net(), _orders())
            .orderBy(F.col("net_revenue").desc_nulls_first(), F.col("country").asc_nulls_first()))


def status_distribution(star: Star, filters: Filters = NO_FILTERS) -> DataFrame:
    return (star_rows(star, filters).groupBy("status").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("status").asc_nulls_first()))


def orders_by_payment(star: Star, filters: Filters = NO_FILTERS) -> DataFrame:
    return (star_rows(star, filters).groupBy("payment_method").agg(_orders())
            .orderBy(F.col("order_count").desc(), F.col("payment_method").asc_nulls_first()))


def revenue_by_price_segment(star: Star, filters: Filters = NO_FILTERS) -> DataFrame:
    return (star_rows(star, filters)
            .select(F.when(F.col("dim_product_id").isNotNull(), F.col("price_segment")).alias("price_segment"),
                    "net_sales", "quantity", "order_id")
            .groupBy("price_segment")
            .agg(_net(), F.sum("quantity").cast("bigint").alias("items_sold"), _orders())
            .orderBy(F.col("net_revenue").desc_nulls_first(), F.col("price_segment").asc_nulls_first()))


def _sums_by_product(star: Star, filters: Filters, keys: tuple[str, ...], **sums: Column) -> DataFrame:
    """``sums`` (sums or counts over sold lines) for each value of ``keys``, which are product attributes.

    Lines are added up by product id before they meet the catalog, so one row for each product is shuffled
    instead of every line. A product id stored twice still counts once for each of its rows.
    """
    named = [value.alias(name) for name, value in sums.items()]
    if star.rows is not None:
        return star_rows(star, filters).groupBy(*keys).agg(*named)
    of_lines = replace(filters, categories=(), brands=()).predicate()
    of_products = Filters(categories=filters.categories, brands=filters.brands).predicate()
    lines = sold_rows(star) if of_lines is None else sold_rows(star).where(of_lines)
    sold = lines.groupBy("product_id").agg(*named)
    rows = sold.join(product_side(star.products), F.col("product_id") == F.col("dim_product_id"), "left")
    rows = rows if of_products is None else rows.where(of_products)
    return rows.groupBy(*keys).agg(*(F.sum(name).cast(sold.schema[name].dataType).alias(name) for name in sums))


def discount_analysis(star: Star, filters: Filters = NO_FILTERS) -> DataFrame:
    agg = _sums_by_product(
        star, filters, ("category",), _dsum=F.sum("discount_percent"), _dn=F.count("discount_percent"),
        total_items=F.sum("quantity"), _dval=F.sum(F.col("gross_sales") - F.col("net_sales")))
    return (agg.select(
        "category",
        as_double(F.when(F.col("_dn") > 0, F.col("_dsum") / F.col("_dn").cast("decimal(20,0)"))).alias("average_discount"),
        "total_items",
        as_double(F.col("_dval")).alias("total_discount_value"))
        .orderBy(F.col("total_discount_value").desc_nulls_first(), F.col("category").asc_nulls_first()))


# --- products -------------------------------------------------------------------------------

def _product_groups(star: Star, filters: Filters) -> DataFrame:
    """Units and net revenue of each product group."""
    return _sums_by_product(star, filters, PRODUCT_GROUP, items_sold=F.sum("quantity"), _net=F.sum("net_sales"))


def top_products(star: Star, filters: Filters = NO_FILTERS, n: int | None = 10) -> DataFrame:
    groups = _product_groups(star, filters).select(
        *PRODUCT_GROUP, "items_sold", as_double(F.col("_net")).alias("net_revenue"))
    return _top(groups, "net_revenue", PRODUCT_GROUP, n)


def revenue_by_product(star: Star, filters: Filters = NO_FILTERS, n: int = 50) -> DataFrame:
    groups = _product_groups(star, filters).select(
        *PRODUCT_GROUP, as_double(F.col("_net")).alias("net_revenue"), F.col("items_sold").alias("units_sold"))
    return _top(groups, "net_revenue", PRODUCT_GROUP, n)


def average_selling_price(star: Star, filters: Filters = NO_FILTERS, n: int = 50) -> DataFrame:
    groups = _product_groups(star, filters).select(
        *PRODUCT_GROUP,
        as_double(exact_ratio(F.col("_net"), F.col("items_sold"))).alias("average_selling_price"))
    return _top(groups, "average_selling_price", PRODUCT_GROUP, n)


def top_product_revenue(star: Star, filters: Filters = NO_FILTERS) -> DataFrame:
    """Revenue of the best product group (NULL if that group's revenue is NULL); 0 without groups."""
    groups = _product_groups(star, filters)
    agg = groups.agg(F.count(F.lit(1)).alias("_groups"), F.count_if(F.col("_net").isNull()).alias("_nulls"),
                     F.max("_net").alias("_max"))
    return agg.select(
        F.when(F.col("_groups") == 0, F.lit(0.0))
        .when(F.col("_nulls") > 0, F.lit(None).cast("double"))
        .otherwise(as_double(F.col("_max"))).alias("top_product_revenue"))


def search_products(star: Star, q: str | None = "", filters: Filters = NO_FILTERS) -> DataFrame:
    """Top-20 products whose lower-cased name or category matches regex ``q``."""
    top = top_products(star, filters, n=20)
    needle = normalise_query(q)
    if not needle:
        return top
    return top.where(regex_match_any(needle, "product_name", "category"))


def products_by_category(star: Star, filters: Filters = NO_FILTERS) -> DataFrame:
    """Distinct catalog products per category, unsold products included unless a sales filter applies.

    Instead of left-joining the catalog to every fact line (which would send a
    best-selling product's lines to a single task), the fact side is reduced
    first to the distinct product ids that pass the sales filters; the catalog
    is then semi-joined to that small set.
    """
    f = filters
    products = star.products
    if f.categories:
        products = products.where(F.col("category").isin(*f.categories))
    if f.brands:
        products = products.where(F.col("brand").isin(*f.brands))
    sales_filtered = bool(f.start_date or f.end_date or f.countries or f.payment_methods or f.statuses)
    if sales_filtered:
        fact = star.fact.select("product_id", "order_date", "customer_id", "payment_method", "status")
        if f.countries:
            fact = fact.join(customer_side(star.customers).select("dim_customer_id", "country"),
                             F.col("customer_id") == F.col("dim_customer_id"), "inner")
        sales_only = Filters(start_date=f.start_date, end_date=f.end_date, countries=f.countries,
                             payment_methods=f.payment_methods, statuses=f.statuses)
        passing = fact.where(sales_only.predicate()).select("product_id").distinct()
        products = products.join(passing, "product_id", "left_semi")
    return (products.groupBy("category").agg(F.countDistinct("product_id").alias("product_count"))
            .orderBy(F.col("product_count").desc(), F.col("category").asc_nulls_first()))


def category_count(star: Star, filters: Filters = NO_FILTERS) -> DataFrame:
    return products_by_category(star, filters).agg(F.count(F.lit(1)).alias("category_count"))


def _catalog(star: Star, filters: Filters) -> DataFrame:
    products = star.products
    if filters.categories:
        products = products.where(F.col("category").isin(*filters.categories))
    if filters.brands:
        products = products.where(F.col("brand").isin(*filters.brands))
    return products


def stock_levels(star: Star, filters: Filters = NO_FILTERS, n: int = 50) -> DataFrame:
    rows = _catalog(star, filters).select("product_id", "product_name", "category", "brand", "stock")
    return rows.orderBy(F.col("stock").asc_nulls_last(), F.col("product_id").asc_nulls_last()).limit(n)


def low_stock_count(star: Star, filters: Filters = NO_FILTERS, threshold: int = 20, shown: int = 50) -> DataFrame:
    agg = _catalog(star, filters).agg(F.count_if(F.col("stock") <= threshold).alias("low_stock_products"))
    return agg.select("low_stock_products",
                      F.least(F.col("low_stock_products"), F.lit(shown).cast("bigint")).alias("low_stock_shown"))


# --- customers ------------------------------------------------------------------------------

CUSTOMER_GROUP = ("dim_customer_id", "first_name", "last_name", "email", "city", "country")
BUYER_GROUP = ("dim_customer_id", "first_name", "last_name", "country")


def _customer_groups(star: Star, filters: Filters) -> DataFrame:
    return (star_rows(star, filters).groupBy(*CUSTOMER_GROUP)
            .agg(_orders(), F.sum("net_sales").alias("_ltv")))


def top_customers(star: Star, filters: Filters = NO_FILTERS, n: int | None = 20) -> DataFrame:
    groups = _customer_groups(star, filters).select(
        F.col("dim_customer_id").alias("customer_id"),
        full_name("first_name", "last_name").alias("customer_name"),
        "email", "city", "country", "order_count",
        as_double(F.col("_ltv")).alias("lifetime_value"),
        as_double(exact_ratio(F.col("_ltv"), F.col("order_count"))).alias("average_order_value"))
    return _top(groups, "lifetime_value", ("customer_id", "customer_name", "email", "city", "country"), n)


def customer_leaderboard(star: Star, filters: Filters = NO_FILTERS, places: int = 10) -> DataFrame:
    """Ten best customers by lifetime value, ranked 1..10, with a bar length capped at 100."""
    top = top_customers(star, filters, n=places)
    w = Window.orderBy(F.col("lifetime_value").desc_nulls_first(), F.col("customer_id").asc_nulls_first(),
                       F.col("customer_name").asc_nulls_first(), F.col("email").asc_nulls_first())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "customer_id", "customer_name", "lifetime_value",
        F.when(F.col("lifetime_value") >= 50_000, F.lit(100))
        .otherwise((F.col("lifetime_value") / 500).cast("int")).alias("bar_percent"))


def search_customers(star: Star, q: str | None = "", filters: Filters = NO_FILTERS) -> DataFrame:
    """Top-100 customers whose lower-cased name or e-mail contains ``q`` literally."""
    top = top_customers(star, filters, n=100)
    needle = normalise_query(q)
    if not needle:
        return top
    return top.where(literal_match_any(needle, "customer_name", "email"))


def customers_by_country(star: Star, filters: Filters = NO_FILTERS) -> DataFrame:
    return (star_rows(star, filters).groupBy("country")
            .agg(F.countDistinct("dim_customer_id").alias("customer_count"))
            .orderBy(F.col("customer_count").desc(), F.col("country").asc_nulls_first()))


def top_country(star: Star, filters: Filters = NO_FILTERS) -> DataFrame:
    return customers_by_country(star, filters).limit(1)


def customers_by_city(star: Star, filters: Filters = NO_FILTERS, n: int = 50) -> DataFrame:
    groups = (star_rows(star, filters).groupBy("city", "country")
              .agg(F.countDistinct("dim_customer_id").alias("customer_count")))
    return _top(groups, "customer_count", ("city", "country"), n)


def _buyer_groups(star: Star, filters: Filters) -> DataFrame:
    return (star_rows(star, filters).groupBy(*BUYER_GROUP)
            .agg(_orders(), F.sum("net_sales").alias("_ltv")))


def repeat_customers(star: Star, filters: Filters = NO_FILTERS, n: int = 50) -> DataFrame:
    groups = (_buyer_groups(star, filters).where(F.col("order_count") > 1)
              .select(F.col("dim_customer_id").alias("customer_id"),
                      full_name("first_name", "last_name").alias("customer_name"), "country", "order_count",
                      as_double(F.col("_ltv")).alias("lifetime_value")))
    return _top(groups, "order_count", ("customer_id", "customer_name", "country"), n)


def repeat_buyer_count(star: Star, filters: Filters = NO_FILTERS, shown: int = 50) -> DataFrame:
    agg = (_buyer_groups(star, filters).where(F.col("order_count") > 1)
           .agg(F.count(F.lit(1)).alias("repeat_buyers")))
    return agg.select("repeat_buyers",
                      F.least(F.col("repeat_buyers"), F.lit(shown).cast("bigint")).alias("repeat_buyers_shown"))


def average_spend(star: Star, filters: Filters = NO_FILTERS, n: int = 50) -> DataFrame:
    groups = _buyer_groups(star, filters).select(
        F.col("dim_customer_id").alias("customer_id"),
        full_name("first_name", "last_name").alias("customer_name"), "country",
        as_double(exact_ratio(F.col("_ltv"), F.col("order_count"))).alias("average_spend"))
    return _top(groups, "average_spend", ("customer_id", "customer_name", "country"), n)


def repeat_customer_rate(star: Star, filters: Filters = NO_FILTERS) -> DataFrame:
    per_buyer = (star_rows(star, filters).where(F.col("customer_id").isNotNull())
                 .groupBy("customer_id").agg(F.countDistinct("order_id").alias("_orders")))
    agg = per_buyer.agg(F.count(F.lit(1)).alias("buyers"),
                        F.count_if(F.col("_orders") > 1).alias("repeat_buyers"))
    return agg.select("buyers", "repeat_buyers",
                      F.when(F.col("buyers") > 0, F.col("repeat_buyers") / F.col("buyers")).alias("repeat_rate"))


def signup_rows(star: Star, filters: Filters = NO_FILTERS) -> DataFrame:
    """Customer rows counted as sign-ups under the filter set.

    Dates bound the sign-up date and countries the customer's country. With a
    category or brand filter, only customers that bought under the full filter
    set remain (a semi join on the buyers' distinct ids).
    """
    rows = star.customers.select("customer_id", "country", "signup_date")
    if filters.start_date is not None:
        rows = rows.where(F.col("signup_date") >= F.lit(filters.start_date))
    if filters.end_date is not None:
        rows = rows.where(F.col("signup_date") <= F.lit(filters.end_date))
    if filters.countries:
        rows = rows.where(F.col("country").isin(*filters.countries))
    if filters.has_product_filter:
        buyers = star_rows(star, filters).select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
        rows = rows.join(buyers, "customer_id", "left_semi")
    return rows


def new_customers(star: Star, filters: Filters = NO_FILTERS) -> DataFrame:
    return (signup_rows(star, filters)
            .groupBy(month_start("signup_date").alias("month"))
            .agg(F.count("customer_id").alias("new_customers"))
            .orderBy(F.col("month").asc_nulls_last()))


# --- filter options -------------------------------------------------------------------------

def filter_options(star: Star) -> DataFrame:
    """Distinct non-NULL values of each filterable attribute and the order-date range.

    Lines are reduced to the combinations of values that occur before the sets are collected.
    """
    names = {"country": "countries", "category": "categories", "brand": "brands",
             "payment_method": "payment_methods", "status": "statuses"}
    seen = star_rows(star).groupBy(*names).agg(F.min("order_date").alias("_first"), F.max("order_date").alias("_last"))
    sets = [F.sort_array(F.collect_set(c)).alias(alias) for c, alias in names.items()]
    return seen.agg(*sets, F.min("_first").alias("min_order_date"), F.max("_last").alias("max_order_date"))

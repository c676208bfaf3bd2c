"""tillroll: a Spark-native retail ELT and analytics library.

Raw shop extracts (customers, products, orders, order lines, change feeds and
uploaded CSV lines) become typed raw tables, a star schema (customer and
product dimensions, an order-line fact, a monthly summary), data-quality
reports, dashboard answers, incremental upserts and a revenue forecast.
Every job is a DataFrame / Spark SQL plan, so Catalyst and AQE choose the
physical strategy and the work scales with the cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

"""Streams that keep the customer and product reports current.

Each line meets the static dimension's key, and each micro-batch stores what it adds to
the totals of the keys that it changes.
Whatever depends on the day or on limits (age, recency, segment, averages) is
worked out when the report is read, so all its rows have one evaluation date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.ratios import mean_price, unit_price
from starledger.operators.dimensions import attach
from starledger.plans.reports import finish_customer_report, finish_product_report
from starledger.plans.trends import dated
from starledger.streaming.state import keep_contributions

#: The columns of the order lines that the reports add up or count.
REPORT_COLUMNS = ["order_number", "product_key", "customer_key", "order_date", "sales_amount", "quantity"]


def stream_customer_report(
    spark: SparkSession, lines: DataFrame, customers: DataFrame, target: str, as_of=None, min_months: int = 12, vip_spend=5000
) -> DataFrame:
    """Bring the totals in ``target`` up to date with the streamed lines; return the customer report for ``as_of``."""
    rows = attach(dated(lines), customers, "customer_key", (), "dim_customer_key").select("dim_customer_key", *REPORT_COLUMNS)
    totals = keep_contributions(spark, rows, target, "dim_customer_key", {
        "total_sales": (F.sum, "sales_amount"),
        "total_quantity": (F.sum, "quantity"),
        "first_order_date": (F.min, "order_date"),
        "last_order_date": (F.max, "order_date"),
    }, {"total_orders": "order_number", "total_products": "product_key"})
    return finish_customer_report(totals, customers, as_of, min_months, vip_spend)


def stream_product_report(
    spark: SparkSession, lines: DataFrame, products: DataFrame, target: str, high_above=50000, mid_below=500000
) -> DataFrame:
    """Bring the totals in ``target`` up to date with the streamed lines; return the product report."""
    rows = attach(lines, products, "product_key", (), "dim_product_key").select("dim_product_key", *REPORT_COLUMNS)
    totals = keep_contributions(spark, rows, target, "dim_product_key", {
        "total_sales": (F.sum, "sales_amount"),
        "total_quantity": (F.sum, "quantity"),
        "first_sale_date": (F.min, "order_date"),
        "last_sale_date": (F.max, "order_date"),
        "unit_price_sum": (F.sum, unit_price()),
        "unit_price_lines": (F.sum, unit_price().isNotNull().cast("long")),
    }, {"total_orders": "order_number", "total_customers": "customer_key"})
    priced = totals.withColumn("avg_selling_price", mean_price("unit_price_sum", "unit_price_lines"))
    return finish_product_report(priced, products, high_above, mid_below)

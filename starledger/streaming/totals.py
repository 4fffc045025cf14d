"""Streams of totals: the monthly sales trend, per-customer totals and the lateness of arriving lines per order month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.calendar import MICROS_PER_DAY, micros_since_utc_midnight, month_start
from starledger.functions.ratios import money
from starledger.plans.quality import LATE_AFTER_DAYS
from starledger.plans.trends import dated
from starledger.streaming.state import keep_totals


def stream_sales_by_month(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Keep the monthly sales trend in ``target`` current with the streamed lines; return it."""
    rows = dated(lines).withColumn("order_date", month_start("order_date"))
    measures = {"total_sales": F.sum("sales_amount"), "total_quantity": F.sum("quantity")}
    months = keep_totals(spark, rows, target, "order_date", measures, {"total_customers": "customer_key"})
    return months.select("order_date", money("total_sales").alias("total_sales"), "total_customers", "total_quantity").orderBy("order_date")


def stream_customer_totals(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Keep per-customer lines, orders, units, sales and last order date current; return them."""
    totals = keep_totals(spark, lines, target, "customer_key", {
        "lines": F.count(F.lit(1)),
        "total_quantity": F.sum("quantity"),
        "total_sales": F.sum("sales_amount"),
        "last_order_date": F.max("order_date"),
    }, {"total_orders": "order_number"})
    return totals.select("customer_key", "lines", "total_orders", "total_quantity", money("total_sales").alias("total_sales"), "last_order_date")


def stream_late_arrivals(spark: SparkSession, lines: DataFrame, target: str, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per order month: lines, late lines, greatest delay in days and latest arrival; return them."""
    delay = micros_since_utc_midnight("loaded_at", "order_date")
    return keep_totals(spark, dated(lines).withColumn("order_month", month_start("order_date")), target, "order_month", {
        "lines": F.count(F.lit(1)),
        "late_lines": F.count(F.when(delay > F.lit(late_after_days * MICROS_PER_DAY), True)),
        "max_delay_days": F.max(F.call_function("div", delay, F.lit(MICROS_PER_DAY))).cast("long"),
        "last_loaded_at": F.max("loaded_at"),
    })


SALES_BY_MONTH_STREAM_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_date, sum(sales_amount) AS total_sales,
       count(DISTINCT customer_key) AS total_customers, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""

CUSTOMER_TOTALS_STREAM_SQL = """
SELECT customer_key, count(*) AS lines, count(DISTINCT order_number) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, sum(sales_amount) AS total_sales,
       max(order_date) AS last_order_date
FROM fact_sales GROUP BY 1
"""

LATE_ARRIVALS_STREAM_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS lines,
       count(*) FILTER (WHERE loaded_at > CAST(order_date AS TIMESTAMPTZ) + INTERVAL 30 DAY) AS late_lines,
       max(CAST(trunc((epoch_us(loaded_at) - epoch_us(CAST(order_date AS TIMESTAMPTZ))) / 86400000000.0) AS BIGINT))
         AS max_delay_days,
       max(loaded_at) AS last_loaded_at
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
"""

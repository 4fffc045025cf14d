"""Sales over time: monthly trends, keyed three ways, and monthly category sales.

All monthly trends aggregate the dated order lines once per month (partial
aggregation on the map side, so the shuffle carries one row per month and
task, plus one per distinct customer for the exact distinct count) and then
derive the key's presentation: year and month numbers, the month's first day,
or a text label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.calendar import month_label, month_start
from starledger.operators.dimensions import attach


def dated(sales: DataFrame) -> DataFrame:
    """Order lines that have an order date."""
    return sales.where(F.col("order_date").isNotNull())


def monthly_measures(sales: DataFrame) -> DataFrame:
    """Per month of dated lines: month start, sales, distinct customers and units."""
    return (
        dated(sales)
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            F.sum("sales_amount").alias("total_sales"),
            F.count_distinct("customer_key").alias("total_customers"),
            F.sum("quantity").alias("total_quantity"),
        )
    )


MEASURES = ["total_sales", "total_customers", "total_quantity"]


def sales_by_year_month(sales: DataFrame) -> DataFrame:
    """Sales, distinct customers and units per calendar year and month number."""
    m = monthly_measures(sales)
    return m.select(
        F.year("month").alias("Year"), F.month("month").alias("Month"), *MEASURES
    ).orderBy("Year", "Month")


def sales_by_month(sales: DataFrame) -> DataFrame:
    """The monthly trend keyed by the first day of each month."""
    m = monthly_measures(sales)
    return m.select(F.col("month").alias("order_date"), *MEASURES).orderBy("order_date")


def sales_by_month_label(sales: DataFrame) -> DataFrame:
    """The monthly trend keyed by a text label such as ``2013-jan``, sorted as text."""
    m = monthly_measures(sales)
    return m.select(month_label("month").alias("order_date"), *MEASURES).orderBy("order_date")


def monthly_sales_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly sales, units and distinct orders per product category over dated lines.

    Lines whose product is missing, or has no category, fall in the null category.
    """
    lines = attach(dated(sales), products, "product_key", ["category"])
    return lines.groupBy(month_start("order_date").alias("order_month"), "category").agg(
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.count_distinct("order_number").alias("total_orders"),
    )


def approx_monthly_distinct_customers(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Monthly sales and lines with a HyperLogLog++ estimate of distinct customers.

    The estimate needs one fixed-size sketch per month and task instead of
    shuffling every distinct customer; ``rsd`` is the target relative
    standard deviation.
    """
    return dated(sales).groupBy(month_start("order_date").alias("order_month")).agg(
        F.sum("sales_amount").alias("total_sales"),
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customer_key", rsd).alias("approx_customers"),
    )


SALES_BY_YEAR_MONTH_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS "Year",
       CAST(month(order_date) AS INTEGER) AS "Month",
       sum(sales_amount) AS total_sales,
       count(DISTINCT customer_key) AS total_customers,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales
WHERE order_date IS NOT NULL
GROUP BY 1, 2
ORDER BY 1, 2
"""

SALES_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_date,
       sum(sales_amount) AS total_sales,
       count(DISTINCT customer_key) AS total_customers,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales
WHERE order_date IS NOT NULL
GROUP BY 1
ORDER BY 1
"""

SALES_BY_MONTH_LABEL_SQL = """
SELECT lower(strftime(order_date, '%Y-%b')) AS order_date,
       sum(sales_amount) AS total_sales,
       count(DISTINCT customer_key) AS total_customers,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales
WHERE order_date IS NOT NULL
GROUP BY 1
ORDER BY 1
"""

MONTHLY_SALES_BY_CATEGORY_SQL = """
SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS order_month,
       p.category,
       sum(f.sales_amount) AS total_sales,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT f.order_number) AS total_orders
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2
"""

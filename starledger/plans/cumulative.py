"""Cumulative analyses: running spend, threshold crossings, yearly running
totals, new customers per month and cohort activity.

Running totals per customer are computed over per-day sums (see
``starledger.operators.running``), never over a window of raw lines, so a
customer holding a large share of all lines does not end up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.calendar import month_start, year_start
from starledger.functions.ratios import money
from starledger.operators.running import threshold_dates, with_running_total
from starledger.plans.trends import dated


def customer_running_sales(sales: DataFrame) -> DataFrame:
    """Every order line with its customer's spend through the line's order date (``total``)."""
    return with_running_total(sales, "customer_key", "order_date", "sales_amount")


def customer_threshold_date(sales: DataFrame, threshold=10000) -> DataFrame:
    """Per customer, the earliest order date on which running spend reaches ``threshold``."""
    out = threshold_dates(sales, [threshold]).select("customer_key", "min_date")
    return out.orderBy(F.col("min_date").asc_nulls_last())


def customer_threshold_dates_multi(sales: DataFrame, thresholds: Sequence = (1000, 10000, 100000)) -> DataFrame:
    """``customer_threshold_date`` for several thresholds in one pass over the lines."""
    return threshold_dates(sales, list(thresholds)).select("threshold", "customer_key", "min_date")


def yearly_cumulative_sales(sales: DataFrame) -> DataFrame:
    """Yearly sales and mean price with running sales and the running mean of yearly mean prices.

    The running windows see one row per year, so their single partition is tiny.
    """
    yearly = (
        dated(sales)
        .groupBy(year_start("order_date").alias("order_date"))
        .agg(
            F.sum("sales_amount").alias("total_sales"),
            F.sum("price").alias("_price_sum"),
            F.count("price").alias("_price_n"),
        )
        .withColumn("avg_price", F.col("_price_sum").cast("double") / F.col("_price_n"))
    )
    w = Window.orderBy("order_date")
    return yearly.select(
        "order_date",
        "total_sales",
        "avg_price",
        money(F.sum("total_sales").over(w)).alias("running_total_sales"),
        F.avg("avg_price").over(w).alias("moving_avg_price"),
    ).orderBy("order_date")


def customer_month_sales(sales: DataFrame) -> DataFrame:
    """Per non-null customer and month of dated lines: the month's sales."""
    lines = dated(sales).where(F.col("customer_key").isNotNull())
    return lines.groupBy("customer_key", month_start("order_date").alias("month")).agg(
        F.sum("sales_amount").alias("sales")
    )


def monthly_new_customers(sales: DataFrame) -> DataFrame:
    """Customers whose first dated order falls in each month, their sales there, and the running count."""
    firsts = customer_month_sales(sales).groupBy("customer_key").agg(
        F.min("month").alias("order_month"),
        F.min_by("sales", "month").alias("first_sales"),
    )
    per_month = firsts.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("new_customers"),
        money(F.sum("first_sales")).alias("first_month_sales"),
    )
    w = Window.orderBy("order_month")
    return per_month.withColumn("cumulative_customers", F.sum("new_customers").over(w)).orderBy("order_month")


def customer_cohort_activity(sales: DataFrame) -> DataFrame:
    """Customers grouped by first order month, with active customers and sales in each later month."""
    cm = customer_month_sales(sales)
    # One row per customer and active month: the window holds at most one row per month.
    with_cohort = cm.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_key")))
    months_since = (
        (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    ).cast("int")
    return with_cohort.groupBy("cohort_month", months_since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"),
        money(F.sum("sales")).alias("total_sales"),
    )


def customer_repeat_purchase_rate(sales: DataFrame) -> DataFrame:
    """Per month: active customers, those who had ordered in an earlier month, and their share.

    A customer is active in a month with at least one dated order line and
    returning there when their first dated order month is earlier.  The
    window sees one row per customer and active month, never the lines.
    """
    cm = customer_month_sales(sales)
    first_month = F.min("month").over(Window.partitionBy("customer_key"))
    flagged = cm.select("month", (F.col("month") > first_month).cast("int").alias("returning"))
    per_month = flagged.groupBy(F.col("month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("returning").alias("returning_customers"),
    )
    rate = F.col("returning_customers") / F.col("active_customers")
    return per_month.withColumn("repeat_rate", rate).orderBy("order_month")


CUSTOMER_RUNNING_SALES_SQL = """
SELECT *,
       sum(sales_amount) OVER (PARTITION BY customer_key ORDER BY order_date ASC NULLS LAST) AS total
FROM fact_sales
"""

CUSTOMER_THRESHOLD_DATE_SQL = """
SELECT customer_key, min(order_date) AS min_date
FROM (SELECT customer_key, order_date,
             sum(sales_amount) OVER (PARTITION BY customer_key ORDER BY order_date ASC NULLS LAST) AS total
      FROM fact_sales) running
WHERE total >= 10000
GROUP BY customer_key
ORDER BY min_date ASC NULLS LAST
"""

CUSTOMER_THRESHOLD_DATES_MULTI_SQL = """
WITH running AS (
  SELECT customer_key, order_date,
         sum(sales_amount) OVER (PARTITION BY customer_key ORDER BY order_date ASC NULLS LAST) AS total
  FROM fact_sales),
levels AS (SELECT CAST(t AS DECIMAL(28,2)) AS threshold FROM (VALUES (1000), (10000), (100000)) v(t))
SELECT l.threshold, r.customer_key, min(r.order_date) AS min_date
FROM running r JOIN levels l ON r.total >= l.threshold
GROUP BY l.threshold, r.customer_key
"""

YEARLY_CUMULATIVE_SALES_SQL = """
WITH yearly AS (
  SELECT CAST(date_trunc('year', order_date) AS DATE) AS order_date,
         sum(sales_amount) AS total_sales,
         CAST(avg(price) AS DOUBLE) AS avg_price
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT order_date, total_sales, avg_price,
       sum(total_sales) OVER (ORDER BY order_date) AS running_total_sales,
       avg(avg_price) OVER (ORDER BY order_date) AS moving_avg_price
FROM yearly ORDER BY order_date
"""

MONTHLY_NEW_CUSTOMERS_SQL = """
WITH firsts AS (
  SELECT customer_key, date_trunc('month', min(order_date)) AS fm
  FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1),
counts AS (SELECT fm, count(*) AS new_customers FROM firsts GROUP BY 1),
sales AS (
  SELECT fi.fm, sum(x.sales_amount) AS first_month_sales
  FROM fact_sales x JOIN firsts fi
    ON x.customer_key = fi.customer_key AND date_trunc('month', x.order_date) = fi.fm
  GROUP BY 1)
SELECT CAST(c.fm AS DATE) AS order_month, c.new_customers, s.first_month_sales,
       CAST(sum(c.new_customers) OVER (ORDER BY c.fm) AS BIGINT) AS cumulative_customers
FROM counts c LEFT JOIN sales s ON c.fm = s.fm
ORDER BY 1
"""

CUSTOMER_COHORT_ACTIVITY_SQL = """
WITH r AS (
  SELECT customer_key, date_trunc('month', order_date) AS m, sales_amount
  FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL),
c AS (SELECT customer_key, min(m) AS cm FROM r GROUP BY 1)
SELECT CAST(c.cm AS DATE) AS cohort_month,
       CAST(12 * (year(r.m) - year(c.cm)) + month(r.m) - month(c.cm) AS INTEGER) AS months_since,
       count(DISTINCT r.customer_key) AS active_customers,
       sum(r.sales_amount) AS total_sales
FROM r JOIN c USING (customer_key)
GROUP BY 1, 2
"""

CUSTOMER_REPEAT_PURCHASE_RATE_SQL = """
WITH cm AS (
  SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS m
  FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL),
firsts AS (SELECT customer_key, min(m) AS fm FROM cm GROUP BY 1)
SELECT cm.m AS order_month,
       count(*) AS active_customers,
       CAST(count(*) FILTER (WHERE cm.m > firsts.fm) AS BIGINT) AS returning_customers,
       count(*) FILTER (WHERE cm.m > firsts.fm) / count(*) AS repeat_rate
FROM cm JOIN firsts USING (customer_key)
GROUP BY 1
ORDER BY 1
"""

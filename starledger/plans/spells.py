"""How long customers keep buying, and how long until they return."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.calendar import month_start
from starledger.functions.ratios import money
from starledger.plans.trends import dated


def known_customers(sales: DataFrame) -> DataFrame:
    """Dated order lines that name a customer."""
    return dated(sales).where(F.col("customer_key").isNotNull())


def customer_purchase_spells(sales: DataFrame, gap: int = 90) -> DataFrame:
    """Per customer and period of steady buying: its dates, orders and sales, and the pause before it.

    A spell lasts as long as each order day follows the one before by at most
    ``gap`` days.  It has ended once the last order date of all customers is
    further away than that.

    Spells are cut along each customer's order days, of which there are no more
    than the calendar has, and lines are summed per order and day before they
    look up their spell.  So a customer with most of the lines is no single task.
    """
    rows = known_customers(sales)
    in_order = Window.partitionBy("customer_key").orderBy("order_date")
    pause = F.date_diff("order_date", F.lag("order_date").over(in_order))
    days = (
        rows.select("customer_key", "order_date").distinct().withColumn("pause", pause)
        .withColumn("begins", F.col("pause").isNull() | (F.col("pause") > gap))
        .withColumn("spell", F.sum(F.col("begins").cast("int")).over(in_order).cast("int"))
        .select("customer_key", "order_date", "spell", F.when(F.col("begins"), F.col("pause")).alias("pause"))
    )
    orders = rows.groupBy("customer_key", "order_date", "order_number").agg(F.sum("sales_amount").alias("sales"))
    latest = rows.agg(F.max("order_date")).scalar()
    return orders.join(days, ["customer_key", "order_date"]).groupBy("customer_key", "spell").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_number").alias("total_orders"),
        money(F.sum("sales")).alias("total_sales"),
        F.max("pause").alias("pause_before"),
    ).withColumn("ended", F.date_diff(latest, "last_order_date") > gap)


def repurchase_survival(sales: DataFrame) -> DataFrame:
    """Per month of first orders and number of days: the share of its customers who have not ordered again by then.

    Customers without a second order day count for as long as they could be
    watched, up to the last order date of all, so months with recent customers
    are not judged too early (the product-limit estimate).  There is a row for each
    number of days after which someone of the month orders again.
    """
    rows = known_customers(sales)
    latest = rows.agg(F.max("order_date")).scalar()
    in_order = Window.partitionBy("customer_key").orderBy("order_date")
    first_two = rows.select("customer_key", "order_date").distinct().withColumn("n", F.row_number().over(in_order)).where("n <= 2")
    customers = first_two.groupBy("customer_key").agg(F.min("order_date").alias("first"), F.max(F.when(F.col("n") == 2, F.col("order_date"))).alias("second"))
    per_day = customers.groupBy(month_start("first").alias("cohort_month"), F.date_diff(F.coalesce("second", latest), "first").alias("days")).agg(
        F.count(F.lit(1)).alias("customers"), F.count("second").alias("reordered")
    )
    month = Window.partitionBy("cohort_month")
    at_risk = F.sum("customers").over(month.orderBy(F.desc("days")))
    waits = 1 - F.col("reordered") / F.col("at_risk")
    return (
        per_day.withColumn("at_risk", at_risk).where("reordered > 0")
        .withColumn("waiting_share", F.product(waits).over(month.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)))
        .select("cohort_month", "days", "at_risk", "reordered", "waiting_share")
    )


CUSTOMER_PURCHASE_SPELLS_SQL = """
WITH f AS (SELECT * FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL),
g AS (SELECT *, order_date - lag(order_date) OVER w AS pause FROM (SELECT DISTINCT customer_key, order_date FROM f) WINDOW w AS (PARTITION BY customer_key ORDER BY order_date)),
s AS (SELECT *, 1 + count(*) FILTER (WHERE pause > 90) OVER (PARTITION BY customer_key ORDER BY order_date) AS spell FROM g)
SELECT customer_key, spell, min(order_date) AS first_order_date, max(order_date) AS last_order_date, count(DISTINCT order_number) AS total_orders,
       sum(sales_amount) AS total_sales, max(pause) FILTER (WHERE pause > 90) AS pause_before,
       (SELECT max(order_date) FROM f) - max(order_date) > 90 AS ended
FROM f JOIN s USING (customer_key, order_date) GROUP BY 1, 2
"""

REPURCHASE_SURVIVAL_SQL = """
WITH d AS (SELECT DISTINCT customer_key, order_date FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL),
c AS (SELECT customer_key, min(order_date) AS a, list_sort(list(order_date))[2] AS b FROM d GROUP BY 1),
t AS (SELECT CAST(date_trunc('month', a) AS DATE) AS cohort_month, coalesce(b, (SELECT max(order_date) FROM d)) - a AS days, b IS NOT NULL AS again FROM c),
r AS (
  SELECT e.cohort_month, e.days, (SELECT count(*) FROM t WHERE t.cohort_month = e.cohort_month AND t.days >= e.days) AS at_risk, count(*) AS reordered
  FROM t e WHERE again GROUP BY 1, 2)
SELECT *, product(1 - reordered / at_risk) OVER (PARTITION BY cohort_month ORDER BY days) AS waiting_share FROM r
"""

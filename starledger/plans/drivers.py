"""Why sales changed between two periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.ratios import cents_quotient, cents_to_money, money
from starledger.operators.dimensions import attach

BASE = (dt.date(2013, 1, 1), dt.date(2013, 6, 30))
CURRENT = (dt.date(2014, 1, 1), dt.date(2014, 6, 30))


def sales_change_drivers(sales: DataFrame, products: DataFrame, base=BASE, current=CURRENT) -> DataFrame:
    """Per category: sales of both periods (first and last day), and what their difference comes from.

    new_customers and lost_customers are the sales of customers who bought
    anything at all in only one of the periods.  For all others, volume is what
    more units would have brought at the old mean price, price what the old mix
    of products costs more now, and mix the rest.  The five parts add up to the
    difference exactly.  Lines without a customer belong to one customer, and
    missing amounts and quantities count as 0.

    Lines are summed per customer and product first, so whether a customer came
    or left is found among no more rows than there are products.
    """
    was, now = F.col("order_date").between(*base), F.col("order_date").between(*current)
    total = lambda when, c: F.coalesce(F.sum(F.when(when, F.col(c))), F.lit(0))
    bought = sales.where(was | now).groupBy("customer_key", "product_key").agg(
        F.max(was).alias("was"), F.max(now).alias("now"),
        total(was, "sales_amount").alias("s0"), total(now, "sales_amount").alias("s1"),
        total(was, "quantity").alias("q0"), total(now, "quantity").alias("q1"),
    )
    customer = Window.partitionBy("customer_key")
    kept = F.col("had") & F.col("has")
    per_product = bought.withColumns({"had": F.max("was").over(customer), "has": F.max("now").over(customer)}).groupBy("product_key").agg(
        F.sum("s0").alias("base_sales"), F.sum("s1").alias("current_sales"),
        total(~F.col("had"), "s1").alias("came"), total(~F.col("has"), "s0").alias("left"),
        *(total(kept, c).alias(c) for c in ("s0", "s1", "q0", "q1")),
    )
    change = F.when((F.col("q0") > 0) & (F.col("q1") > 0), (F.col("s1") * 100).cast("decimal(24,0)") - cents_quotient("s0", "q1", "q0"))
    sums = ("base_sales", "current_sales", "came", "left", "s0", "s1", "q0", "q1", "price")
    volume = F.when(F.col("q0") > 0, cents_to_money(cents_quotient("s0", F.col("q1") - F.col("q0"), "q0"))).otherwise(0)
    return (
        attach(per_product.withColumn("price", change), products, "product_key", ["category"])
        .groupBy("category").agg(*(F.sum(c).alias(c) for c in sums))
        .select(
            "category", money("base_sales").alias("base_sales"), money("current_sales").alias("current_sales"),
            money("came").alias("new_customers"), money(-F.col("left")).alias("lost_customers"),
            money(volume).alias("volume"), F.coalesce(cents_to_money("price"), F.lit(0)).cast("decimal(28,2)").alias("price"), "s0", "s1",
        )
        .withColumn("mix", money(F.col("s1") - F.col("s0") - F.col("volume") - F.col("price"))).drop("s0", "s1")
    )


SALES_CHANGE_DRIVERS_SQL = """
WITH l AS (
  SELECT f.customer_key, f.product_key, p.category, coalesce(sales_amount, 0) AS s, coalesce(quantity, 0) AS q, order_date < DATE '2013-07-01' AS old
  FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
  WHERE order_date BETWEEN DATE '2013-01-01' AND DATE '2013-06-30' OR order_date BETWEEN DATE '2014-01-01' AND DATE '2014-06-30'),
c AS (SELECT customer_key, bool_or(old) AS had, bool_or(NOT old) AS has FROM l GROUP BY 1),
t AS (SELECT l.*, had, has FROM l JOIN c ON l.customer_key IS NOT DISTINCT FROM c.customer_key),
p AS (
  SELECT category, product_key, coalesce(sum(s) FILTER (WHERE old), 0) AS s0, coalesce(sum(s) FILTER (WHERE NOT old), 0) AS s1,
         coalesce(sum(q) FILTER (WHERE old), 0) AS q0, coalesce(sum(q) FILTER (WHERE NOT old), 0) AS q1
  FROM t WHERE had AND has GROUP BY ALL),
k AS (
  SELECT category, sum(s0) AS s0, sum(s1) AS s1, sum(q0) AS q0, sum(q1) AS q1,
         coalesce(sum(s1 - CAST(s0 AS DOUBLE) * q1 / q0) FILTER (WHERE q0 > 0 AND q1 > 0), 0) AS price
  FROM p GROUP BY 1),
g AS (
  SELECT category, coalesce(sum(s) FILTER (WHERE old), 0) AS base_sales, coalesce(sum(s) FILTER (WHERE NOT old), 0) AS current_sales,
         coalesce(sum(s) FILTER (WHERE NOT had), 0) AS new_customers, -coalesce(sum(s) FILTER (WHERE NOT has), 0) AS lost_customers
  FROM t GROUP BY 1),
r AS (
  SELECT g.*, coalesce(s1 - s0, 0) AS rest, round(coalesce(CASE WHEN q0 > 0 THEN (q1 - q0) * CAST(s0 AS DOUBLE) / q0 END, 0), 2) AS volume,
         round(coalesce(price, 0), 2) AS price
  FROM g LEFT JOIN k ON g.category IS NOT DISTINCT FROM k.category)
SELECT category, base_sales, current_sales, new_customers, lost_customers, volume, price, round(rest - volume - price, 2) AS mix FROM r
"""

"""Customers that categories share, estimated from stored summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.calendar import month_start
from starledger.operators.dimensions import attach
from starledger.operators.ranking import with_position
from starledger.plans.spells import known_customers

#: Entries that a summary keeps, as a power of two: exact up to that many customers, beyond it off by about 0.8 percent.
ENTRIES = 14


def monthly_customer_sketches(sales: DataFrame, products: DataFrame, entries: int = ENTRIES) -> DataFrame:
    """Per order month and category (null where unknown): a summary of its customers, at most 8 bytes an entry.

    Summaries add up: those of several months give that of all of them.
    """
    lines = attach(known_customers(sales).select("order_date", "product_key", "customer_key"), products, "product_key", ["category"])
    return lines.groupBy(month_start("order_date").alias("order_month"), "category").agg(F.theta_sketch_agg("customer_key", entries).alias("customers"))


def category_customer_overlap(
    sketches: DataFrame, first_month: dt.date | None = None, last_month: dt.date | None = None, entries: int = ENTRIES
) -> DataFrame:
    """Per pair of categories: about how many customers each has in these months, and how many both and either.

    Takes the stored summaries; months are given by their first day, and all count by default.
    """
    if first_month:
        sketches = sketches.where(F.col("order_month") >= F.lit(first_month))
    if last_month:
        sketches = sketches.where(F.col("order_month") <= F.lit(last_month))
    merged = sketches.groupBy("category").agg(F.theta_union_agg("customers", entries).alias("sketch"))
    ranked = with_position(merged, F.asc_nulls_first("category"))
    partners = F.explode(F.sequence(F.lit(1).cast("long"), F.col("position") - 1)).alias("position")
    other = ranked.where("position > 1").select(F.col("category").alias("other_category"), F.col("sketch").alias("other"), partners)
    estimate = lambda sketch: F.theta_sketch_estimate(sketch).cast("long")
    return ranked.join(other, "position").select(
        "category", "other_category", estimate("sketch").alias("customers"), estimate("other").alias("other_customers"),
        estimate(F.theta_intersection("sketch", "other")).alias("both_customers"), estimate(F.theta_union("sketch", "other", entries)).alias("either_customers"),
    )


CATEGORY_CUSTOMER_OVERLAP_SQL = """
WITH b AS (
  SELECT DISTINCT p.category, f.customer_key FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
  WHERE order_date IS NOT NULL AND f.customer_key IS NOT NULL),
n AS (SELECT category, count(*) AS n FROM b GROUP BY 1),
s AS (SELECT x.category AS a, y.category AS b, count(*) AS n FROM b x JOIN b y ON x.customer_key = y.customer_key GROUP BY 1, 2)
SELECT x.category, y.category AS other_category, x.n AS customers, y.n AS other_customers, coalesce(s.n, 0) AS both_customers, x.n + y.n - coalesce(s.n, 0) AS either_customers
FROM n x JOIN n y ON x.category < y.category OR x.category IS NULL AND y.category IS NOT NULL
LEFT JOIN s ON s.a IS NOT DISTINCT FROM x.category AND s.b IS NOT DISTINCT FROM y.category
"""

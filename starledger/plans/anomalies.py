"""Days whose sales are unusual for their weekday and season."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions.ratios import money
from starledger.plans.trends import dated


def middle(values: Column) -> Column:
    """The median of an array without nulls: the mean of the middle two for an even number."""
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def unusual_sales_days(sales: DataFrame, factor: float = 5, weeks: int = 8) -> DataFrame:
    """Calendar days, those without lines included, whose sales are far from usual.

    Usual is the median of the same weekdays in the weeks before and after, and
    the usual deviation the median distance of these from it.  A few odd days move
    neither.  A day is far off if it differs by more than factor times that deviation.

    Lines are summed per day first; all that follows has one row per calendar day.
    """
    rows = dated(sales)
    totals = rows.groupBy("order_date").agg(F.sum("sales_amount").alias("sales"))
    calendar = rows.agg(F.min("order_date").alias("a"), F.max("order_date").alias("b")).select(F.explode(F.sequence("a", "b")).alias("order_date"))
    days = calendar.join(totals, "order_date", "left").select("order_date", money(F.coalesce("sales", F.lit(0))).alias("sales"))
    away = F.array(*(F.lit(7 * week) for week in range(-weeks, weeks + 1) if week))
    peers = days.select(F.explode(F.transform(away, lambda n: F.date_add("order_date", n))).alias("order_date"), F.col("sales").alias("peer"))
    compared = days.join(peers.groupBy("order_date").agg(F.collect_list("peer").alias("peers")), "order_date").withColumn("usual", middle(F.col("peers")))
    off = lambda value: F.abs(value - F.col("usual"))
    return (
        compared.withColumn("deviation", middle(F.transform("peers", off))).where(off(F.col("sales")) > F.lit(factor) * F.col("deviation"))
        .select("order_date", "sales", F.col("usual").cast("double").alias("usual_sales"), F.col("deviation").cast("double").alias("usual_deviation"))
    )


UNUSUAL_SALES_DAYS_SQL = """
WITH f AS (SELECT * FROM fact_sales WHERE order_date IS NOT NULL),
c AS (SELECT CAST(unnest(generate_series((SELECT min(order_date) FROM f), (SELECT max(order_date) FROM f), INTERVAL 1 DAY)) AS DATE) AS order_date),
d AS (SELECT order_date, coalesce(sum(sales_amount), 0) AS sales FROM c LEFT JOIN f USING (order_date) GROUP BY 1),
p AS (
  SELECT d.order_date, d.sales, CAST(e.sales AS DOUBLE) AS peer FROM d JOIN d e
  ON e.order_date <> d.order_date AND abs(e.order_date - d.order_date) <= 56 AND (e.order_date - d.order_date) % 7 = 0),
u AS (SELECT order_date, sales, median(peer) AS usual_sales FROM p GROUP BY 1, 2),
v AS (SELECT order_date, u.sales, usual_sales, median(abs(peer - usual_sales)) AS usual_deviation FROM u JOIN p USING (order_date) GROUP BY 1, 2, 3)
SELECT * FROM v WHERE abs(sales - usual_sales) > 5 * usual_deviation
"""

"""How reported sales figures change as late order lines come in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.calendar import month_start, utc_date
from starledger.functions.ratios import money, to_double
from starledger.plans.trends import dated


def monthly_sales_restatements(sales: DataFrame) -> DataFrame:
    """Per order month and month of loading (UTC): what was added, the sales figure reported then, and its percentage of the last one.

    Months in which nothing arrived for an order month have no row.  The lines are
    summed first, so the running figures pass over one row per pair of months.
    The percentage is null if either figure is null or the last one is 0.
    """
    added = dated(sales).groupBy(month_start("order_date").alias("order_month"), month_start(utc_date("loaded_at")).alias("load_month")).agg(
        F.count(F.lit(1)).alias("added_lines"), money(F.sum("sales_amount")).alias("added_sales")
    )
    month = Window.partitionBy("order_month")
    reported = added.withColumns({
        "reported_sales": money(F.sum("added_sales").over(month.orderBy("load_month"))),
        "final": money(F.sum("added_sales").over(month)),
    })
    percent = to_double(F.col("reported_sales") * 100) / F.nullif(to_double("final"), F.lit(0.0))
    return reported.withColumn("reported_percent", percent).drop("final")


MONTHLY_SALES_RESTATEMENTS_SQL = """
WITH added AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
         CAST(date_trunc('month', loaded_at AT TIME ZONE 'UTC') AS DATE) AS load_month,
         count(*) AS added_lines, sum(sales_amount) AS added_sales
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2
), reported AS (
  SELECT *, sum(added_sales) OVER (PARTITION BY order_month ORDER BY load_month) AS reported_sales,
         sum(added_sales) OVER (PARTITION BY order_month) AS final
  FROM added
)
SELECT order_month, load_month, added_lines, CAST(added_sales AS DECIMAL(28,2)) AS added_sales,
       CAST(reported_sales AS DECIMAL(28,2)) AS reported_sales,
       CAST(reported_sales * 100 AS DOUBLE) / nullif(CAST(final AS DOUBLE), 0) AS reported_percent
FROM reported
"""

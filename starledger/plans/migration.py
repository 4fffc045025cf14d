"""How customers move between segments from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.calendar import completed_months, month_start
from starledger.functions.labels import customer_segment
from starledger.plans.sql_snippets import completed_months_sql, customer_segment_sql
from starledger.plans.trends import dated


def customer_segment_migration(sales: DataFrame, min_months: int = 12, vip_spend=5000) -> DataFrame:
    """Per calendar month, the number of customers by segment at the previous and at this month's end.

    from_segment is null for customers who first ordered in the month.  Those
    who order nothing are counted as staying.

    A segment can only change in a month with an order, so only these months
    are worked out per customer.  How many stay without ordering follows from
    the number of customers that each segment has gained and lost until then.
    """
    months = dated(sales).where(F.col("customer_key").isNotNull()).groupBy("customer_key", month_start("order_date").alias("order_month")).agg(
        F.sum("sales_amount").alias("sales"), F.min("order_date").alias("first"), F.max("order_date").alias("last")
    )
    in_order = Window.partitionBy("customer_key").orderBy("order_month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    segment = customer_segment(completed_months(F.min("first").over(so_far), F.col("last")), F.sum("sales").over(so_far), min_months, vip_spend)
    moves = (
        months.withColumn("to_segment", segment).withColumn("from_segment", F.lag("to_segment").over(in_order))
        .groupBy("order_month", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))
    )
    # From here on there are a few rows per calendar month.
    calendar = moves.agg(F.min("order_month").alias("a"), F.max("order_month").alias("b")).select(
        F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("order_month"),
    ).select("order_month", F.explode(F.array(*map(F.lit, ("New", "Regular", "VIP")))).alias("segment"))
    gained = moves.select("order_month", F.col("to_segment").alias("segment"), F.col("customers").alias("gained"), F.lit(0).alias("left"))
    lost = moves.where("from_segment is not null").select("order_month", F.col("from_segment").alias("segment"), F.lit(0), F.col("customers"))
    changes = calendar.select("*", F.lit(0).alias("gained"), F.lit(0).alias("left")).union(gained).union(lost)
    before = Window.partitionBy("segment").orderBy("order_month").rowsBetween(Window.unboundedPreceding, -1)
    idle = (
        changes.groupBy("order_month", "segment").agg(F.sum("gained").alias("gained"), F.sum("left").alias("left"))
        .withColumn("idle", F.coalesce(F.sum(F.col("gained") - F.col("left")).over(before), F.lit(0)) - F.col("left"))
        .select("order_month", F.col("segment").alias("from_segment"), F.col("segment").alias("to_segment"), F.col("idle").alias("customers"))
    )
    total = moves.union(idle).groupBy("order_month", "from_segment", "to_segment").agg(F.sum("customers").alias("customers"))
    return total.where("customers > 0")


CUSTOMER_SEGMENT_MIGRATION_SQL = f"""
WITH l AS (SELECT * FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(order_date)), date_trunc('month', max(order_date)),
                                     INTERVAL 1 MONTH)) AS DATE) AS m FROM l),
h AS (
  SELECT m, customer_key, sum(sales_amount) AS spend,
         {completed_months_sql('min(order_date)', 'max(order_date)')} AS life_span
  FROM months JOIN l ON l.order_date < m + INTERVAL 1 MONTH GROUP BY 1, 2),
s AS (SELECT m, customer_key, {customer_segment_sql('life_span', 'spend')} AS segment FROM h)
SELECT t.m AS order_month, f.segment AS from_segment, t.segment AS to_segment, count(*) AS customers
FROM s t LEFT JOIN s f ON f.customer_key = t.customer_key AND f.m + INTERVAL 1 MONTH = t.m
GROUP BY 1, 2, 3
"""

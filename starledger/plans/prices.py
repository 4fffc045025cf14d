"""Prices over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.plans.trends import dated


def price_before_order(sales: DataFrame) -> DataFrame:
    """Every order line with its product's last price before that day, and the change since.

    previous_date is the latest earlier day on which any line of the product has
    a price, and previous_price the highest one of that day.  Both are null
    without such a day, and for undated lines.

    The search runs over one row per product and day, so a product that makes up
    most of the lines is no more work than its days.  The lines then only look up
    their own product and day.
    """
    daily = dated(sales).groupBy(F.col("product_key").alias("sold"), F.col("order_date").alias("on")).agg(F.max("price").alias("highest"))
    earlier = Window.partitionBy("sold").orderBy("on").rowsBetween(Window.unboundedPreceding, -1)
    last = F.last(F.when(F.col("highest").isNotNull(), F.struct("on", "highest")), ignorenulls=True).over(earlier)
    before = daily.select("sold", "on", last.alias("before"))
    same_day = (sales["product_key"] == before["sold"]) & (sales["order_date"] == before["on"])
    return sales.join(before, same_day, "left").select(
        "order_number", "product_key", "order_date", "price",
        F.col("before.on").alias("previous_date"), F.col("before.highest").alias("previous_price"),
        (F.col("price") - F.col("before.highest")).cast("decimal(19,2)").alias("price_change"),
    )


PRICE_BEFORE_ORDER_SQL = """
WITH d AS (SELECT product_key, order_date, max(price) AS price FROM fact_sales WHERE order_date IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2)
SELECT f.order_number, f.product_key, f.order_date, f.price, d.order_date AS previous_date, d.price AS previous_price, f.price - d.price AS price_change
FROM fact_sales f ASOF LEFT JOIN d ON f.product_key = d.product_key AND f.order_date > d.order_date
"""

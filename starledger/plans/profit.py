"""What products earn after their cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.ratios import money
from starledger.operators.dimensions import attach


def product_profitability(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per fact product key: sales, cost, gross profit and margin of its lines, dated or not.

    A line is costed if its amount, its quantity and the product's cost are
    known; the sums cover costed lines only and are null without any.  Returns
    count negatively.  A product has one cost, so the lines are aggregated per
    key before the dimension is joined.
    """
    known = F.col("sales_amount").isNotNull() & F.col("quantity").isNotNull()
    per_key = sales.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(known, True)).alias("known_lines"),
        F.sum(F.when(known, F.col("sales_amount"))).alias("known_sales"),
        F.sum(F.when(known, F.col("quantity"))).cast("decimal(20,0)").alias("known_units"),
    )
    priced = attach(per_key, products, "product_key", ["product_name", "category", "cost"])
    costed = F.col("cost").isNotNull()
    earned = priced.select(
        "product_key",
        "product_name",
        "category",
        "lines",
        (F.col("lines") - F.when(costed, F.col("known_lines")).otherwise(0)).alias("uncosted_lines"),
        money(F.when(costed, F.col("known_sales"))).alias("costed_sales"),
        money(F.col("known_units") * F.col("cost")).alias("total_cost"),
    ).withColumn("gross_profit", money(F.col("costed_sales") - F.col("total_cost")))
    margin = F.col("gross_profit").cast("double") * 100 / F.nullif(F.col("costed_sales").cast("double"), F.lit(0.0))
    return earned.withColumn("margin_percent", margin)


PRODUCT_PROFITABILITY_SQL = """
WITH l AS (
  SELECT f.product_key, p.product_name, p.category, f.sales_amount, f.quantity * p.cost AS line_cost,
         f.sales_amount IS NOT NULL AND f.quantity IS NOT NULL AND p.cost IS NOT NULL AS costed
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key),
g AS (
  SELECT product_key, product_name, category, count(*) AS lines, count(*) FILTER (WHERE NOT costed) AS uncosted_lines,
         sum(sales_amount) FILTER (WHERE costed) AS costed_sales, sum(line_cost) FILTER (WHERE costed) AS total_cost
  FROM l GROUP BY 1, 2, 3)
SELECT *, costed_sales - total_cost AS gross_profit,
       CAST(costed_sales - total_cost AS DOUBLE) * 100 / nullif(CAST(costed_sales AS DOUBLE), 0) AS margin_percent
FROM g
"""

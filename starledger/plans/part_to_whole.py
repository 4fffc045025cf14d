"""Part-to-whole analyses: each category's share of all sales or units.

Lines are aggregated per fact product key first, then joined to the product
dimension and regrouped by category, so only one row per product key and map
task is shuffled.  The grand totals are windows over the per-category rows,
a handful of rows, never over order lines.  Percentages are rounded exactly
(integer division of decimals), halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.ratios import money, round_half_away_ratio
from starledger.operators.dimensions import attach


def category_totals(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per category (null for missing or uncategorised products): sales, units and priced lines."""
    per_key = sales.groupBy("product_key").agg(
        F.sum("sales_amount").alias("s"),
        F.sum("quantity").alias("q"),
        F.count("quantity").alias("n"),
    )
    with_category = attach(per_key, products, "product_key", ["category"])
    return with_category.groupBy("category").agg(
        money(F.sum("s")).alias("total_sales"),
        F.sum("q").alias("units"),
        F.sum("n").alias("quantity_lines"),
    )


def category_sales_quantity_share(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: sales share in whole percent and the line-count ratio reported as quantity share.

    ``total_quantity`` counts lines with a quantity, ``overall_quantity`` is the
    number of categories, and ``quantity_percentage`` is their truncated integer
    quotient times 100.  This ratio is kept as the report has always defined
    it; ``category_quantity_share`` gives the true share of units.
    """
    everything = Window.partitionBy()
    t = category_totals(sales, products)
    overall_sales = money(F.sum("total_sales").over(everything))
    overall_quantity = F.count("total_quantity").over(everything)
    out = t.select(
        "category",
        "total_sales",
        F.col("quantity_lines").alias("total_quantity"),
    ).select("*", overall_sales.alias("overall_sales"), overall_quantity.alias("overall_quantity"))
    return out.select(
        "category",
        "total_sales",
        "total_quantity",
        "overall_sales",
        round_half_away_ratio("total_sales", "overall_sales", 100, 0).alias("sales_percentage"),
        "overall_quantity",
        (F.call_function("div", F.col("total_quantity"), F.col("overall_quantity")) * 100).alias(
            "quantity_percentage"
        ),
    )


def category_sales_share(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: sales, the grand total and the percentage of it to two places."""
    t = category_totals(sales, products)
    overall = money(F.sum("total_sales").over(Window.partitionBy()))
    out = t.select("category", "total_sales", overall.alias("overall_sales"))
    return out.select(
        "*", round_half_away_ratio("total_sales", "overall_sales", 100, 2).alias("percentage_sales")
    ).orderBy(F.col("category").desc_nulls_first())


def category_quantity_share(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: units sold and their share of all units, to two places."""
    t = category_totals(sales, products)
    overall = F.sum("units").over(Window.partitionBy())
    out = t.select("category", F.col("units").alias("total_quantity"), overall.alias("overall_quantity"))
    return out.select(
        "*", round_half_away_ratio("total_quantity", "overall_quantity", 100, 2).alias("quantity_percentage")
    )


_CATEGORY_SQL = """
WITH c AS (
  SELECT p.category, sum(f.sales_amount) AS total_sales, count(f.quantity) AS lines,
         CAST(sum(f.quantity) AS BIGINT) AS units
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  GROUP BY 1),
t AS (SELECT *, sum(total_sales) OVER () AS overall_sales, count(*) OVER () AS n_categories,
             sum(units) OVER () AS overall_units FROM c)
"""

# Rounding half away from zero in exact integer cents: sign * ((2|a| + |b|) // (2|b|)).
CATEGORY_SALES_QUANTITY_SHARE_SQL = _CATEGORY_SQL + """
SELECT category, total_sales, lines AS total_quantity, overall_sales,
       CAST(sign(total_sales) * ((200 * abs(CAST(total_sales * 100 AS HUGEINT)) + CAST(overall_sales * 100 AS HUGEINT))
            // (2 * CAST(overall_sales * 100 AS HUGEINT))) AS DOUBLE) AS sales_percentage,
       n_categories AS overall_quantity,
       CAST((lines // n_categories) * 100 AS BIGINT) AS quantity_percentage
FROM t
"""

CATEGORY_SALES_SHARE_SQL = _CATEGORY_SQL + """
SELECT category, total_sales, overall_sales,
       CAST(sign(total_sales) * ((20000 * abs(CAST(total_sales * 100 AS HUGEINT)) + CAST(overall_sales * 100 AS HUGEINT))
            // (2 * CAST(overall_sales * 100 AS HUGEINT))) AS DOUBLE) / 100 AS percentage_sales
FROM t
ORDER BY category DESC NULLS FIRST
"""

CATEGORY_QUANTITY_SHARE_SQL = _CATEGORY_SQL + """
SELECT category, units AS total_quantity, CAST(overall_units AS BIGINT) AS overall_quantity,
       CAST(sign(units) * ((20000 * abs(CAST(units AS HUGEINT)) + abs(CAST(overall_units AS HUGEINT)))
            // (2 * abs(CAST(overall_units AS HUGEINT)))) * sign(overall_units) AS DOUBLE) / 100 AS quantity_percentage
FROM t
"""

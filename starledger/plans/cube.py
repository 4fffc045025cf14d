"""Sales by every mix of month, product category and customer country, subtotals included."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions.calendar import month_start
from starledger.functions.ratios import money
from starledger.operators.dimensions import attach

DIMENSIONS = {"order_month": "month_total", "category": "category_total", "country": "country_total"}


def cells(finest: Column) -> Column:
    """The different cells that an array of finest cells falls into: for each dimension its flag, and its value where the flag is false."""
    def reached(kept: list[str]) -> Column:
        cell = lambda value: F.struct(
            *[F.lit(name not in kept).alias(flag) for name, flag in DIMENSIONS.items()],
            *[F.when(F.lit(name in kept), value(name)).alias(name) for name in DIMENSIONS],
        )
        if len(kept) == 1:  # plain values are compared faster than structs
            return F.transform(F.array_distinct(F.transform(finest, lambda one: one[kept[0]])), lambda one: cell(lambda name: one if name in kept else F.lit(None)))
        return F.array_distinct(F.transform(finest, lambda one: cell(lambda name: one[name])))

    return F.flatten(F.array(*(reached([name for name, keep in zip(DIMENSIONS, kept) if keep]) for kept in product([True, False], repeat=len(DIMENSIONS)))))


def counted_by_cell(placed: DataFrame, key: str, name: str) -> DataFrame:
    """Per cell, how many different non-null values ``key`` has, as ``name``.

    Keys with the same finest cells, such as most orders of a month, are counted together.
    """
    finest = placed.where(F.col(key).isNotNull()).groupBy(key).agg(F.sort_array(F.collect_set(F.struct(*DIMENSIONS))).alias("finest"))
    alike = finest.groupBy("finest").agg(F.count(F.lit(1)).alias("keys"))
    return alike.select("keys", F.inline(cells(F.col("finest")))).groupBy(*DIMENSIONS.values(), *DIMENSIONS).agg(F.sum("keys").alias(name))


def sales_cube(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, units, orders and customers per cell of the cube over month, category and country.

    A cell's flags tell the dimensions it totals over from those whose value is
    null (undated lines, unknown products and customers).  Orders and customers
    are counted exactly within each cell, so they don't add up across cells.

    Sums come from the finest cells.  For the counts, the finest cells of an order
    or customer are gathered, and the cells they fall into are listed once each.
    So nothing is shuffled, or held by a task, for each of the eight groupings.  A
    key has at most as many entries as there are finest cells, however many lines
    it has.
    """
    lines = sales.select("order_number", "product_key", "customer_key", month_start("order_date").alias("order_month"), "sales_amount", "quantity")
    sorted_out = attach(lines, products, "product_key", ["category"])
    by_customer = sorted_out.groupBy("customer_key", "order_month", "category").agg(F.sum("sales_amount").alias("sales_amount"), F.sum("quantity").alias("quantity"))
    located = attach(by_customer, customers, "customer_key", ["country"])
    finest = located.groupBy(*DIMENSIONS).agg(F.sum("sales_amount").alias("sales_amount"), F.sum("quantity").alias("quantity"))
    cell = [*DIMENSIONS.values(), *DIMENSIONS]
    sums = finest.select("sales_amount", "quantity", F.inline(cells(F.array(F.struct(*DIMENSIONS))))).groupBy(*cell).agg(
        money(F.sum("sales_amount")).alias("total_sales"), F.sum("quantity").alias("total_quantity")
    )
    orders = counted_by_cell(attach(sorted_out, customers, "customer_key", ["country"]), "order_number", "total_orders")
    buyers = counted_by_cell(located, "customer_key", "total_customers")
    parts = sums.unionByName(orders, allowMissingColumns=True).unionByName(buyers, allowMissingColumns=True)
    count = lambda name: F.coalesce(F.max(name), F.lit(0)).alias(name)
    return parts.groupBy(*cell).agg(F.max("total_sales").alias("total_sales"), F.max("total_quantity").alias("total_quantity"), count("total_orders"), count("total_customers"))


SALES_CUBE_SQL = """
WITH l AS (
  SELECT f.*, CAST(date_trunc('month', f.order_date) AS DATE) AS order_month, p.category, c.country
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  LEFT JOIN dim_customers c ON f.customer_key = c.customer_key)
SELECT grouping(order_month) = 1 AS month_total, grouping(category) = 1 AS category_total,
       grouping(country) = 1 AS country_total, order_month, category, country,
       sum(sales_amount) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT order_number) AS total_orders, count(DISTINCT customer_key) AS total_customers
FROM l GROUP BY CUBE (order_month, category, country)
"""

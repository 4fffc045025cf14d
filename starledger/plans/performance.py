"""Yearly performance of products and categories.

Sales are summed per year and fact product key before the product dimension
is joined, so the join and the regrouping by name or category see one row per
product and year instead of every order line.  Sums merge exactly: a group
whose amounts are all null stays null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.ratios import money
from starledger.operators.dimensions import attach
from starledger.operators.history import compare_with_history
from starledger.plans.trends import dated


def yearly_key_sales(sales: DataFrame) -> DataFrame:
    """Per order year and fact product key: the sum of sales over dated lines."""
    return dated(sales).groupBy(F.year("order_date").alias("order_year"), "product_key").agg(
        F.sum("sales_amount").alias("key_sales")
    )


def _yearly_by(sales: DataFrame, products: DataFrame, attribute: str) -> DataFrame:
    per_key = attach(yearly_key_sales(sales), products, "product_key", [attribute])
    return per_key.groupBy("order_year", attribute).agg(money(F.sum("key_sales")).alias("current_sales"))


def yearly_product_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per order year and product name; products sharing a name merge, nameless lines form one group."""
    return _yearly_by(sales, products, "product_name").orderBy(F.col("current_sales").asc_nulls_last())


def product_sales_change(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly sales per product name next to the name's previous recorded year and the difference."""
    yearly = compare_with_history(
        _yearly_by(sales, products, "product_name"), "product_name", "order_year", "current_sales"
    )
    return yearly.select("order_year", "product_name", "current_sales", "prev_sales", "sales_diff")


HISTORY_COLUMNS = [
    "current_sales",
    "avg_sales",
    "avg_diff",
    "avg_change",
    "prev_sales",
    "sales_diff",
    "sales_change",
]


def product_performance(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each product name's yearly sales against its own yearly mean and its previous year, labelled."""
    yearly = compare_with_history(
        _yearly_by(sales, products, "product_name"), "product_name", "order_year", "current_sales"
    )
    return yearly.select("order_year", "product_name", *HISTORY_COLUMNS).orderBy(
        F.col("product_name").asc_nulls_last(), "order_year"
    )


def yearly_category_performance(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's yearly sales against its own yearly mean and its previous year, labelled."""
    yearly = compare_with_history(
        _yearly_by(sales, products, "category"), "category", "order_year", "current_sales"
    )
    return yearly.select("order_year", "category", *HISTORY_COLUMNS)


def _ranked_products_by_year(sales: DataFrame, products: DataFrame, k: int, best: bool) -> DataFrame:
    """The ``k`` best (or worst) selling product keys of each year, ties broken by the smaller key.

    The rank filter directly follows the ranking window, so the planner
    inserts a partial per-partition group limit before the exchange and each
    year's final window sees at most ``k`` rows per map partition.
    """
    per_key = yearly_key_sales(sales).where(F.col("key_sales").isNotNull())
    by_sales = F.col("key_sales").desc() if best else F.col("key_sales").asc()
    w = Window.partitionBy("order_year").orderBy(by_sales, F.col("product_key").asc())
    ranked = per_key.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    named = attach(ranked, products, "product_key", ["product_name"])
    return named.select(
        "order_year",
        F.col("rank").cast("int").alias("rank"),
        "product_key",
        "product_name",
        F.col("key_sales").alias("total_sales"),
    ).orderBy("order_year", "rank")


def top_products_by_year(sales: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling product keys of each year, with names where known."""
    return _ranked_products_by_year(sales, products, k, best=True)


def bottom_products_by_year(sales: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` weakest-selling product keys among those sold in each year, with names where known.

    Rank 1 is the product with the least sales that year; products without a
    dated sale in a year are not ranked for it.
    """
    return _ranked_products_by_year(sales, products, k, best=False)


TOP_PRODUCTS_BY_YEAR_SQL = """
WITH per_key AS (
  SELECT CAST(year(order_date) AS INTEGER) AS order_year, product_key, sum(sales_amount) AS total_sales
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY order_year ORDER BY total_sales DESC, product_key ASC) AS INTEGER) AS rank
  FROM per_key WHERE total_sales IS NOT NULL)
SELECT r.order_year, r.rank, r.product_key, p.product_name, r.total_sales
FROM ranked r LEFT JOIN dim_products p ON r.product_key = p.product_key
WHERE r.rank <= 10
ORDER BY 1, 2
"""

BOTTOM_PRODUCTS_BY_YEAR_SQL = """
WITH per_key AS (
  SELECT CAST(year(order_date) AS INTEGER) AS order_year, product_key, sum(sales_amount) AS total_sales
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY order_year ORDER BY total_sales ASC, product_key ASC) AS INTEGER) AS rank
  FROM per_key WHERE total_sales IS NOT NULL)
SELECT r.order_year, r.rank, r.product_key, p.product_name, r.total_sales
FROM ranked r LEFT JOIN dim_products p ON r.product_key = p.product_key
WHERE r.rank <= 10
ORDER BY 1, 2
"""

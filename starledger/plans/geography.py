"""Sales by where customers live: the magnitude view of the customer dimension.

Sums and customers are found from one row per customer.  Orders are counted
from the different pairs of customer and order, hashed on both columns so one
large account still spreads over all partitions.  Only these rows are joined to
the customers, and the pairs carry no sums, so a task holds little for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.ratios import money
from starledger.operators.dimensions import attach


def sales_by_customer_country(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer country: sales, units, distinct orders and distinct buying customers.

    Lines whose customer is null, missing from the dimension or has no
    country form the null-country row; a null customer key is not counted as
    a customer.  Sorted by sales, largest first.
    """
    buyers = sales.groupBy("customer_key").agg(F.sum("sales_amount").alias("sales"), F.sum("quantity").alias("quantity"))
    totals = attach(buyers, customers, "customer_key", ["country"]).groupBy("country").agg(
        money(F.sum("sales")).alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.count_distinct("customer_key").alias("total_customers"),
    )
    placed = attach(sales.select("customer_key", "order_number").distinct(), customers, "customer_key", ["country"])
    orders = placed.groupBy(F.col("country").alias("order_country")).agg(F.count_distinct("order_number").alias("total_orders"))
    per_country = totals.join(orders, F.col("country").eqNullSafe(F.col("order_country")))
    return per_country.select("country", "total_sales", "total_quantity", "total_orders", "total_customers").orderBy(F.col("total_sales").desc_nulls_last(), F.col("country").asc_nulls_last())


SALES_BY_CUSTOMER_COUNTRY_SQL = """
SELECT c.country,
       sum(f.sales_amount) AS total_sales,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT f.order_number) AS total_orders,
       count(DISTINCT f.customer_key) AS total_customers
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY 1
ORDER BY 2 DESC NULLS LAST, 1 ASC NULLS LAST
"""

"""Approximate statistics that stay cheap at any scale.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``): each
task keeps one fixed-size sketch per group, so the shuffle no longer carries
every distinct value.  Percentiles use Greenwald-Khanna summaries
(``percentile_approx``), whose rank error is at most ``n / accuracy``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.ratios import money


def approx_product_distinct_buyers(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per fact product key: exact lines and sales, and an estimate of distinct buying customers."""
    return sales.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales_amount").alias("total_sales"),
        F.approx_count_distinct("customer_key", rsd).alias("approx_customers"),
    )


def approx_customer_spend_percentiles(
    sales: DataFrame, percentiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate percentiles of total spend per non-null customer, with the exact customer count.

    Spend is aggregated per customer first; the percentile summary then runs
    as one partial-and-final aggregate over the per-customer spends.
    """
    spends = (
        sales.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(F.sum("sales_amount").alias("spend"))
        .where(F.col("spend").isNotNull())
    )
    levels = F.array(*[F.lit(float(p)) for p in percentiles])
    summary = spends.agg(
        F.count(F.lit(1)).alias("customers"),
        F.percentile_approx("spend", levels, accuracy).alias("values"),
    )
    pairs = summary.select("customers", F.explode(F.arrays_zip(levels.alias("percentile"), F.col("values"))).alias("p"))
    return pairs.select(
        F.col("p.percentile").alias("percentile"),
        "customers",
        money(F.col("p.values")).alias("spend"),
    )


APPROX_MONTHLY_DISTINCT_CUSTOMERS_EXACT_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, sum(sales_amount) AS total_sales,
       count(*) AS lines, count(DISTINCT customer_key) AS approx_customers
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
"""

APPROX_PRODUCT_DISTINCT_BUYERS_EXACT_SQL = """
SELECT product_key, count(*) AS lines, sum(sales_amount) AS total_sales,
       count(DISTINCT customer_key) AS approx_customers
FROM fact_sales GROUP BY 1
"""

"""Models over the sales: straight-line monthly trends per category and
behaviour clusters of customers.

The trend fit is ordinary least squares solved in closed form from five
sums per category, all exact decimals or integers, so it is one aggregation
with no iteration.  Customer clusters use Spark ML's distributed k-means on
standardised recency, frequency and spend.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.functions.calendar import as_of_date, completed_months, month_index, month_start
from starledger.operators.dimensions import attach, regroup_by_dimension
from starledger.plans.trends import dated
from starledger.session import shared_root

EXACT = T.DecimalType(38, 2)


def category_month_points(sales: DataFrame, products: DataFrame, base_year: int = 2011) -> DataFrame:
    """Per category and month: x, months since January of ``base_year``, and y, the month's sales."""
    per_key = dated(sales).groupBy(month_start("order_date").alias("month"), "product_key").agg(
        F.sum("sales_amount").alias("s")
    )
    with_category = attach(per_key, products, "product_key", ["category"])
    points = with_category.groupBy("category", "month").agg(F.sum("s").alias("y"))
    return points.where(F.col("y").isNotNull()).select(
        "category", month_index("month", base_year).cast("long").alias("x"), "y"
    )


def monthly_sales_trend_fit(sales: DataFrame, products: DataFrame, base_year: int = 2011) -> DataFrame:
    """Least-squares line of monthly sales per category and its forecast for the next month."""
    pts = category_month_points(sales, products, base_year)
    x, y = F.col("x"), F.col("y").cast(EXACT)
    sums = pts.groupBy("category").agg(
        F.count(F.lit(1)).alias("months"),
        F.sum(x).alias("sx"),
        F.sum(x * x).alias("sxx"),
        F.sum(y).alias("sy"),
        F.sum(y * x).alias("sxy"),
        F.max(x).alias("xmax"),
    )
    n, sx, sxx, sy, sxy = (F.col(c) for c in ["months", "sx", "sxx", "sy", "sxy"])
    den = n * sxx - sx * sx  # exact integer; 0 when all x are equal
    num = sxy * n - sy * sx  # exact decimal: slope = num / den
    ok = (n >= 2) & (den != 0)
    slope = num.cast("double") / den.cast("double")
    intercept_num = sy * den - num * sx  # intercept = intercept_num / (n * den)
    forecast_num = intercept_num + num * n * (F.col("xmax") + 1)
    scale = (n * den).cast("double")
    return sums.select(
        "category",
        "months",
        F.when(ok, slope).alias("slope"),
        F.when(ok, intercept_num.cast("double") / scale).alias("intercept"),
        F.when(ok, forecast_num.cast("double") / scale).alias("forecast"),
    )


def customer_rfm(sales: DataFrame, customers: DataFrame, as_of=None) -> DataFrame:
    """Per dimension customer with dated sales: recency in months, distinct orders and spend."""
    per = dated(sales).groupBy("customer_key").agg(
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_number").alias("frequency"),
        F.sum("sales_amount").alias("monetary"),
    )
    return per.join(customers.select("customer_key"), "customer_key", "left_semi").select(
        "customer_key",
        completed_months("last_order_date", as_of_date(as_of)).alias("recency"),
        "frequency",
        F.coalesce(F.col("monetary"), F.lit(0)).cast("decimal(28,2)").alias("monetary"),
    )


def customer_rfm_clusters(
    sales: DataFrame, customers: DataFrame, k: int = 4, as_of=None, seed: int = 7, max_iter: int = 40
) -> DataFrame:
    """Behaviour clusters of customers by recency, order frequency and spend (k-means).

    Features are log-scaled (spend and frequency are heavy-tailed) and
    standardised so that no single measure dominates the distance.  The
    per-customer features are checkpointed to the shared checkpoint folder
    first: scaling, every k-means pass and the final assignment then read that
    one row per customer instead of rescanning and rejoining the order lines,
    and a lost executor recomputes from the checkpoint, not from the scan.
    Returns the RFM measures, the cluster id and ``spend_rank``, the cluster's
    rank by mean spend (1 = highest spending cluster).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    rfm = customer_rfm(sales, customers, as_of)
    shared_root(rfm.sparkSession)
    feats = rfm.select(
        "*",
        F.log1p(F.greatest(F.col("recency"), F.lit(0)).cast("double")).alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0)).cast("double")).alias("_m"),
    ).checkpoint(eager=True)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(feats)
    assigned = model.transform(feats).select("customer_key", "recency", "frequency", "monetary", "cluster")
    # At most k rows: one per cluster, so the window and the broadcast are bounded by k.
    per_cluster = assigned.groupBy("cluster").agg(F.avg("monetary").alias("_mean_spend"))
    ranks = per_cluster.select(
        "cluster", F.row_number().over(Window.orderBy(F.col("_mean_spend").desc(), "cluster")).alias("spend_rank")
    )
    return assigned.join(F.broadcast(ranks), "cluster").select(
        "customer_key", "recency", "frequency", "monetary", "cluster", "spend_rank"
    )


MONTHLY_SALES_TREND_FIT_SQL = """
WITH pts AS (
  SELECT p.category, 12 * (year(f.order_date) - 2011) + month(f.order_date) - 1 AS x,
         sum(f.sales_amount) AS y
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2),
s AS (SELECT category, count(*) AS months, regr_slope(CAST(y AS DOUBLE), x) AS slope,
             regr_intercept(CAST(y AS DOUBLE), x) AS intercept, max(x) AS xmax, count(DISTINCT x) AS dx
      FROM pts WHERE y IS NOT NULL GROUP BY 1)
SELECT category, months,
       CASE WHEN months >= 2 AND dx > 1 THEN slope END AS slope,
       CASE WHEN months >= 2 AND dx > 1 THEN intercept END AS intercept,
       CASE WHEN months >= 2 AND dx > 1 THEN intercept + slope * (xmax + 1) END AS forecast
FROM s
"""

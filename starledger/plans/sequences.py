"""What customers buy after what."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.plans.spells import known_customers
from starledger.session import shared_root


def frequent_product_sequences(sales: DataFrame, products: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Sequences of two or three products, bought on different days, that at least min_percent percent of all customers follow.

    Other purchases may lie between, and a product may recur.  next_share is the
    share of those who bought all but the last product, in this order, and went
    on to buy the last.

    Sequences grow by one product at a time.  For each customer and sequence only
    the day counts on which it is first complete: what a customer buys after that
    day continues it.  A sequence can be frequent only if its parts are, so rare
    products and pairs are dropped before the next step.  That bounds the rows of
    a customer by the number of frequent products, however much they buy.
    """
    shared_root(sales.sparkSession)
    days = known_customers(sales).select("customer_key", "product_key", "order_date").where("product_key is not null").distinct()
    least = F.lit(min_percent / 100) * known_customers(sales).agg(F.count_distinct("customer_key")).scalar()
    spans = days.groupBy("customer_key", "product_key").agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    buyers = spans.groupBy(F.col("product_key").alias("a")).agg(F.count(F.lit(1)).alias("before")).where(F.col("before") >= least)
    spans = spans.join(buyers.select(F.col("a").alias("product_key")), "product_key", "left_semi").checkpoint()
    starts = spans.select("customer_key", F.col("product_key").alias("a"), F.col("first").alias("done"))
    following = lambda name: spans.select("customer_key", F.col("product_key").alias(name), "last")

    second = starts.join(following("b"), "customer_key").where("last > done")
    pairs = second.groupBy("a", "b").agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= least).checkpoint()
    bought = days.withColumnRenamed("product_key", "b")
    complete = (
        second.join(pairs, ["a", "b"], "left_semi").join(bought, ["customer_key", "b"]).where("order_date > done")
        .groupBy("customer_key", "a", "b").agg(F.min("order_date").alias("done"))
    )
    third = complete.join(following("c"), "customer_key").where("last > done").join(pairs.select(F.col("a").alias("b"), F.col("b").alias("c")), ["b", "c"], "left_semi")
    triples = third.groupBy("a", "b", "c").agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= least)

    found = pairs.join(buyers, "a").withColumn("c", F.lit(None).cast("long")).unionByName(
        triples.join(pairs.withColumnRenamed("customers", "before"), ["a", "b"])
    )
    places = {"a": "first", "b": "second", "c": "third"}
    for key, place in places.items():
        found = found.join(products.select(F.col("product_key").alias(key), F.col("product_name").alias(f"{place}_product_name")), key, "left")
    return found.select(
        *(F.col(key).alias(f"{place}_product_key") for key, place in places.items()), *(f"{place}_product_name" for place in places.values()),
        "customers", (F.col("customers") / F.col("before")).alias("next_share"),
    )


FREQUENT_PRODUCT_SEQUENCES_SQL = """
WITH d AS (SELECT DISTINCT customer_key AS k, product_key AS p, order_date AS t FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL),
m AS (SELECT count(DISTINCT k) * 0.01 AS least FROM d),
one AS (SELECT p, count(DISTINCT k) AS n FROM d GROUP BY 1),
e AS (SELECT x.k, x.p AS a, y.p AS b, min(y.t) AS t FROM (SELECT k, p, min(t) AS t FROM d GROUP BY 1, 2) x JOIN d y ON x.k = y.k AND x.t < y.t GROUP BY 1, 2, 3),
two AS (SELECT a, b, count(*) AS n FROM e GROUP BY 1, 2 HAVING count(*) >= (SELECT least FROM m)),
three AS (
  SELECT e.a, e.b, d.p AS c, count(DISTINCT e.k) AS n FROM e JOIN two USING (a, b) JOIN d ON d.k = e.k AND d.t > e.t
  GROUP BY 1, 2, 3 HAVING count(DISTINCT e.k) >= (SELECT least FROM m)),
r AS (SELECT a, b, NULL AS c, two.n, two.n / one.n AS s FROM two JOIN one ON p = a
      UNION ALL SELECT a, b, c, three.n, three.n / two.n FROM three JOIN two USING (a, b))
SELECT a AS first_product_key, b AS second_product_key, c AS third_product_key, x.product_name AS first_product_name,
       y.product_name AS second_product_name, z.product_name AS third_product_name, n AS customers, s AS next_share
FROM r LEFT JOIN dim_products x ON x.product_key = a LEFT JOIN dim_products y ON y.product_key = b LEFT JOIN dim_products z ON z.product_key = c
"""

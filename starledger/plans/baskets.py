"""What customers buy together, and what they may buy next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators.ranking import with_position

#: Copies of the ranked catalogue that customers are dealt over when products are recommended.
CATALOGUE_COPIES = 32


def products_bought_together(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per pair of products that share an order: how many orders do, and how much more often than chance.

    lift compares the orders that hold both with the number expected if the two
    were bought independently; 1 means as often as chance.  Repeated lines of an
    order don't matter.
    """
    baskets = sales.select("order_number", "product_key").distinct()
    sold = baskets.groupBy("product_key").agg(F.count(F.lit(1)).alias("product_orders"))
    named = sold.join(products.select("product_key", "product_name"), "product_key", "left")
    other = [F.col(c).alias(f"other_{c}") for c in ("product_key", "product_name", "product_orders")]
    pairs = (
        baskets.join(baskets.select("order_number", F.col("product_key").alias("other_product_key")), "order_number")
        .where("product_key < other_product_key")
        .groupBy("product_key", "other_product_key").agg(F.count(F.lit(1)).alias("orders_together"))
    )
    orders = sales.agg(F.count_distinct("order_number").cast("double")).scalar()
    expected = F.col("product_orders").cast("double") * F.col("other_product_orders")
    return pairs.join(named, "product_key").join(named.select(*other), "other_product_key").select(
        "product_key",
        "other_product_key",
        "product_name",
        "other_product_name",
        "orders_together",
        "product_orders",
        "other_product_orders",
        (F.col("orders_together") * orders / expected).alias("lift"),
    )


def customer_product_recommendations(sales: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """For each customer, the k products of the catalogue with the most buyers that they have not bought yet.

    score is the number of buyers.  A customer who bought n products of the
    catalogue finds k new ones among the k + n with the most buyers.  So the
    positions that they have bought tell which k are theirs, and only these k meet
    the catalogue.  Most customers get the first positions, so these are held in
    several copies, each for its share of the customers: no task gets all customers
    where the catalogue is too large to broadcast.
    """
    bought = sales.where(F.col("customer_key").isNotNull()).select("customer_key", "product_key").distinct()
    buyers = bought.groupBy("product_key").agg(F.count(F.lit(1)).cast("double").alias("score"))
    catalogue = buyers.join(products.select("product_key", "product_name"), "product_key")
    ranked = with_position(catalogue, F.desc("score"), "product_key")
    known = bought.join(ranked.select("product_key", F.col("position").cast("long").alias("position")), "product_key", "left")
    owned = known.groupBy("customer_key").agg(F.collect_set("position").alias("owned"))
    copies = ranked.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(CATALOGUE_COPIES - 1))))
    fresh = F.slice(F.array_except(F.sequence(F.lit(1).cast("long"), F.size("owned") + F.lit(k).cast("long")), "owned"), 1, k)
    share = F.pmod(F.xxhash64("customer_key"), F.lit(CATALOGUE_COPIES)).cast("int").alias("share")
    offers = owned.select("customer_key", share, F.posexplode(fresh).alias("before", "position")).join(copies, ["share", "position"])
    return offers.select("customer_key", (F.col("before") + 1).alias("rank"), "product_key", "product_name", "score")


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_number, product_key FROM fact_sales),
s AS (SELECT b.product_key, any_value(p.product_name) AS product_name, count(*) AS n
      FROM b LEFT JOIN dim_products p ON p.product_key = b.product_key GROUP BY 1),
t AS (SELECT x.product_key AS a, y.product_key AS b, count(*) AS n
      FROM b x JOIN b y ON x.order_number = y.order_number AND x.product_key < y.product_key GROUP BY 1, 2)
SELECT t.a AS product_key, t.b AS other_product_key, x.product_name, y.product_name AS other_product_name,
       t.n AS orders_together, x.n AS product_orders, y.n AS other_product_orders,
       t.n * CAST((SELECT count(DISTINCT order_number) FROM fact_sales) AS DOUBLE) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM t JOIN s x ON x.product_key = t.a JOIN s y ON y.product_key = t.b
"""

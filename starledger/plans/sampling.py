"""Quick sales totals, with limits of their error, from a small stored sample of the order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators.dimensions import attach


def priority_sample(sales: DataFrame, products: DataFrame, k: int = 10_000, seed: int = 11) -> DataFrame:
    """At most k order lines with an amount, drawn from all of them: order_year, category, sales_amount and threshold.

    Each line has a priority, its absolute amount divided by a random number
    from 0 to 1, and the k highest are kept.  So large amounts are nearly always
    in the sample, and threshold, the highest priority left out, tells what a smaller
    one stands for.  It is 0 if the sample holds every line that isn't zero.

    Every task keeps its own k + 1 best, so one task sees no more than these.
    """
    size = F.abs("sales_amount").cast("double")
    drawn = sales.where(F.col("sales_amount").isNotNull()).select(
        "order_date", "product_key", "sales_amount", (size / (1 - F.rand(seed))).alias("priority")
    )
    best = drawn.orderBy(F.desc("priority")).limit(k + 1)
    ranked = best.agg(F.sort_array(F.collect_list(F.struct("priority", "order_date", "product_key", "sales_amount")), asc=False).alias("lines"))
    threshold = F.coalesce(F.get("lines", F.lit(k))["priority"], F.lit(0.0))
    kept = ranked.select(threshold.alias("threshold"), F.explode(F.slice("lines", 1, k)).alias("line")).select("line.*", "threshold")
    return attach(kept, products, "product_key", ["category"]).select(F.year("order_date").alias("order_year"), "category", "sales_amount", "threshold")


def sampled_sales_totals(sample: DataFrame) -> DataFrame:
    """Per order year and category in the stored sample: estimated sales, and limits that hold the exact sum in 95 of 100 cases.

    A line below the threshold stands for an amount as large as that, which makes
    the estimate right on average.  With a threshold of 0 it is exact.
    """
    amount, threshold = F.col("sales_amount").cast("double"), F.col("threshold")
    size = F.abs(amount)
    stands_for = F.when(size >= threshold, amount).otherwise(F.signum(amount) * threshold)
    spread = F.when(size < threshold, threshold * (threshold - size)).otherwise(0.0)
    exact = F.sum("sales_amount").cast("double")
    estimate = F.when(F.max(threshold) == 0, exact).otherwise(F.sum(stands_for))
    return sample.groupBy("order_year", "category").agg(estimate.alias("estimated_sales"), (1.96 * F.sqrt(F.sum(spread))).alias("reach")).select(
        "order_year", "category", "estimated_sales", (F.col("estimated_sales") - F.col("reach")).alias("low_sales"), (F.col("estimated_sales") + F.col("reach")).alias("high_sales")
    )

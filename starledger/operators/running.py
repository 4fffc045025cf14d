"""Running totals of a key's spend by date.

A running total per customer over raw order lines would put all lines of one
customer into one window partition, and a single wholesale account can hold a
large share of all lines.  Instead the lines are first summed per key and
date (partial aggregation before the shuffle), the running total is taken
over those daily sums, whose number per key is bounded by the number of
calendar days, and the result is joined back to the lines on key and date.

Undated lines sort after every date, so their running total is the key's
whole sum; lines of one key on the same date share one total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.ratios import money


def daily_running_totals(
    lines: DataFrame, key: str = "customer_key", date: str = "order_date", amount: str = "sales_amount"
) -> DataFrame:
    """One row per key and date (null date included) with ``day_total`` and running ``total``."""
    daily = lines.groupBy(key, date).agg(F.sum(amount).alias("day_total"))
    w = Window.partitionBy(key).orderBy(F.col(date).asc_nulls_last())
    return daily.withColumn("total", money(F.sum("day_total").over(w)))


def with_running_total(
    lines: DataFrame, key: str = "customer_key", date: str = "order_date", amount: str = "sales_amount"
) -> DataFrame:
    """Every line, all columns unchanged, plus ``total``: its key's spend through its date."""
    daily = daily_running_totals(lines, key, date, amount).select(
        F.col(key).alias("_rk"), F.col(date).alias("_rd"), "total"
    )
    cond = lines[key].eqNullSafe(daily["_rk"]) & lines[date].eqNullSafe(daily["_rd"])
    return lines.join(daily, cond, "left").drop("_rk", "_rd")


def threshold_dates(
    lines: DataFrame,
    thresholds: Sequence,
    key: str = "customer_key",
    date: str = "order_date",
    amount: str = "sales_amount",
) -> DataFrame:
    """Per threshold and key, the least date whose running total reaches the threshold.

    Keys that never reach a threshold are absent for it; ``min_date`` is null
    when only undated lines reach it.
    """
    daily = daily_running_totals(lines, key, date, amount)
    levels = F.array(*[F.lit(t).cast("decimal(28,2)") for t in thresholds])
    reached = daily.select(key, date, "total", F.explode(levels).alias("threshold")).where(
        F.col("total") >= F.col("threshold")
    )
    return reached.groupBy("threshold", key).agg(F.min(date).alias("min_date"))

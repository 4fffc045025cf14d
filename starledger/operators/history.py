"""Comparing a series' periodic values with its own mean and its previous period.

The input has one row per series and period, so every window partition holds
at most one row per period of one series; the two windows share one
partitioning and one exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.labels import change_label, versus_average_label
from starledger.functions.ratios import money


def compare_with_history(df: DataFrame, series: str, period: str, value: str) -> DataFrame:
    """Add avg_sales, avg_diff, avg_change, prev_sales, sales_diff and sales_change.

    avg_sales is the mean of the series' non-null values; the sign of the
    difference is taken from exact decimals (``value * n - sum``), so a value
    equal to the mean is reliably ``Average``.  prev_sales is the value of the
    series' latest earlier period with a row, 0 for the first period, and null
    when that earlier value is null.
    """
    whole = Window.partitionBy(series)
    ordered = Window.partitionBy(series).orderBy(period)
    v = F.col(value)
    n = F.count(v).over(whole)
    total = F.sum(v).over(whole)
    excess = v * n - total  # n * (value - mean), exact
    prev = F.lag(v, 1, 0).over(ordered)
    out = (
        df.withColumn("_n", n)
        .withColumn("_excess", excess)
        .withColumn("avg_sales", (total.cast("double") / F.col("_n")))
        .withColumn("prev_sales", money(prev))
    )
    return (
        out.withColumn("avg_diff", F.col("_excess").cast("double") / F.col("_n"))
        .withColumn("avg_change", versus_average_label(F.col("_excess")))
        .withColumn("sales_diff", money(v - F.col("prev_sales")))
        .withColumn("sales_change", change_label(F.col("sales_diff")))
        .drop("_n", "_excess")
    )

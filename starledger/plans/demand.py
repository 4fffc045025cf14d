"""Units that customers will order of each product in the coming months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.ratios import to_double

#: Months of history that a forecast rests on, and the latest ones that show the trend.
HISTORY, RECENT = 12, 3
#: Standard deviations on either side of the mean that hold 80% of a normal distribution.
RANGE_80 = 1.2816


def product_demand_forecast(sales: DataFrame, cutoff: dt.date = dt.date(2014, 7, 1), months: int = 3) -> DataFrame:
    """Per product sold before ``cutoff`` and month from then on: the expected units and the range for 80% of outcomes.

    ``cutoff`` is the first day of a month.  The forecast is the product's mean over
    its last 12 months, or those since its first sale, times the growth of all
    products together: their last 3 months against the 12.  Single products
    vary too much from month to month to show a trend of their own.  The range
    follows from how much the product's months differ, and is at least as wide as
    chance alone makes it for so many units.
    """
    age = (cutoff.year * 12 + cutoff.month) - (F.year("order_date") * 12 + F.month("order_date"))
    monthly = sales.where(F.col("order_date") < F.lit(cutoff)).groupBy("product_key", age.alias("age")).agg(
        to_double(F.coalesce(F.sum("quantity"), F.lit(0))).alias("units")
    )
    within = lambda last, value: F.sum(F.when(F.col("age") <= last, value).otherwise(0.0))
    products = monthly.groupBy("product_key").agg(
        F.least(F.max("age"), F.lit(HISTORY)).alias("n"), within(HISTORY, F.col("units")).alias("total"),
        within(HISTORY, F.col("units") * F.col("units")).alias("squares"), within(RECENT, F.col("units")).alias("recent"),
    )
    now = F.sum("recent") / F.least(F.max("n"), F.lit(RECENT))
    growth = products.agg(F.when((F.sum("total") > 0) & (F.sum("recent") > 0), now * F.max("n") / F.sum("total")).otherwise(1.0)).scalar()
    mean = F.col("total") / F.col("n")
    variance = F.greatest(F.col("squares") - F.col("total") * mean, F.lit(0.0)) / F.greatest(F.col("n") - 1, F.lit(1))
    spread = F.sqrt(F.greatest(variance, F.abs(mean) + 1) * (1 + 1 / F.col("n")))
    coming = F.array(*(F.add_months(F.lit(cutoff), month) for month in range(months)))
    return (
        products.select("product_key", (mean * growth).alias("forecast_units"), (RANGE_80 * spread).alias("spread"))
        .select(
            "product_key", F.explode(coming).alias("forecast_month"), "forecast_units",
            (F.col("forecast_units") - F.col("spread")).alias("low_units"), (F.col("forecast_units") + F.col("spread")).alias("high_units"),
        )
    )

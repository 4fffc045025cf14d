"""How likely customers are to order again soon, learned from how earlier ones did."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.plans.trends import dated
from starledger.session import shared_root

FEATURES = ["orders", "recent_orders", "days_since_last", "days_since_first"]


def standing(day: dt.date, horizon: int) -> list[Column]:
    """Aggregates over a customer's order days: what is known on a day, and whether an order follows within the horizon."""
    at, ordered = F.lit(day), F.col("order_date")
    before, soon = ordered < at, (ordered >= at) & (ordered < F.lit(day + dt.timedelta(horizon)))
    recent = before & (ordered >= F.lit(day - dt.timedelta(horizon)))
    known = [
        F.sum(F.when(before, F.col("orders"))),
        F.coalesce(F.sum(F.when(recent, F.col("orders"))), F.lit(0)),
        F.date_diff(at, F.max(F.when(before, ordered))),
        F.date_diff(at, F.min(F.when(before, ordered))),
    ]
    return [*[F.log1p(value.cast("double")).alias(name) for name, value in zip(FEATURES, known)], F.max(soon).alias("ordered_after")]


def customer_repurchase_scores(sales: DataFrame, cutoff: dt.date = dt.date(2014, 4, 1), horizon: int = 90) -> DataFrame:
    """Per customer with an order before the cutoff: the chance of another within ``horizon`` days, and whether it came.

    A logistic regression learns from the state of all customers one horizon
    before the cutoff and from what they did until the cutoff, so it never sees
    a later order.  If all of them did the same, or there were none, there is
    nothing to learn; the score then only rises with the number of orders.
    """
    shared_root(sales.sparkSession)
    days = dated(sales).where(F.col("customer_key").isNotNull()).groupBy("customer_key", "order_date").agg(F.count_distinct("order_number").alias("orders"))
    states = days.groupBy("customer_key").agg(
        F.struct(*standing(cutoff - dt.timedelta(horizon), horizon)).alias("past"), F.struct(*standing(cutoff, horizon)).alias("now")
    ).checkpoint()
    now = states.where("now.orders is not null").select("customer_key", "now.*")
    past = states.where("past.orders is not null").select("past.*").withColumn("label", F.col("ordered_after").cast("double"))
    if past.select("label").distinct().count() < 2:
        return now.select("customer_key", (1 - F.exp(-F.col("orders"))).alias("score"), "ordered_after")
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(regParam=0.001)]).fit(past)
    return model.transform(now).select("customer_key", vector_to_array("probability")[1].alias("score"), "ordered_after")

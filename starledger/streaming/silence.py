"""Alerts when a regular customer stops ordering.

The state of a customer is their order days.  From these follows the day on which
their silence becomes unusual, and a timer wakes the customer's state on that day,
though no line of theirs arrives.  Customers with neighbouring keys share one state
and its timer, since each call of the Python function costs far more than a customer.  The clock of the timers is the latest order date
of all customers.  Changes are written as alerts: ``silent`` when a customer
falls silent, ``revised`` when a late line changes a silent customer's history, and
``withdrawn`` when they order again or a late line shows that they did.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from starledger.streaming.runner import run_available
from starledger.streaming.state import latest, read_batches, write_batch

ALERTS = T.StructType([
    T.StructField("customer_key", T.LongType()), T.StructField("alert", T.StringType()), T.StructField("order_days", T.LongType()),
    T.StructField("last_order_date", T.DateType()), T.StructField("usual_gap", T.DoubleType()),
])
DAY_MS = 86_400_000
#: Lines may be late by this many days, about a century.  Event times lie that far
#: ahead of order dates, so that the watermark is the latest order date itself.
LATE_DAYS = 36_500
#: Neighbouring customer keys that share a state.
CUSTOMERS_PER_STATE = 64


def silent_from(days: list[int], factor: int) -> int:
    """The first day on which the time since the last order day exceeds ``factor`` usual gaps."""
    first, last = min(days), max(days)
    return last + factor * (last - first) // (len(days) - 1) + 1


def stream_silent_customers(spark: SparkSession, lines: DataFrame, target: str, min_days: int = 3, factor: int = 3) -> DataFrame:
    """Keep alerts in ``target`` current; return the customers who are silent now.

    A customer with at least ``min_days`` order days (two or more) is silent while the
    days from their last one to the latest order date of all customers exceed
    ``factor`` (a whole number) times their usual gap.  Lines without a date or
    customer are left out, and repeated lines change nothing.
    """
    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = {customer: (days, silent) for customer, days, silent in zip(*state.get)} if state.exists else {}
        arrived = defaultdict(set)
        for batch in batches:
            for customer, day in zip(batch["customer_key"].tolist(), batch["day"].tolist()):
                arrived[customer].add(day)
        today = state.getCurrentWatermarkMs() // DAY_MS
        alerts, wake = [], []
        for customer in known.keys() | arrived.keys():
            before, was_silent = known.get(customer, ([], False))
            days = sorted(arrived[customer].union(before)) if customer in arrived else before
            regular = len(days) >= min_days
            silent = regular and silent_from(days, factor) <= today
            known[customer] = days, silent
            if regular and not silent:
                wake.append(silent_from(days, factor))
            if silent != was_silent or silent and len(days) > len(before):
                alert = "withdrawn" if not silent else "revised" if was_silent else "silent"
                alerts.append((customer, alert, len(days), dt.date(1970, 1, 1) + dt.timedelta(days[-1]), (days[-1] - days[0]) / (len(days) - 1)))
        state.update((list(known), [days for days, _ in known.values()], [silent for _, silent in known.values()]))
        if wake:
            state.setTimeoutTimestamp(min(wake) * DAY_MS - 1)
        if alerts:
            yield pd.DataFrame(alerts, columns=ALERTS.names)

    known = lines.where("order_date is not null and customer_key is not null")
    order_days = known.select(
        F.expr(f"customer_key div {CUSTOMERS_PER_STATE}").alias("neighbours"), "customer_key", F.unix_date("order_date").alias("day"),
        F.timestamp_seconds((F.unix_date("order_date").cast("long") + LATE_DAYS) * 86_400).alias("event_time"),
    ).withWatermark("event_time", f"{LATE_DAYS} days")
    alerts = order_days.groupBy("neighbours").applyInPandasWithState(
        follow, ALERTS, "customers array<long>, days array<array<int>>, silent array<boolean>", "append", GroupStateTimeout.EventTimeTimeout
    )
    run_available({target: (alerts, lambda rows, batch_id: write_batch(rows, batch_id, target))})
    # The latest order date of each micro-batch is stored, and the latest of all is read.
    dates = os.path.join(target, "newest")
    run_available({dates: (known.select("order_date"), lambda rows, batch_id: write_batch(rows.agg(F.max("order_date").alias("newest")), batch_id, dates))})
    newest = read_batches(spark, dates, T.StructType([T.StructField("newest", T.DateType())])).agg(F.max("newest").alias("newest"))
    silent = latest(read_alerts(spark, target), "customer_key").where("alert <> 'withdrawn'").drop("alert")
    return silent.withColumn("silent_days", F.date_diff(newest.select("newest").scalar(), "last_order_date"))


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """All alerts so far, each with its batch."""
    return read_batches(spark, target, ALERTS)


SILENT_CUSTOMERS_SQL = """
WITH known AS (
  SELECT customer_key, order_date FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL
), customers AS (
  SELECT customer_key, count(DISTINCT order_date) AS order_days, max(order_date) AS last_order_date,
         CAST(max(order_date) - min(order_date) AS DOUBLE) / nullif(count(DISTINCT order_date) - 1, 0) AS usual_gap,
         CAST((SELECT max(order_date) FROM known) - max(order_date) AS INTEGER) AS silent_days
  FROM known GROUP BY 1
)
SELECT * FROM customers WHERE order_days >= 3 AND silent_days > 3 * usual_gap
"""

"""Alerts when a customer's cumulative spend reaches a threshold.

The state of a customer is the spend of each order day.  When lines arrive, the
crossing date is found anew from these sums, so a late line with an early order
date moves it earlier.  Changes are written as alerts: ``crossed`` for a first
crossing, ``revised`` when the date changes, ``withdrawn`` when returns take
the customer back below the threshold.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from starledger.streaming.runner import run_available
from starledger.streaming.state import latest, read_batches, write_batch

ALERTS = T.StructType([
    T.StructField("customer_key", T.LongType()), T.StructField("alert", T.StringType()),
    T.StructField("previous_min_date", T.DateType()), T.StructField("min_date", T.DateType()),
])
#: Order day of undated lines, in days since 1970: after all others.
UNDATED = 2**31 - 1


def crossing_day(cents: dict[int, int], least: int) -> int | None:
    """The first day up to which a customer has spent that much."""
    total = 0
    for day in sorted(cents):
        total += cents[day]
        if total >= least:
            return day
    return None


def stream_customer_threshold_crossing(spark: SparkSession, lines: DataFrame, target: str, threshold=10000) -> DataFrame:
    """Keep crossing dates and alerts in ``target`` current; return the customers who have reached the threshold, with the date."""
    least = round(threshold * 100)
    date = lambda day: None if day in (None, UNDATED) else dt.date(1970, 1, 1) + dt.timedelta(day)

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        days, cents, before = state.get if state.exists else ([], [], None)
        spent = Counter(dict(zip(days, cents)))
        for batch in batches:
            for day, cents in zip(batch["day"].tolist(), batch["cents"].tolist()):
                spent[day] += cents
        now = crossing_day(spent, least)
        state.update((list(spent), list(spent.values()), now))
        if now != before:
            alert = "crossed" if before is None else "withdrawn" if now is None else "revised"
            customer = None if pd.isna(key[0]) else int(key[0])
            yield pd.DataFrame({"customer_key": pd.Series([customer], dtype="Int64"), "alert": [alert], "previous_min_date": [date(before)], "min_date": [date(now)]})

    spend = lines.select(
        "customer_key", F.coalesce(F.unix_date("order_date"), F.lit(UNDATED)).alias("day"), (F.coalesce("sales_amount", F.lit(0)) * 100).cast("long").alias("cents")
    )
    alerts = spend.groupBy("customer_key").applyInPandasWithState(
        follow, ALERTS, "days array<int>, cents array<long>, crossed int", "update", GroupStateTimeout.NoTimeout
    )
    run_available({target: (alerts, lambda rows, batch_id: write_batch(rows, batch_id, target))}, "update")
    return latest(read_alerts(spark, target), "customer_key").where("alert <> 'withdrawn'").select("customer_key", "min_date").orderBy(F.col("min_date").asc_nulls_last())


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """All alerts so far, each with its batch."""
    return read_batches(spark, target, ALERTS)

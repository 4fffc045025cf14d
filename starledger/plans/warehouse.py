"""The daily refresh of the sales warehouse.

A target folder holds, each as Parquet:

- ``lines``: every order line once, with the reasons why it is doubtful, if any;
- ``review``: the doubtful lines among them;
- ``days``: one row per finished load day.

Every run writes to a partition of its own and records its days last.  What a
stopped run has left behind belongs to no recorded day, so it is never read, and
the next run does its days again.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.functions.calendar import utc_date
from starledger.functions.ratios import money
from starledger.plans import publish, quality, trends
from starledger.sources.schemas import FACT_COLUMNS, FACT_SALES_SCHEMA, LINE_IDENTITY
from starledger.sources.sinks import publish_table
from starledger.sources.tables import StarSchema, StoredStar, read_or_empty

DAYS = (
    "load_date date, received_lines long, new_lines long, repeated_lines long, doubtful_lines long, "
    "new_sales decimal(28,2), run string"
)
LINES = T.StructType([*FACT_SALES_SCHEMA.fields, T.StructField("reasons", T.ArrayType(T.StringType())), T.StructField("run", T.StringType())])


def finished_days(spark: SparkSession, target: str) -> DataFrame:
    """One row per load day in the warehouse, with the run that brought it."""
    return read_or_empty(spark, os.path.join(target, "days"), DAYS)


def warehouse_lines(spark: SparkSession, target: str, part: str = "lines", runs: list[str] | None = None) -> DataFrame:
    """The order lines (or ``part="review"``, the doubtful ones) that the given runs, or all finished ones, have brought."""
    if runs is None:
        runs = [row["run"] for row in finished_days(spark, target).select("run").distinct().collect()]
    if not runs:
        return spark.createDataFrame([], LINES)
    return spark.read.schema(LINES).parquet(os.path.join(target, part)).where(F.col("run").isin(runs))


def _same_line(a: str, b: str) -> Column:
    return reduce(Column.__and__, [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in LINE_IDENTITY])


def new_lines(received: DataFrame, stored: DataFrame) -> DataFrame:
    """The received lines that are not stored yet, each once, with its first arrival.

    The stored lines are narrowed down to those received again before the
    received ones are compared with them.  So a day's delivery, when it is small
    enough to broadcast, spares the whole history a shuffle.
    """
    lines = quality.dedup_fact_sales(received)
    again = stored.select(*LINE_IDENTITY).alias("s").join(lines.alias("l"), _same_line("s", "l"), "left_semi")
    return lines.alias("l").join(again.alias("s"), _same_line("l", "s"), "left_anti").select(*FACT_COLUMNS)


def refresh_sales_warehouse(spark: SparkSession, star: StarSchema | StoredStar, target: str, as_of: dt.date, names: str = "sales_warehouse") -> DataFrame:
    """Bring all load days after the last finished one into the warehouse; returns one row per finished day.

    A day is taken once it is over (UTC), since the lines of a finished day are
    not read again.  The monthly trend and both reports are then published anew
    from all lines, as tables ``<names>_sales_by_month``, ``_customer_report`` and
    ``_product_report``, with views ``<names>_customers`` and ``_products`` in the
    catalog.  Without new days, nothing is written, unless the customer report
    was published for another ``as_of``.
    """
    done = finished_days(spark, target)
    last = done.agg(F.max("load_date")).first()[0]
    midnight = lambda day: F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))
    pending = star.sales.where(F.col("loaded_at") < midnight(dt.datetime.now(dt.timezone.utc)))
    if last is not None:
        pending = pending.where(F.col("loaded_at") >= midnight(last + dt.timedelta(1)))
    runs, run = [row["run"] for row in done.select("run").distinct().collect()], uuid.uuid4().hex
    arrived = not pending.isEmpty()
    if arrived:
        # The first lines have no stored ones to be compared with.
        fresh = new_lines(pending, warehouse_lines(spark, target, runs=runs)) if runs else quality.dedup_fact_sales(pending).select(*FACT_COLUMNS)
        quality.with_reasons(fresh, star.customers, star.products).write.parquet(os.path.join(target, "lines", f"run={run}"))
        runs.append(run)
        added = warehouse_lines(spark, target, runs=[run])
        added.where(F.size("reasons") > 0).drop("run").write.parquet(os.path.join(target, "review", f"run={run}"))
    report = f"{names}_customer_report"
    published = spark.table(report).select("as_of").first() if spark.catalog.tableExists(report) else None
    if arrived or published is None or published["as_of"] != as_of:
        lines, root = warehouse_lines(spark, target, runs=runs).select(*FACT_COLUMNS), os.path.join(target, "published")
        publish_table(spark, trends.sales_by_month(lines), f"{names}_sales_by_month", root)
        publish.publish_customer_report(spark, lines, star.customers, root, as_of, report, f"{names}_customers")
        publish.publish_product_report(spark, lines, star.products, root, f"{names}_product_report", f"{names}_products")
    if arrived:
        load_date = utc_date("loaded_at").alias("load_date")
        received = pending.groupBy(load_date).agg(F.count(F.lit(1)).alias("received_lines"))
        new = added.groupBy(load_date).agg(
            F.count(F.lit(1)).alias("new"), F.count(F.when(F.size("reasons") > 0, True)).alias("doubtful"), money(F.sum("sales_amount")).alias("new_sales")
        )
        count = lambda name: F.coalesce(name, F.lit(0))
        days = received.join(new, "load_date", "left").select(
            "load_date",
            "received_lines",
            count("new").alias("new_lines"),
            (F.col("received_lines") - count("new")).alias("repeated_lines"),
            count("doubtful").alias("doubtful_lines"),
            "new_sales",
            F.lit(run).alias("run"),
        )
        # One row per day, in one file, so that the days are recorded together or not at all.
        days.coalesce(1).write.mode("append").parquet(os.path.join(target, "days"))
    return finished_days(spark, target).drop("run")

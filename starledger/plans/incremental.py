"""Daily incremental totals: each load day's new order lines merged into a
customer or product totals table, safe to rerun.

Load days are UTC calendar days of ``loaded_at``.  A table has one partition per
load day with that day's totals per key, and the current totals are their sums.
A day whose partition exists is left out, so a rerun changes nothing; a day asked
for by date is summed again and replaces its partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.functions.calendar import utc_date
from starledger.sources.schemas import FACT_SALES_SCHEMA
from starledger.sources.sinks import write_replacing_partitions
from starledger.sources.tables import read_or_empty

@dataclass
class DailyTotals:
    """A table of totals: its key, and aggregates by name that are added up, or whose least or greatest value counts."""

    key: str
    sums: Mapping[str, Column]
    least: Mapping[str, Column]
    greatest: Mapping[str, Column]

    def per_day(self, lines: DataFrame) -> DataFrame:
        """The totals of each load day and key."""
        measures = {**self.sums, **self.least, **self.greatest}
        return lines.groupBy(utc_date("loaded_at").alias("load_date"), self.key).agg(*(measure.alias(name) for name, measure in measures.items()))

    def stored(self, spark: SparkSession, target: str) -> DataFrame:
        """The totals in ``target``, by load day."""
        columns = self.per_day(spark.createDataFrame([], FACT_SALES_SCHEMA)).schema.fields
        return read_or_empty(spark, target, T.StructType([*columns[1:], columns[0]]))

    def merge_load_days(self, sales: DataFrame, target: str, days: Iterable[dt.date] | None = None) -> int:
        """Merge these load days, or all that ``target`` lacks; returns their number.

        All of them are summed in one pass, and each is written to its own
        partition: several side by side, a single one in as many files as it needs.
        """
        if days is None:
            done = {row["load_date"] for row in self.stored(sales.sparkSession, target).select("load_date").distinct().collect()}
            days = (day for day in load_days(sales) if day not in done)
        wanted = sorted(days)
        if wanted:
            lines = lines_loaded_between(sales, wanted[0], wanted[-1]).where(F.array_contains(F.array(*map(F.lit, wanted)), utc_date("loaded_at")))
            totals, cores = self.per_day(lines), sales.sparkSession.sparkContext.defaultParallelism
            totals = totals.repartition(min(len(wanted), cores), "load_date") if len(wanted) > 1 else totals.hint("rebalance")
            write_replacing_partitions(totals, target, ["load_date"])
        return len(wanted)

    def read(self, spark: SparkSession, target: str) -> DataFrame:
        """The totals of each key over all merged load days; without rows before the first merge."""
        merged = [(F.sum, self.sums), (F.min, self.least), (F.max, self.greatest)]
        days = self.stored(spark, target)
        return days.groupBy(self.key).agg(*(merge(name).cast(days.schema[name].dataType).alias(name) for merge, names in merged for name in names))


def sums() -> dict[str, Column]:
    return {"lines": F.count(F.lit(1)), "total_quantity": F.sum("quantity"), "total_sales": F.sum("sales_amount")}


def customer_totals() -> DailyTotals:
    """Per fact customer key: lines, units, sales, first and last order date."""
    return DailyTotals("customer_key", sums(), {"first_order_date": F.min("order_date")}, {"last_order_date": F.max("order_date")})


def product_totals() -> DailyTotals:
    """Per fact product key: lines, units, sales and last sale date."""
    return DailyTotals("product_key", sums(), {}, {"last_sale_date": F.max("order_date")})


def load_days(sales: DataFrame) -> list[dt.date]:
    """The distinct UTC load days of the lines, in order (one small row per day)."""
    days = sales.select(utc_date("loaded_at").alias("d")).distinct().orderBy("d").collect()
    return [r["d"] for r in days]


def lines_loaded_between(sales: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Lines loaded from midnight UTC of ``first`` up to midnight UTC after ``last``; a range that reaches the scan."""
    midnight = lambda day: F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))
    return sales.where((F.col("loaded_at") >= midnight(first)) & (F.col("loaded_at") < midnight(last + dt.timedelta(days=1))))


CUSTOMER_TOTALS_SQL = """
SELECT customer_key, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       sum(sales_amount) AS total_sales, min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM fact_sales GROUP BY 1
"""

PRODUCT_TOTALS_SQL = """
SELECT product_key, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       sum(sales_amount) AS total_sales, max(order_date) AS last_sale_date
FROM fact_sales GROUP BY 1
"""

"""Materialising results: monthly-partitioned order lines, published
reports, the report history, and the clean and quarantined lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.functions.calendar import as_of_date, month_start
from starledger.plans import quality, reports
from starledger.sources.schemas import FACT_COLUMNS, FACT_SALES_SCHEMA
from starledger.sources.sinks import publish_table, write_new, write_replacing_partitions


def with_order_month(sales: DataFrame) -> DataFrame:
    """Every line plus ``order_month``, the first day of its order month (null when undated)."""
    return sales.select(*FACT_COLUMNS, month_start("order_date").alias("order_month"))


def write_fact_sales_by_month(sales: DataFrame, path: str) -> None:
    """Store the lines partitioned by order month; undated lines get their own partition.

    Rerunning replaces the partitions written again and leaves the rest, so
    the same input never doubles rows.  Lines are first brought together by
    month, and large months are split, so a month has few files of useful size.
    """
    by_month = with_order_month(sales).hint("rebalance", F.col("order_month"))
    write_replacing_partitions(by_month, path, ["order_month"])


def read_fact_sales_by_month(spark: SparkSession, path: str) -> DataFrame:
    """The monthly-partitioned lines read back with their declared schema."""
    schema = T.StructType([*FACT_SALES_SCHEMA.fields, T.StructField("order_month", T.DateType())])
    return spark.read.schema(schema).parquet(path)


def publish_customer_report(
    spark: SparkSession,
    sales: DataFrame,
    customers: DataFrame,
    root: str,
    as_of=None,
    table: str = "customer_report_published",
    view: str = "gold_report_customers",
    replace_view: bool = True,
) -> DataFrame:
    """Write the customer report, with its ``as_of`` on every row, as a new version of ``table``."""
    when = as_of_date(as_of)
    rep = reports.customer_report(sales, customers, when).withColumn("as_of", when)
    return publish_table(spark, rep, table, root, view, replace_view)


def publish_product_report(
    spark: SparkSession,
    sales: DataFrame,
    products: DataFrame,
    root: str,
    table: str = "product_report_published",
    view: str = "gold_products_report",
    replace_view: bool = True,
) -> DataFrame:
    """Write the product report as a new version of ``table`` and point ``view`` at it."""
    rep = reports.product_report(sales, products)
    return publish_table(spark, rep, table, root, view, replace_view)


def append_customer_report_snapshot(
    spark: SparkSession, sales: DataFrame, customers: DataFrame, history_path: str, as_of
) -> DataFrame:
    """Add the customer report for ``as_of`` to a history partitioned by snapshot date.

    Writing the same date again replaces that date's partition only.  Returns
    the history rows of that date.
    """
    if as_of is None:
        raise ValueError("a snapshot needs an explicit as_of date")
    day = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    rep = reports.customer_report(sales, customers, day)
    snap = rep.select(F.lit(day).alias("snapshot_date"), *reports.CUSTOMER_REPORT_COLUMNS)
    write_replacing_partitions(snap, history_path, ["snapshot_date"])
    history = spark.read.schema(snap.schema).parquet(history_path)
    cols = ["snapshot_date", *reports.CUSTOMER_REPORT_COLUMNS]
    return history.where(F.col("snapshot_date") == F.lit(day)).select(*cols)


def split_fact_sales(
    sales: DataFrame, customers: DataFrame, products: DataFrame, path: str
) -> tuple[DataFrame, DataFrame]:
    """Write clean and quarantined lines in one pass; return the two tables.

    The lines are written once, partitioned by status, so every line lands in
    exactly one of the two and their counts add up to the input's.  The clean
    table has the columns of the order lines, the other one also the reasons.
    Either may be empty.
    """
    flagged = quality.with_reasons(sales, customers, products)
    status = F.when(F.size("reasons") == 0, "clean").otherwise("quarantine")
    split = flagged.withColumn("status", status)
    write_new(split, path, ["status"])
    written = sales.sparkSession.read.schema(split.schema).parquet(path)
    quarantined = written.where("status = 'quarantine'").select(*FACT_COLUMNS, "reasons")
    return written.where("status = 'clean'").select(*FACT_COLUMNS), quarantined


def write_dedup_fact_sales(sales: DataFrame, path: str) -> None:
    """Write the deduplicated lines (earliest arrival of each line) to a new table folder."""
    write_new(quality.dedup_fact_sales(sales), path)


FACT_SALES_BY_MONTH_SQL = """
SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM fact_sales
"""

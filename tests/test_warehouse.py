"""The daily refresh of the warehouse: deliveries over several days, stops and reruns."""

import datetime as dt
import os
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from starledger.plans import quality, reports, trends, warehouse
from tests.fixtures import AS_OF, LOADED, edge_star
from tests.values import assert_rows, rows


@pytest.fixture()
def deliveries(spark):
    """The small star, delivered on 1 January, and again on the 3rd with one new line."""
    star = edge_star(spark)
    later = F.lit(LOADED + dt.timedelta(days=2, hours=5))
    new = star.sales.where("order_number = 'SO8'").withColumn("order_number", F.lit("SO20"))
    second = star.sales.where("order_number in ('SO1', 'SO6')").union(new).withColumn("loaded_at", later)
    return star, replace(star, sales=star.sales.union(second))


def fresh() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="starledger-warehouse-"), "target")


EXPECTED = [(dt.date(2015, 1, 1).isoformat(), 12, 12, 0, 5, 119110), (dt.date(2015, 1, 3).isoformat(), 4, 1, 3, 1, None)]


def test_days_are_added_once(spark, deliveries):
    first, both = deliveries
    target = fresh()
    assert_rows(rows(warehouse.refresh_sales_warehouse(spark, first, target, AS_OF, "daily")), EXPECTED[:1])
    for _ in range(2):
        assert_rows(rows(warehouse.refresh_sales_warehouse(spark, both, target, AS_OF, "daily").orderBy("load_date")), EXPECTED)
    assert_rows(rows(warehouse.refresh_sales_warehouse(spark, both, fresh(), AS_OF, "at_once").orderBy("load_date")), EXPECTED)
    lines = quality.dedup_fact_sales(both.sales)
    stored = warehouse.warehouse_lines(spark, target)
    assert stored.count() == 13 and stored.select(lines.columns).exceptAll(lines).count() == 0
    assert warehouse.warehouse_lines(spark, target, "review").count() == 6
    for table, want in (
        ("daily_sales_by_month", trends.sales_by_month(lines)),
        ("daily_customers", reports.customer_report(lines, both.customers, AS_OF)),
        ("daily_products", reports.product_report(lines, both.products)),
    ):
        got = spark.newSession().table(table).select(want.columns)
        assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_a_stopped_run_leaves_nothing_behind(spark, deliveries, monkeypatch):
    _, both = deliveries
    target = fresh()
    with monkeypatch.context() as patched:
        patched.setattr(warehouse.publish, "publish_product_report", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            warehouse.refresh_sales_warehouse(spark, both, target, AS_OF, "stopped")
    assert warehouse.warehouse_lines(spark, target).count() == 0
    assert_rows(rows(warehouse.refresh_sales_warehouse(spark, both, target, AS_OF, "stopped").orderBy("load_date")), EXPECTED)
    assert warehouse.warehouse_lines(spark, target).count() == 13


def test_reports_follow_the_day_without_new_lines(spark, deliveries):
    first, _ = deliveries
    target, next_day = fresh(), AS_OF + dt.timedelta(days=1)
    for day in (AS_OF, next_day):
        warehouse.refresh_sales_warehouse(spark, first, target, day, "dated")
        assert {r["as_of"] for r in spark.table("dated_customer_report").collect()} == {day}


def test_no_lines(spark, deliveries):
    first, _ = deliveries
    empty = replace(first, sales=first.sales.limit(0))
    assert warehouse.refresh_sales_warehouse(spark, empty, fresh(), AS_OF, "empty").count() == 0

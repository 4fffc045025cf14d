"""Daily merges: some days at a time, reruns, and a catch-up, against one aggregation."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from starledger.plans import incremental
from starledger.sources.tables import load_star
from tests.sqlcheck import assert_same_rows


def fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="starledger-merge-"), name)


def test_daily_merges_are_idempotent_and_complete(spark, sf0001):
    sales, target, totals = load_star(spark, sf0001).sales, fresh("customers"), incremental.customer_totals()
    current = lambda: sorted(map(tuple, totals.read(spark, target).collect()), key=str)
    days = incremental.load_days(sales)
    assert current() == [] and totals.merge_load_days(sales, target, days[:3]) == 3
    first = current()
    assert totals.merge_load_days(sales, target, days[1:2]) == 1 and current() == first
    assert totals.merge_load_days(sales, target) == len(days) - 3
    assert totals.merge_load_days(sales, target) == 0
    assert_same_rows(totals.read(spark, target), sf0001, incremental.CUSTOMER_TOTALS_SQL)


def test_lines_that_come_later_on_a_merged_day(spark, sf0001):
    sales, target, totals = load_star(spark, sf0001).sales, fresh("late"), incremental.customer_totals()
    day = incremental.load_days(sales)[-1]
    midnight = dt.datetime(day.year, day.month, day.day, 12, tzinfo=dt.timezone.utc)
    totals.merge_load_days(sales.where(F.col("loaded_at") < F.lit(midnight)), target)
    totals.merge_load_days(sales, target, [day])
    assert_same_rows(totals.read(spark, target), sf0001, incremental.CUSTOMER_TOTALS_SQL)


def test_product_totals_catch_up(spark, sf0001):
    sales, target, totals = load_star(spark, sf0001).sales, fresh("products"), incremental.product_totals()
    totals.merge_load_days(sales, target)
    assert_same_rows(totals.read(spark, target), sf0001, incremental.PRODUCT_TOTALS_SQL)

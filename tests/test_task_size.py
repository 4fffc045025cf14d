"""Analyses hold little in each task, however many order lines there are."""

import datetime as dt
import os
import re
import tempfile

import pytest

from starledger.operators import dimensions
from starledger.plans import baskets, cube, geography, reports, warehouse
from starledger.streaming import reports as stream_reports
from starledger.streaming import runner, totals
from tests.fixtures import AS_OF, edge_star


@pytest.fixture
def plan(capsys):
    """The physical plan of a DataFrame as text."""
    def text(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return text


def test_reports_count_values_apart_from_the_measures(spark, plan):
    star = edge_star(spark)
    # Only the lines of null and unknown keys are multiplied for several counts at once.
    for report in (reports.customer_report(star.sales, star.customers, AS_OF), reports.product_report(star.sales, star.products)):
        assert len(re.findall(r"\bExpand\b", plan(report))) == 1


def test_country_sales_count_orders_apart_from_the_sums(spark, plan):
    star = edge_star(spark)
    assert "Expand" not in plan(geography.sales_by_customer_country(star.sales, star.customers))


def test_cube_holds_no_row_per_order_and_cell(spark, plan):
    star = edge_star(spark)
    assert not re.search(r"keys=\[month_total[^\]]*order_number", plan(cube.sales_cube(star.sales, star.customers, star.products)))


def test_recommendations_compare_no_offers_with_purchases(spark, plan):
    star = edge_star(spark)
    found = baskets.customer_product_recommendations(star.sales, star.products, 2)
    assert "LeftAnti" not in plan(found)
    # The most buyers: product 12 has three, then come 10, 11, 13 and 14. Customer 1 has bought 10 and 12.
    assert [(r["rank"]) for r in found.where("customer_key = 1").orderBy("rank").collect()] == [1, 2]
    assert {r["product_key"] for r in found.where("customer_key = 1").collect()} == {13, 11}


def test_first_load_is_compared_with_nothing(spark, monkeypatch):
    monkeypatch.setattr(warehouse, "new_lines", lambda received, stored: pytest.fail("there are no stored lines yet"))
    target = os.path.join(tempfile.mkdtemp(prefix="starledger-first-"), "t")
    star = edge_star(spark)
    days = warehouse.refresh_sales_warehouse(spark, star, target, dt.date(2016, 1, 1), "first_load")
    assert [row["new_lines"] for row in days.collect()] == [star.sales.count()]


def test_stream_state_is_kept_on_disk(spark):
    landing, target = (os.path.join(tempfile.mkdtemp(prefix="starledger-state-"), "t") for _ in range(2))
    edge_star(spark).sales.write.parquet(landing)
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    totals.stream_customer_totals(spark, runner.read_fact_stream(spark, landing), target)
    state = [name for _, _, names in os.walk(os.path.join(target, "distinct", "_checkpoint", "state")) for name in names]
    assert any(name.endswith(".zip") for name in state) and not any(name.endswith(".delta") for name in state)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before


def test_streamed_reports_look_up_no_value_as_it_arrives(spark):
    landing, target = (os.path.join(tempfile.mkdtemp(prefix="starledger-report-"), "t") for _ in range(2))
    star = edge_star(spark)
    star.sales.write.parquet(landing)
    stream_reports.stream_customer_report(spark, runner.read_fact_stream(spark, landing), star.customers, target, AS_OF)
    assert not [folder for folder, names, _ in os.walk(target) if "state" in names]


def test_lines_are_not_sorted_to_meet_their_customers(spark, plan):
    star = edge_star(spark)
    text = plan(dimensions.join_sales_customers(star.sales, star.customers))
    assert "ShuffledHashJoin" in text and "Sort " not in text


def test_reports_count_values_in_tasks_that_follow_the_size(spark, plan):
    star = edge_star(spark)
    for parts in (1, 3):
        lines = star.sales.coalesce(1).repartition(parts)
        for report in (reports.customer_report(lines, star.customers, AS_OF), reports.product_report(lines, star.products)):
            text = plan(report)
            assert len(re.findall(rf"hashpartitioning\(.*, {parts * dimensions.COUNTING_TASKS}\), REPARTITION_BY_NUM", text)) == 2
            assert re.search(r"ShuffledHashJoin .*LeftSemi", text)

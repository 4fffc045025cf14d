"""Restated months, demand forecasts and product versions, by hand-worked rows and against later sales."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starledger.plans import demand, product_versions, restatements
from starledger.sources.schemas import FACT_SALES_SCHEMA
from starledger.sources.tables import load_star
from tests.fixtures import d, edge_star, m


def lines(spark, *made):
    """Order lines from (product, date, quantity, amount, time of loading)."""
    rows = [("A", p, 1, d(day), None, None, m(a), q, None, dt.datetime.fromisoformat(at + "+00:00")) for p, day, q, a, at in made]
    return spark.createDataFrame(rows, FACT_SALES_SCHEMA)


def test_restated_months(spark):
    sales = lines(
        spark,
        (1, "2014-01-05", 1, 30, "2014-01-31T23:59:59"), (1, "2014-01-06", 1, 30, "2014-02-01T00:00:00"),
        (1, "2014-01-07", 1, 20, "2014-04-01T00:00:00"), (1, None, 1, 99, "2014-04-01T00:00:00"),
        (1, "2014-02-01", 1, None, "2014-02-02T00:00:00"),  # no amount at all
        (1, "2014-03-01", 1, 5, "2014-03-02T00:00:00"), (1, "2014-03-01", -1, -5, "2014-04-02T00:00:00"),  # nothing in the end
    )
    found = restatements.monthly_sales_restatements(sales).orderBy("order_month", "load_month")
    month = lambda number: dt.date(2014, number, 1)
    assert [tuple(row) for row in found.collect()] == [
        (month(1), month(1), 1, m(30), m(30), 37.5), (month(1), month(2), 1, m(30), m(60), 75.0), (month(1), month(4), 1, m(20), m(80), 100.0),
        (month(2), month(2), 1, None, None, None),
        (month(3), month(3), 1, m(5), m(5), None), (month(3), month(4), 1, m(-5), m(0), None),
    ]


def test_forecast_of_steady_and_new_products(spark):
    at = "2014-07-01T00:00:00"
    steady = [(1, f"{year}-{month:02}-15", 10, 1, at) for year in (2012, 2013) for month in range(1, 13)]
    sales = lines(spark, *steady, (2, "2013-12-01", None, 1, at), (3, "2014-01-01", 50, 1, at), (4, None, 50, 1, at))
    found = demand.product_demand_forecast(sales, dt.date(2014, 1, 1), 2).orderBy("product_key", "forecast_month").collect()
    assert [(r["product_key"], r["forecast_month"].month, r["forecast_units"]) for r in found] == [(1, 1, 10), (1, 2, 10), (2, 1, 0), (2, 2, 0)]
    assert all(r["low_units"] < r["forecast_units"] < r["high_units"] for r in found)
    assert demand.product_demand_forecast(sales, dt.date(2012, 1, 1)).isEmpty()


@pytest.mark.parametrize("cutoff", [dt.date(2013, 10, 1), dt.date(2014, 4, 1)])
def test_forecast_beats_the_last_month(spark, sf001, cutoff):
    sales = load_star(spark, sf001).sales
    monthly = sales.groupBy("product_key", F.trunc("order_date", "month").alias("month")).agg(F.sum("quantity").alias("units")).toPandas()
    units = {(row.product_key, row.month): row.units for row in monthly.itertuples() if row.units == row.units}
    found = demand.product_demand_forecast(sales, cutoff).collect()
    actual = [units.get((r["product_key"], r["forecast_month"]), 0) for r in found]
    last_month = (cutoff - dt.timedelta(1)).replace(day=1)
    off = sum(abs(r["forecast_units"] - a) for r, a in zip(found, actual))
    assert off < 0.9 * sum(abs(units.get((r["product_key"], last_month), 0) - a) for r, a in zip(found, actual))
    assert 0.65 < sum(r["low_units"] <= a <= r["high_units"] for r, a in zip(found, actual)) / len(found) < 0.95


def test_product_versions(spark):
    products = edge_star(spark).products.where("product_key in (10, 12, 14)")
    target = os.path.join(tempfile.mkdtemp(prefix="starledger-versions-"), "t")
    day = lambda month: dt.date(2014, month, 1)
    exports = {
        day(1): products.where("product_key <> 14"),
        day(2): products.withColumn("cost", F.when(F.col("product_key") == 10, m(7)).otherwise(F.col("cost"))),
        day(3): products.where("product_key <> 12"),
        day(4): products,
    }
    versions = lambda: [
        (r["product_key"], r["cost"], r["valid_from"], r["valid_to"])
        for r in product_versions.product_versions(spark, target).orderBy("product_key", "valid_from").collect()
    ]
    assert versions() == []
    for date, export in exports.items():
        product_versions.take_export(export, date, target)
    want = [
        (10, m(1000), day(1), day(2)), (10, m(7), day(2), day(3)), (10, m(1000), day(3), None),
        (12, m(100), day(1), day(3)), (12, m(100), day(4), None),  # back after an absence; its nulls are equal
        (14, None, day(2), None),
    ]
    assert versions() == want
    for date in (day(4), day(2)):  # taken again
        product_versions.take_export(exports[date], date, target)
        assert versions() == want
    product_versions.take_export(products, day(5), target)  # nothing new
    assert versions() == want

"""What changed and when: drivers of change, open orders, earlier prices, spells, survival, sequences, odd days, sketches and samples, by hand-worked rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from starledger.plans import anomalies, drivers, fulfilment, overlap, prices, sampling, sequences, spells
from starledger.sources.schemas import FACT_SALES_SCHEMA
from starledger.sources.tables import load_star
from tests.fixtures import LOADED, d, edge_star, m
from tests.values import assert_rows, by_key, rows


@pytest.fixture(scope="module")
def star(spark):
    return edge_star(spark)


@pytest.fixture(scope="module")
def stored(spark, sf001):
    return load_star(spark, sf001)


def lines(spark, *made):
    """Order lines from (order, product, customer, date, amount, quantity, price, shipped, due), the last ones optional."""
    full = [(*line, *[None] * (9 - len(line))) for line in made]
    return spark.createDataFrame([(o, p, c, d(at), d(shipped), d(due), m(a), q, m(pr), LOADED) for o, p, c, at, a, q, pr, shipped, due in full], FACT_SALES_SCHEMA)


def test_change_is_split_into_parts_that_add_up(spark, star):
    sales = lines(
        spark,
        ("A", 10, 1, "2013-01-01", 100, 4), ("B", 10, 1, "2014-06-30", 90, 3),  # 25 each, then 30 each
        ("C", 11, 1, "2013-06-30", 10, 2), ("D", 11, 1, "2014-01-01", 40, 8),  # 5 each before and after
        ("E", 13, 2, "2013-02-01", 7, 1),  # lost
        ("F", 14, None, "2014-02-01", 5, 1),  # new, without a name
        ("G", 10, 3, "2013-07-01", 999, 1),  # between the periods
        ("H", 12, 1, "2013-03-01", "0.01", 2), ("I", 12, 1, "2014-03-01", "0.02", 3),  # half a cent
    )
    found = drivers.sales_change_drivers(sales, star.products)
    # Bikes: 6 units for 110, then 11 for 130.  Volume is 5 * 110 / 6; price 90 - 100 * 3 / 4.
    assert_rows(by_key(rows(found)), by_key([
        ("Accessories", 0, 5, 5, 0, 0, 0, 0),
        ("Bikes", 110, 130, 0, 0, 91.67, 15, -86.67),
        ("Clothing", 7, 0, 0, -7, 0, 0, 0),
        (None, 0.01, 0.02, 0, 0, 0.01, 0.01, -0.01),
    ]), places=9)


def test_parts_add_up_for_every_category(stored):
    found = drivers.sales_change_drivers(stored.sales, stored.products)
    off = found.where("new_customers + lost_customers + volume + price + mix <> current_sales - base_sales")
    assert found.count() > 3 and off.isEmpty()


def test_open_orders(spark):
    sales = lines(
        spark,
        ("A", 1, 1, "2013-01-01", 5, 1, 5, "2013-01-03", "2013-01-01"),
        ("A", 2, 1, "2013-01-02", 7, 1, 7, "2013-01-04", "2013-01-09"),  # same order: counts once on the 2nd
        ("A", 2, 1, "2013-01-02", 7, 1, 7, "2013-01-04", "2013-01-09"),
        ("B", 1, 2, "2013-01-03", None, 1, 5, None, "2013-01-04"),  # never ships
        ("C", 1, 2, "2013-01-06", 1, 1, 5, "2013-01-06", None),  # ships at once
    )
    assert_rows(rows(fulfilment.open_orders_by_day(sales).orderBy("day")), [
        ("2013-01-01", 1, 0, 1, 5), ("2013-01-02", 1, 1, 3, 19), ("2013-01-03", 2, 0, 3, 14), ("2013-01-04", 1, 0, 1, 0), ("2013-01-05", 1, 1, 1, 0), ("2013-01-06", 1, 1, 1, 0),
    ])
    assert fulfilment.open_orders_by_day(sales.limit(0)).count() == 0


def test_last_price_before_each_line(spark):
    sales = lines(
        spark,
        ("A", 1, 1, "2013-01-01", 5, 1, 5), ("B", 1, 2, "2013-01-01", 6, 1, 6), ("C", 1, 1, "2013-01-02", 0, 1, None),
        ("D", 1, 1, "2013-01-05", 4, 1, 4), ("D", 1, 1, "2013-01-05", 4, 1, 4), ("E", 1, 1, None, 9, 1, 9), ("F", 2, 1, "2013-01-05", 4, 1, 4),
    )
    assert by_key(rows(prices.price_before_order(sales), "order_number", "previous_date", "previous_price", "price_change")) == by_key([
        ("A", None, None, None), ("B", None, None, None), ("C", "2013-01-01", 6.0, None), ("D", "2013-01-01", 6.0, -2.0), ("D", "2013-01-01", 6.0, -2.0),
        ("E", None, None, None), ("F", None, None, None),
    ])


def test_spells_and_survival(spark):
    sales = lines(
        spark,
        ("A", 1, 1, "2013-01-01", 5, 1), ("A", 2, 1, "2013-04-01", None, 1),  # 90 days later: the same spell and order
        ("B", 1, 1, "2013-07-01", 3, 1),  # 91 days later: the next spell
        ("C", 1, 2, "2013-01-31", None, 1), ("D", 1, 3, "2013-01-11", 1, 1), ("E", 1, 3, "2013-01-31", 1, 1),
        ("F", 1, None, "2014-01-01", 1, 1), ("G", 1, 1, None, 1, 1),
    )
    assert by_key(rows(spells.customer_purchase_spells(sales))) == by_key([
        (1, 1, "2013-01-01", "2013-04-01", 1, 5.0, None, True), (1, 2, "2013-07-01", "2013-07-01", 1, 3.0, 91, False),
        (2, 1, "2013-01-31", "2013-01-31", 1, None, None, True), (3, 1, "2013-01-11", "2013-01-31", 2, 2.0, None, True),
    ])
    # Customer 2 is watched for 151 days, so counts among those at risk after 20 and after 90.
    assert_rows(rows(spells.repurchase_survival(sales).orderBy("days")), [("2013-01-01", 20, 3, 1, 2 / 3), ("2013-01-01", 90, 2, 1, 1 / 3)], places=12)


def test_sequences_need_later_days(spark, star):
    sales = lines(
        spark,
        ("A", 10, 1, "2013-01-01", 1, 1), ("A", 12, 1, "2013-01-01", 1, 1), ("B", 12, 1, "2013-01-02", 1, 1), ("C", 99, 1, "2013-01-03", 1, 1),
        ("D", 10, 2, "2013-01-01", 1, 1), ("E", 12, 2, "2013-01-05", 1, 1), ("F", 99, 2, "2013-01-05", 1, 1), ("G", 10, 3, "2013-01-05", 1, 1),
    )
    assert_rows(by_key(rows(sequences.frequent_product_sequences(sales, star.products, min_percent=60))), [
        (10, 12, None, "Frame", "Pedal", None, 2, 2 / 3), (10, 99, None, "Frame", None, None, 2, 2 / 3),
    ])
    every = {r[:3]: r[3] for r in rows(sequences.frequent_product_sequences(sales, star.products, 1), "first_product_key", "second_product_key", "third_product_key", "customers")}
    assert every == {(10, 12, None): 2, (10, 99, None): 2, (12, 12, None): 1, (12, 99, None): 1, (10, 12, 99): 1, (12, 12, 99): 1}


def test_odd_days_stand_out_from_their_weekday(spark):
    day = dt.date(2013, 1, 1)
    made = [(f"O{i}", 1, 1, str(day + dt.timedelta(i)), 100 * (1 + i % 7) + i % 3, 1) for i in range(140) if i != 66]
    made.append(("X", 1, 1, str(day + dt.timedelta(70)), 5000, 1))
    found = rows(anomalies.unusual_sales_days(lines(spark, *made)), "order_date", "sales")
    assert sorted(found) == [(str(day + dt.timedelta(66)), 0.0), (str(day + dt.timedelta(70)), 5101.0)]
    assert anomalies.unusual_sales_days(lines(spark, *made).limit(0)).count() == 0


def test_overlap_of_some_months_from_stored_summaries(stored):
    months = dt.date(2013, 2, 1), dt.date(2013, 7, 1)
    some = stored.sales.where("order_date >= '2013-02-01' and order_date < '2013-08-01'")
    stored_sketches = lambda sales, entries: overlap.monthly_customer_sketches(sales, stored.products, entries)
    exact = by_key(rows(overlap.category_customer_overlap(stored_sketches(some, 14))))
    assert by_key(rows(overlap.category_customer_overlap(stored_sketches(stored.sales, 14), *months))) == exact
    rough = by_key(rows(overlap.category_customer_overlap(stored_sketches(stored.sales, 8), *months, entries=8)))
    for a, b in zip(exact, rough):
        # Summaries of 256 entries are off by 6 percent of all customers, as a rule.
        assert a[:2] == b[:2] and all(abs(x - y) < 0.25 * a[5] for x, y in zip(a[2:], b[2:]))


def test_samples_hold_the_exact_sums_within_their_limits(stored):
    category = stored.products.select("product_key", "category")
    exact = stored.sales.where("sales_amount is not null").join(category, "product_key", "left").groupBy(F.year("order_date"), "category").agg(F.sum("sales_amount").cast("double"))
    exact = {r[:2]: r[2] for r in rows(exact)}
    held, total, error = 0, 0, 0.0
    for seed in range(8):
        sample = sampling.priority_sample(stored.sales, stored.products, k=3000, seed=seed).checkpoint()
        assert sample.count() == 3000
        for year, kind, estimate, low, high in rows(sampling.sampled_sales_totals(sample)):
            held, total = held + (low <= exact[year, kind] <= high), total + 1
            error += estimate - exact[year, kind]
    assert held >= 0.85 * total and abs(error) < 0.01 * 8 * sum(map(abs, exact.values()))
    whole = rows(sampling.sampled_sales_totals(sampling.priority_sample(stored.sales, stored.products, k=10**6)))
    assert {r[:2] for r in whole} == set(exact) and all(math.isclose(v, exact[r[:2]], abs_tol=1e-6) for r in whole for v in r[2:])

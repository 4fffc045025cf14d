"""Shipping performance, sales by customer country, repeat purchases and the weakest products.

Rows are made up for the tests; each row's purpose is noted beside it.
"""

import datetime as dt
from decimal import Decimal

import pytest

from starledger.plans import cumulative, fulfilment, geography, performance
from starledger.sources.schemas import DIM_CUSTOMERS_SCHEMA, DIM_PRODUCTS_SCHEMA, FACT_SALES_SCHEMA
from tests.values import assert_rows, rows

LOADED = dt.datetime(2015, 1, 1, tzinfo=dt.timezone.utc)

CUSTOMERS = [
    (1, "Germany"),
    (2, "France"),
    (3, None),  # no country
    (4, "Germany"),  # shares order SO8 with customer 1
]

PRODUCTS = [(10, "Road Frame"), (11, "Helmet"), (12, "Bottle"), (14, "Tire"), (15, "Lamp")]

SALES = [
    # order, product, customer, order date, shipped, due, amount, quantity
    ("SO1", 10, 1, "2013-01-05", "2013-01-12", "2013-01-17", 100, 1),  # two lines of one order
    ("SO1", 11, 1, "2013-01-05", "2013-01-12", "2013-01-17", 50, 2),
    ("SO2", 10, 2, "2013-01-20", "2013-02-01", "2013-01-30", 200, 1),  # shipped after its due date
    ("SO11", 15, 1, "2013-01-25", "2013-01-26", "2013-01-30", None, 1),  # null amount
    ("SO3", 10, 1, "2013-02-03", None, "2013-02-15", 30, 1),  # not shipped
    ("SO4", 12, 3, "2013-02-10", "2013-02-20", None, 40, 2),  # no due date
    ("SO5", 10, 9, "2013-02-11", "2013-02-11", "2013-02-20", 10, 1),  # customer missing from the dimension
    ("SO6", 11, None, None, "2013-03-01", "2013-03-05", 5, 1),  # undated, no customer
    ("SO7", 12, 2, "2013-03-01", "2013-03-08", "2013-03-08", 60, 3),  # shipped on its due date
    ("SO8", 10, 1, "2013-03-02", "2013-03-04", "2013-03-10", 20, 1),  # one order, two customers
    ("SO8", 11, 4, "2013-03-02", "2013-03-04", "2013-03-10", 25, 1),
    ("SO10", 14, 2, "2013-03-15", "2013-03-16", "2013-03-20", 75, 1),  # ties product 11's sales
    ("SO9", 13, 2, "2013-05-05", None, None, 15, 1),  # product missing; no dates to compare
]


def day(text):
    return None if text is None else dt.date.fromisoformat(text)


def money(value):
    return None if value is None else Decimal(value).quantize(Decimal("0.01"))


@pytest.fixture(scope="module")
def tables(spark):
    customers = spark.createDataFrame(
        [(k, 100 + k, f"C{k}", "A", "B", c, "Single", "n/a", None, dt.date(2010, 1, 1)) for k, c in CUSTOMERS],
        DIM_CUSTOMERS_SCHEMA,
    )
    products = spark.createDataFrame(
        [(k, 200 + k, f"P{k}", n, "XX", "Bikes", "Road", "No", None, "R", dt.date(2011, 1, 1)) for k, n in PRODUCTS],
        DIM_PRODUCTS_SCHEMA,
    )
    sales = spark.createDataFrame(
        [
            (o, p, c, day(od), day(sd), day(dd), money(a), q, money(a), LOADED)
            for o, p, c, od, sd, dd, a, q in SALES
        ],
        FACT_SALES_SCHEMA,
    )
    return sales, customers, products


def test_monthly_shipping_performance(tables):
    sales, _, _ = tables
    got = rows(fulfilment.monthly_shipping_performance(sales))
    assert_rows(
        got,
        [
            ("2013-01-01", 4, 4, 6.75, 12, 1, 0.25),
            ("2013-02-01", 3, 2, 5.0, 10, 0, 0.0),
            ("2013-03-01", 4, 4, 3.0, 7, 0, 0.0),
            ("2013-05-01", 1, 0, None, None, 0, None),
        ],
    )


def test_sales_by_customer_country(tables):
    sales, customers, _ = tables
    got = rows(geography.sales_by_customer_country(sales, customers))
    assert_rows(
        got,
        [
            ("France", 350.0, 6, 4, 1),
            ("Germany", 225.0, 7, 4, 2),
            (None, 55.0, 4, 3, 2),
        ],
    )


def test_country_totals_cover_every_line(tables):
    sales, customers, _ = tables
    got = geography.sales_by_customer_country(sales, customers).agg({"total_sales": "sum"}).first()[0]
    assert float(got) == float(sales.agg({"sales_amount": "sum"}).first()[0])


def test_customer_repeat_purchase_rate(tables):
    sales, _, _ = tables
    got = rows(cumulative.customer_repeat_purchase_rate(sales))
    assert_rows(
        got,
        [
            ("2013-01-01", 2, 0, 0.0),
            ("2013-02-01", 3, 1, 1 / 3),
            ("2013-03-01", 3, 2, 2 / 3),
            ("2013-05-01", 1, 1, 1.0),
        ],
    )


def test_bottom_products_by_year(tables):
    sales, _, products = tables
    got = rows(performance.bottom_products_by_year(sales, products, k=3))
    # Product 15 has only a null amount and is not ranked; 11 and 14 tie and the smaller key wins.
    assert_rows(got, [(2013, 1, 13, None, 15.0), (2013, 2, 11, "Helmet", 75.0), (2013, 3, 14, "Tire", 75.0)])


def test_bottom_and_top_rank_the_same_products(tables):
    sales, _, products = tables
    top = rows(performance.top_products_by_year(sales, products, k=10), "product_key")
    bottom = rows(performance.bottom_products_by_year(sales, products, k=10), "product_key")
    # Five products sold in 2013, so both lists hold all of them; ties keep the smaller key first in both.
    assert sorted(bottom) == sorted(top)
    assert bottom[0] == top[-1] and bottom[-1] == top[0]

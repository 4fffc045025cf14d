"""A small star schema built by the tests, covering edge cases of every analysis.

Values are made up for the tests.  Each row's purpose is noted beside it.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from starledger.sources.schemas import DIM_CUSTOMERS_SCHEMA, DIM_PRODUCTS_SCHEMA, FACT_SALES_SCHEMA
from starledger.sources.tables import StarSchema

AS_OF = dt.date(2014, 2, 28)
LOADED = dt.datetime(2015, 1, 1, tzinfo=dt.timezone.utc)


def d(text):
    return None if text is None else dt.date.fromisoformat(text)


def m(value):
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


CUSTOMERS = [
    # key, number, first, last, birthdate
    (1, "C1", "Ana", "Ito", "1994-02-28"),  # turns 20 on the evaluation date
    (2, "C2", "Bo", None, "1994-03-01"),  # one day short of 20; no last name
    (3, "C3", "Cy", "Orr", None),  # unknown birthdate
    (4, "C4", "Di", "Poe", "1964-02-29"),  # leap-day birthday, still 49
    (5, "C5", "Ed", "Ray", "1980-06-15"),  # only a null amount
    (6, "C6", "Flo", "Sun", "1950-01-01"),  # only an undated sale
    (7, "C7", "Gil", "Tam", "1970-01-01"),  # never buys
]

PRODUCTS = [
    # key, name, category, subcategory, cost
    (10, "Frame", "Bikes", "Road", 1000),  # band edge; sells exactly 50000
    (11, "Frame", "Bikes", "Touring", 1001),  # shares its name; sells 50001
    (12, "Pedal", None, None, 100),  # band edge; no category
    (13, "Cap", "Clothing", "Caps", 500),  # cost on two band edges
    (14, "Lock", "Accessories", "Locks", None),  # no cost, null sales
    (15, "Tube", "Accessories", "Tubes", 99),  # never sold
]

SALES = [
    # order, product, customer, date, amount, quantity, price
    ("SO1", 10, 1, "2012-01-15", 6000, 2, 3000),  # same-day lines
    ("SO1", 12, 1, "2012-01-15", 4000, 4, 1000),  # running spend reaches exactly 10000
    ("SO2", 10, 1, "2013-01-15", 44000, 11, 4000),  # exactly 12 months later
    ("SO3", 12, 2, "2011-01-31", 4000, 4, 1000),  # same sales in two years
    ("SO4", 13, 2, "2012-01-31", 1000, 0, 1000),  # zero quantity; spend exactly 5000
    ("SO5", 11, 3, "2012-02-29", 50000, 10, 5000),  # leap day
    ("SO6", 11, 3, "2013-02-28", 1, 1, 1),  # 11 months, not 12
    ("SO7", 13, 4, "2014-01-31", 9, 4, 2.25),  # unit price 2.25 rounds to 2.3; skipped year
    ("SO8", 14, 5, "2013-04-10", None, 1, None),  # null amount
    ("SO9", 12, 6, None, 10000, 10, 1000),  # undated
    ("SO10", 98, 90, "2013-04-01", 30, 1, 30),  # keys missing from both dimensions
    ("SO11", 99, 91, "2013-08-01", 70, None, 70),  # missing keys; null quantity
]


def edge_star(spark: SparkSession) -> StarSchema:
    customers = spark.createDataFrame(
        [(k, 100 + k, n, f, l, "n/a", "Single", "n/a", d(b), dt.date(2010, 1, 1)) for k, n, f, l, b in CUSTOMERS],
        DIM_CUSTOMERS_SCHEMA,
    )
    products = spark.createDataFrame(
        [(k, 200 + k, f"P{k}", n, "XX", c, s, "Yes", m(cost), "n/a", dt.date(2011, 7, 1)) for k, n, c, s, cost in PRODUCTS],
        DIM_PRODUCTS_SCHEMA,
    )
    sales = spark.createDataFrame(
        [(o, p, c, d(od), d(od), d(od), m(a), q, m(pr), LOADED) for o, p, c, od, a, q, pr in SALES],
        FACT_SALES_SCHEMA,
    )
    return StarSchema(sales=sales, customers=customers, products=products)

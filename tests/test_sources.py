"""Readers: declared schemas, key checks and the product CSV file."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from starledger import jobs
from starledger.sources.products_csv import read_products_csv
from starledger.sources.schemas import DIM_PRODUCTS_SCHEMA
from starledger.sources.tables import KeyCheckError, MissingColumnError, assert_unique_key, read_dim_customers, read_fact_sales, table_path


def test_fact_reader_rejects_a_mistyped_column(spark):
    folder = tempfile.mkdtemp(prefix="starledger-bad-")
    bad = spark.createDataFrame([("SO1", "12", "three")], "order_number string, product_key string, quantity string")
    bad.write.parquet(os.path.join(folder, "fact"))
    with pytest.raises(Exception):
        read_fact_sales(spark, os.path.join(folder, "fact")).collect()


def test_fact_reader_keeps_rows_as_stored(spark, odd):
    df = read_fact_sales(spark, table_path(odd, "fact_sales"))
    import duckdb

    n = duckdb.sql(f"SELECT count(*) FROM '{table_path(odd, 'fact_sales')}'").fetchall()[0][0]
    assert df.count() == n
    assert df.schema["sales_amount"].dataType.simpleString() == "decimal(18,2)"


def test_analyses_reject_tables_without_a_column(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="starledger-short-")
    for name, column in (("fact_sales", "sales_amount"), ("dim_products", "category"), ("dim_customers", "birthdate")):
        spark.read.parquet(table_path(sf0001, name)).drop(column).write.parquet(table_path(folder, name))
    for job, column in ((jobs.sales_by_month, "sales_amount"), (jobs.product_cost_ranges, "category"), (jobs.customer_ages, "birthdate")):
        with pytest.raises(MissingColumnError, match=column):
            job(spark, folder)


def test_analyses_read_only_the_tables_they_use(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="starledger-sales-")
    spark.read.parquet(table_path(sf0001, "fact_sales")).write.parquet(table_path(folder, "fact_sales"))
    assert jobs.sales_by_month(spark, folder).count() == jobs.sales_by_month(spark, sf0001).count()


def test_dimension_key_checks(spark, sf0001):
    customers = read_dim_customers(spark, table_path(sf0001, "dim_customers"), check_key=True)
    assert customers.count() > 0
    dup = spark.createDataFrame([(1,), (1,), (2,)], "customer_key long")
    with pytest.raises(KeyCheckError):
        assert_unique_key(dup, "customer_key")
    nulls = spark.createDataFrame([(1,), (None,)], "customer_key long")
    with pytest.raises(KeyCheckError):
        assert_unique_key(nulls, "customer_key")


HEADER = "product_key,product_id,product_number,product_name,category_id,category,subcategory,maintenance,cost,product_line,start_date"
# Product lines made up for the test, with quoting, empty fields and non-ASCII text.
LINES = [
    '1,101,P-1,"Frame, Road ""Pro""",BI,Bikes,Road,Yes,1000.00,Road,2013-07-01',
    "2,102,P-2,Pédale/Lüfter's,CO,,,No,,n/a,2012-07-01",
    '3,103,P-3,"Two\r\nlines",AC,Accessories,Locks,,99.50,Other Sales,2011-07-01',
]


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="starledger-csv-")
    path = os.path.join(folder, "products.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_products_csv_reads_typed_rows(spark):
    df = read_products_csv(spark, _write("\r\n".join([HEADER, *LINES]) + "\r\n"))
    assert df.schema == DIM_PRODUCTS_SCHEMA
    got = {r["product_key"]: r for r in df.collect()}
    assert len(got) == 3
    assert got[1]["product_name"] == 'Frame, Road "Pro"'
    assert got[1]["cost"] == Decimal("1000.00")
    assert got[2]["product_name"] == "Pédale/Lüfter's"
    assert got[2]["category"] is None and got[2]["cost"] is None
    assert got[3]["product_name"].replace("\r\n", "\n") == "Two\nlines"
    assert got[3]["maintenance"] is None
    assert got[3]["start_date"] == dt.date(2011, 7, 1)


@pytest.mark.parametrize(
    "line",
    ["4,104,P-4,Bad,BI,Bikes,Road,Yes,12.00,Road,not-a-date", "5,105,P-5,Short,BI,Bikes", "x,106,P-6,Key,BI,Bikes,Road,Yes,1,Road,2013-07-01"],
)
def test_products_csv_fails_on_a_malformed_line(spark, line):
    path = _write("\r\n".join([HEADER, LINES[0], line]) + "\r\n")
    with pytest.raises(Exception):
        read_products_csv(spark, path).collect()

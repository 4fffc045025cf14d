"""Jobs that keep state: repeated runs on one target, and clean, empty or damaged input."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starledger import jobs
from starledger.plans import publish, quality, reports
from starledger.sources.products_csv import CSV_OPTIONS, read_products_csv
from starledger.sources.sinks import ViewExistsError
from starledger.sources.tables import MissingColumnError, read_fact_sales
from tests.fixtures import edge_star


def fresh() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="starledger-state-"), "out")


def stored(star, sales=None) -> str:
    """A folder with the three tables."""
    folder = fresh()
    for name, table in (("fact_sales", star.sales if sales is None else sales), ("dim_customers", star.customers), ("dim_products", star.products)):
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def star(spark):
    return edge_star(spark)


@pytest.fixture(scope="module")
def folder(star):
    return stored(star)


def test_streams_read_the_lines_once_and_resume(spark, star):
    folder, target = stored(star), fresh()
    star.sales.write.parquet(f"{folder}/fact_sales_backup.parquet")
    lines = lambda: jobs.stream_customer_totals(spark, folder, target).agg(F.sum("lines")).first()[0]
    assert lines() == 12
    star.sales.limit(3).write.mode("append").parquet(f"{folder}/fact_sales.parquet")
    assert lines() == 15


def test_merges_of_merged_days_change_nothing(spark, folder):
    target = fresh()
    for days in (None, None, [dt.date(2015, 1, 1)]):
        totals = jobs.incremental_customer_totals_merge(spark, folder, target, days)
        assert totals.agg(F.sum("lines")).first()[0] == 12


def test_reports_of_a_day(spark, star, folder):
    day, target = dt.date(2014, 2, 28), fresh()
    want = sorted(map(tuple, reports.customer_report(star.sales, star.customers, day, 12, 4000).collect()), key=str)
    for job in (lambda: jobs.customer_report(spark, folder, day, 12, 4000), lambda: jobs.stream_customer_report(spark, folder, target, day, 12, 4000)):
        assert sorted(map(tuple, job().collect()), key=str) == want
    assert {r["as_of"] for r in jobs.publish_customer_report(spark, folder, day).collect()} == {day}


def test_history_grows_by_day(spark, folder):
    target = fresh()
    for day in ("2014-02-28", "2014-03-31", "2014-03-31"):
        assert jobs.customer_report_snapshot(spark, folder, target, day).count() == 6
    assert spark.read.parquet(target).count() == 12


def test_clean_and_empty_lines(spark, star):
    clean = star.sales.where("order_number in ('SO1', 'SO2')")
    empty = stored(star, star.sales.limit(0))
    for folder in (stored(star, clean), empty):
        assert jobs.quarantine_fact_sales(spark, folder).count() == 0
    assert jobs.customer_report_snapshot(spark, empty).count() == 0
    assert jobs.incremental_customer_totals_merge(spark, empty).count() == 0
    assert jobs.incremental_product_totals_merge(spark, empty).count() == 0


def test_limits_fail_the_validation_job(spark, folder):
    assert jobs.validate_fact_sales(spark, folder, {"unknown_product": 2}, {"late_arrival": 1.0}).count() == 9
    with pytest.raises(quality.QualityLimitError):
        jobs.validate_fact_sales(spark, folder, {"unknown_product": 1})


def test_mean_price_on_an_exact_half(spark, star):
    line = star.sales.limit(1).drop("sales_amount", "quantity")
    amounts = spark.createDataFrame([("0.10",), ("0.10",), ("0.25",)], "sales_amount string").select(F.col("sales_amount").cast("decimal(18,2)"), F.lit(3).alias("quantity"))
    sales = line.crossJoin(amounts).select(star.sales.columns)
    back = sales.withColumn("sales_amount", (-F.col("sales_amount")).cast("decimal(18,2)"))
    assert reports.product_avg_selling_price(sales).first()["avg_selling_price"] == 0.1
    assert reports.product_avg_selling_price(back).first()["avg_selling_price"] == -0.1
    folder = stored(star, sales)
    assert jobs.product_report(spark, folder).first()["avg_selling_price"] == 0.1
    assert jobs.stream_product_report(spark, folder).first()["avg_selling_price"] == 0.1


def test_a_view_is_refused_before_anything_is_published(spark, star):
    root, names = fresh(), {"table": "half_published", "view": "half_published_view"}
    publish.publish_product_report(spark, star.sales, star.products, root, **names)
    before = spark.table("half_published").count()
    with pytest.raises(ViewExistsError):
        publish.publish_product_report(spark, star.sales.limit(1), star.products, root, replace_view=False, **names)
    assert spark.table("half_published").count() == before
    assert spark.newSession().table("half_published_view").count() == before


def test_months_have_few_files(spark, star):
    target = fresh()
    publish.write_fact_sales_by_month(star.sales.repartition(12), target)
    assert all(len([f for f in os.listdir(f"{target}/{m}") if f.endswith(".parquet")]) == 1 for m in os.listdir(target) if "=" in m)


def test_spaces_survive_the_csv_export(spark, star):
    target = fresh()
    spaced = star.products.withColumn("product_name", F.concat(F.lit(" "), "product_name", F.lit(" ")))
    spaced.write.options(**CSV_OPTIONS).csv(target)
    assert read_products_csv(spark, target).exceptAll(spaced).count() == 0


def test_an_absent_column_fails_the_reader(spark, star):
    target = fresh()
    star.sales.drop("sales_amount").write.parquet(target)
    with pytest.raises(MissingColumnError):
        read_fact_sales(spark, target, check_columns=True)

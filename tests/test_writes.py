"""Writers: monthly partitions, published tables and views, snapshots, clean/quarantine split."""

import datetime as dt
import os
import tempfile
import warnings

import pytest
from pyspark.sql import functions as F

from starledger.plans import publish, quality, reports
from starledger.sources.sinks import ViewExistsError
from starledger.sources.tables import load_star
from tests.fixtures import edge_star


@pytest.fixture(scope="module")
def star(spark, sf0001):
    return load_star(spark, sf0001)


def _fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix=f"starledger-{name}-"), "out")


def test_monthly_partitions_rerun_without_doubling(spark, star):
    path = _fresh("bymonth")
    publish.write_fact_sales_by_month(star.sales, path)
    publish.write_fact_sales_by_month(star.sales, path)
    back = publish.read_fact_sales_by_month(spark, path)
    assert back.count() == star.sales.count()
    assert back.where(F.col("order_month").isNull()).count() == star.sales.where(F.col("order_date").isNull()).count()
    assert back.exceptAll(publish.with_order_month(star.sales)).count() == 0
    assert "order_month=__HIVE_DEFAULT_PARTITION__" in os.listdir(path)


def test_publish_replaces_and_guards_views(spark):
    edge = edge_star(spark)
    root = _fresh("publish")
    first = publish.publish_product_report(spark, edge.sales, edge.products, root, table="pr_test", view="pr_view")
    assert first.count() == 6
    smaller = edge.sales.where(F.col("product_key") != 14)
    second = publish.publish_product_report(spark, smaller, edge.products, root, table="pr_test", view="pr_view")
    assert second.count() == 5
    assert spark.table("pr_view").count() == 5
    with pytest.raises(ViewExistsError):
        publish.publish_product_report(
            spark, edge.sales, edge.products, root, table="pr_test", view="pr_view", replace_view=False
        )
    cr = publish.publish_customer_report(spark, edge.sales, edge.customers, root, as_of="2014-02-28", table="cr_test", view="cr_view")
    assert cr.columns[-1] == "as_of"
    assert {r["as_of"] for r in cr.collect()} == {dt.date(2014, 2, 28)}


def test_snapshots_replace_their_own_date_only(spark):
    edge = edge_star(spark)
    history = _fresh("history")
    a = publish.append_customer_report_snapshot(spark, edge.sales, edge.customers, history, "2014-02-28").count()
    publish.append_customer_report_snapshot(spark, edge.sales, edge.customers, history, "2015-01-01")
    again = publish.append_customer_report_snapshot(spark, edge.sales, edge.customers, history, "2014-02-28")
    assert a == again.count() == 6
    counts = {r[0]: r[1] for r in spark.read.parquet(history).groupBy("snapshot_date").count().collect()}
    assert counts == {dt.date(2014, 2, 28): 6, dt.date(2015, 1, 1): 6}
    report = reports.customer_report(edge.sales, edge.customers, "2014-02-28")
    assert again.drop("snapshot_date").exceptAll(report).count() == 0


def test_split_adds_up(spark, star):
    clean, quarantined = publish.split_fact_sales(star.sales, star.customers, star.products, _fresh("split"))
    assert clean.columns == star.sales.columns
    n_clean, n_bad = clean.count(), quarantined.count()
    assert n_clean + n_bad == star.sales.count()
    assert n_bad == quality.quarantine_fact_sales(star.sales, star.customers, star.products).count()


def test_quality_limits_fail_or_warn(spark, star):
    report = quality.validate_fact_sales(star.sales, star.customers, star.products)
    assert [r["check"] for r in report.collect()] == quality.ALL_CHECKS
    with pytest.raises(quality.QualityLimitError):
        quality.enforce_limits(report, {"missing_order_date": 0}, {"unknown_product": 1.0})
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        breached = quality.enforce_limits(report, {"missing_order_date": 0}, {"unknown_product": 0.99}, action="warn")
    assert len(breached) == 1
    assert len([w for w in caught if "missing_order_date" in str(w.message)]) == 1

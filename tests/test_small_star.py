"""Expected rows, worked out by hand, of the roll-ups and checks on the hand-built star schema."""

import pytest

from starledger.plans import cumulative, part_to_whole, performance, quality, reconcile, reports
from tests.fixtures import AS_OF, edge_star
from tests.values import assert_rows, by_key, rows


@pytest.fixture(scope="module")
def star(spark):
    return edge_star(spark)


def test_category_quantity_share(star):
    got = rows(part_to_whole.category_quantity_share(star.sales, star.products))
    assert_rows(by_key(got), by_key([
        (None, 19, 48, 39.58), ("Clothing", 4, 48, 8.33), ("Bikes", 24, 48, 50.0), ("Accessories", 1, 48, 2.08),
    ]))


def test_yearly_category_performance(star):
    got = rows(performance.yearly_category_performance(star.sales, star.products))
    assert_rows(by_key(got), by_key([
        (2011, None, 4000, 2700, 1300, "Above_avg", 0, 4000, "Increase"),
        (2012, None, 4000, 2700, 1300, "Above_avg", 4000, 0, "No change"),
        (2013, None, 100, 2700, -2600, "below_avg", 4000, -3900, "decrease"),
        (2012, "Bikes", 56000, 50000.5, 5999.5, "Above_avg", 0, 56000, "Increase"),
        (2013, "Bikes", 44001, 50000.5, -5999.5, "below_avg", 56000, -11999, "decrease"),
        (2012, "Clothing", 1000, 504.5, 495.5, "Above_avg", 0, 1000, "Increase"),
        (2014, "Clothing", 9, 504.5, -495.5, "below_avg", 1000, -991, "decrease"),
        (2013, "Accessories", None, None, None, "Average", 0, None, "No change"),
    ]))


def test_product_avg_selling_price(star):
    assert_rows(by_key(rows(reports.product_avg_selling_price(star.sales))), by_key([
        (10, 3500.0, 2), (11, 2500.5, 2), (12, 1000.0, 3), (13, 2.3, 1), (14, None, 0), (98, 30.0, 1), (99, None, 0),
    ]))


def test_report_roll_ups(star):
    assert_rows(by_key(rows(reports.product_segment_counts(star.sales, star.products))), by_key([
        ("Mid Ranger", 3, 69109), ("High Performer", 1, 50001), ("Low Performer", 1, None),
    ]))
    assert_rows(by_key(rows(reports.product_report_by_category(star.sales, star.products))), by_key([
        ("Bikes", 2, 4, 100001, 1), (None, 1, 5, 18100, 0), ("Clothing", 1, 2, 1009, 0), ("Accessories", 1, 1, None, 0),
    ]))
    assert_rows(by_key(rows(reports.customer_report_by_age_group(star.sales, star.customers, AS_OF))), by_key([
        ("20-29", "VIP", 1, 2, 54000, 54000), ("Under 20", "Regular", 1, 2, 5000, 5000), ("40-49", "New", 1, 1, 9, 9),
        ("50 and above", "New", 1, 4, 50101, 50101), ("30-39", "New", 1, 1, None, None),
    ]))


def test_monthly_new_customers(star):
    new = {str(r[0])[:7]: (r["new_customers"], r["cumulative_customers"]) for r in cumulative.monthly_new_customers(star.sales).collect()}
    assert {m: c for m, c in new.items() if c[0]} == {
        "2011-01": (1, 1), "2012-01": (1, 2), "2012-02": (1, 3), "2013-04": (2, 5), "2013-08": (1, 6), "2014-01": (1, 7),
    }


def test_checks_and_orphans(star):
    report = {r["check"]: r["failing_rows"] for r in quality.validate_fact_sales(star.sales, star.customers, star.products).collect()}
    assert report == {
        "missing_order_date": 1, "missing_customer": 0, "unknown_customer": 2, "unknown_product": 2, "missing_amount": 1,
        "bad_quantity": 2, "amount_mismatch": 0, "repeated_delivery": 0, "late_arrival": 11,
    }
    assert_rows(by_key(rows(quality.orphan_sales_keys(star.sales, star.customers, star.products))), by_key([
        ("customer", 90, 1, 30, "2013-04-01", "2013-04-01"), ("customer", 91, 1, 70, "2013-08-01", "2013-08-01"),
        ("product", 98, 1, 30, "2013-04-01", "2013-04-01"), ("product", 99, 1, 70, "2013-08-01", "2013-08-01"),
    ]))
    conflict = quality.product_name_conflicts(star.products).collect()
    assert [tuple(r) for r in conflict] == [("Frame", 2, [10, 11], ["Bikes"])]


def test_reconciliation_reads_finished_results(star):
    short = reports.product_report(star.sales, star.products).where("product_key <> 13")
    checks = reconcile.reconcile_report_totals(star.sales, star.customers, star.products, AS_OF, {"product_report": short})
    assert {r["check"]: (r["actual"], r["matches"]) for r in checks.collect()} == {
        "monthly_sales": (109110, True), "yearly_running": (109110, True), "customer_report": (109110, True),
        "product_report": (118001, False), "category_share": (119110, True), "cost_ranges": (6, True),
    }

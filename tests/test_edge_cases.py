"""Expected results of every analysis on the hand-built edge-case star schema."""

import pytest

from starledger.plans import cumulative, part_to_whole, performance, reports, trends
from tests.fixtures import AS_OF, edge_star
from tests.values import assert_rows, by_key, rows

MONTHS = [
    ("2011-01", 4000, 1, 4),
    ("2012-01", 11000, 2, 6),
    ("2012-02", 50000, 1, 10),
    ("2013-01", 44000, 1, 11),
    ("2013-02", 1, 1, 1),
    ("2013-04", 30, 2, 2),
    ("2013-08", 70, 1, None),
    ("2014-01", 9, 1, 4),
]


@pytest.fixture(scope="module")
def star(spark):
    return edge_star(spark)


def test_sales_by_year_month(star):
    want = [(int(k[:4]), int(k[5:]), s, c, q) for k, s, c, q in MONTHS]
    assert_rows(rows(trends.sales_by_year_month(star.sales)), want)


def test_sales_by_month(star):
    want = [(k + "-01", s, c, q) for k, s, c, q in MONTHS]
    assert_rows(rows(trends.sales_by_month(star.sales)), want)


def test_sales_by_month_label_sorts_as_text(star):
    names = {"01": "jan", "02": "feb", "04": "apr", "08": "aug"}
    want = sorted((f"{k[:4]}-{names[k[5:]]}", s, c, q) for k, s, c, q in MONTHS)
    got = rows(trends.sales_by_month_label(star.sales))
    assert [r[0] for r in got][3:7] == ["2013-apr", "2013-aug", "2013-feb", "2013-jan"]
    assert_rows(got, want)


def test_customer_threshold_date(star):
    got = rows(cumulative.customer_threshold_date(star.sales))
    assert got == [(1, "2012-01-15"), (3, "2012-02-29"), (6, None)]


def test_customer_running_sales_keeps_every_line(star):
    got = rows(cumulative.customer_running_sales(star.sales), "order_number", "product_key", "total")
    totals = {(o, p): t for o, p, t in got}
    want = [10000, 10000, 54000, 4000, 5000, 50000, 50001, 9, None, 10000, 30, 70]
    keys = [("SO1", 10), ("SO1", 12), ("SO2", 10), ("SO3", 12), ("SO4", 13), ("SO5", 11), ("SO6", 11),
            ("SO7", 13), ("SO8", 14), ("SO9", 12), ("SO10", 98), ("SO11", 99)]
    assert len(got) == 12
    assert [totals[k] for k in keys] == want


def test_threshold_dates_multi_equals_single(star):
    multi = rows(cumulative.customer_threshold_dates_multi(star.sales, [10000]), "customer_key", "min_date")
    single = rows(cumulative.customer_threshold_date(star.sales))
    assert by_key(multi) == by_key(single)


def test_yearly_cumulative_sales(star):
    want = [
        ("2011-01-01", 4000, 1000, 4000, 1000),
        ("2012-01-01", 61000, 2500, 65000, 1750),
        ("2013-01-01", 44101, 1025.25, 109101, 1508.4167),
        ("2014-01-01", 9, 2.25, 109110, 1131.875),
    ]
    assert_rows(rows(cumulative.yearly_cumulative_sales(star.sales)), want)


PERFORMANCE = [
    (2012, "Cap", 1000, 504.5, 495.5, "Above_avg", 0, 1000, "Increase"),
    (2014, "Cap", 9, 504.5, -495.5, "below_avg", 1000, -991, "decrease"),
    (2012, "Frame", 56000, 50000.5, 5999.5, "Above_avg", 0, 56000, "Increase"),
    (2013, "Frame", 44001, 50000.5, -5999.5, "below_avg", 56000, -11999, "decrease"),
    (2013, "Lock", None, None, None, "Average", 0, None, "No change"),
    (2011, "Pedal", 4000, 4000, 0, "Average", 0, 4000, "Increase"),
    (2012, "Pedal", 4000, 4000, 0, "Average", 4000, 0, "No change"),
    (2013, None, 100, 100, 0, "Average", 0, 100, "Increase"),
]


def test_product_performance(star):
    assert_rows(rows(performance.product_performance(star.sales, star.products)), PERFORMANCE)


def test_product_sales_change(star):
    got = by_key(rows(performance.product_sales_change(star.sales, star.products)))
    want = by_key([(y, n, c, p, d) for y, n, c, _, _, _, p, d, _ in PERFORMANCE])
    assert_rows(got, want)


def test_yearly_product_sales_sorted_by_sales(star):
    got = rows(performance.yearly_product_sales(star.sales, star.products))
    sales = [r[2] for r in got]
    assert sales[-1] is None and sales[:-1] == sorted(sales[:-1])
    assert_rows(by_key(got), by_key([(y, n, c) for y, n, c, *_ in PERFORMANCE]))


def test_category_shares(star):
    a10 = by_key(rows(part_to_whole.category_sales_quantity_share(star.sales, star.products)))
    want10 = by_key([
        (None, 18100, 4, 119110, 15.0, 4, 100),
        ("Clothing", 1009, 2, 119110, 1.0, 4, 0),
        ("Bikes", 100001, 4, 119110, 84.0, 4, 100),
        ("Accessories", None, 1, 119110, None, 4, 0),
    ])
    assert_rows(a10, want10)
    a11 = rows(part_to_whole.category_sales_share(star.sales, star.products))
    assert_rows(a11, [
        (None, 18100, 119110, 15.20),
        ("Clothing", 1009, 119110, 0.85),
        ("Bikes", 100001, 119110, 83.96),
        ("Accessories", None, 119110, None),
    ])


def test_customer_report(star):
    got = by_key(rows(reports.customer_report(star.sales, star.customers, AS_OF)))
    want = by_key([
        (1, "Ana Ito", "C1", 20, "20-29", 2, 54000, "VIP", 17, 2, "2013-01-15", 13, 12, 27000, 4500),
        (2, "Bo ", "C2", 19, "Under 20", 2, 5000, "Regular", 4, 2, "2012-01-31", 24, 12, 2500, 416.6667),
        (3, "Cy Orr", "C3", None, "50 and above", 2, 50001, "New", 11, 1, "2013-02-28", 12, 11, 25000.5, 4545.5455),
        (4, "Di Poe", "C4", 49, "40-49", 1, 9, "New", 4, 1, "2014-01-31", 0, 0, 9, 0),
        (5, "Ed Ray", "C5", 33, "30-39", 1, None, "New", 1, 1, "2013-04-10", 10, 0, None, 0),
        (None, " ", None, None, "50 and above", 2, 100, "New", 1, 2, "2013-08-01", 6, 4, 50, 25),
    ])
    assert_rows(got, want)


def test_product_report(star):
    got = by_key(rows(reports.product_report(star.sales, star.products), "product_key", "last_sale_date",
                      "product_segment", "total_orders", "total_sales", "total_quantity", "total_customers",
                      "avg_selling_price", "avg_order_revenue", "avg_monthly_revenue"))
    want = by_key([
        (10, "2013-01-15", "Mid Ranger", 2, 50000, 13, 1, 3500.0, 25000, 4166.6667),
        (11, "2013-02-28", "High Performer", 2, 50001, 11, 1, 2500.5, 25000.5, 4545.5455),
        (12, "2012-01-15", "Mid Ranger", 3, 18000, 18, 3, 1000.0, 6000, 1636.3636),
        (13, "2014-01-31", "Mid Ranger", 2, 1009, 4, 2, 2.3, 504.5, 42.0417),
        (14, "2013-04-10", "Low Performer", 1, None, 1, 1, None, None, 0),
        (None, "2013-08-01", "Mid Ranger", 2, 100, 1, 2, 30.0, 50, 25),
    ])
    assert_rows(got, want)

"""Every analysis against its reference SQL, run by DuckDB over the same tables."""

import pytest

from starledger import jobs
from starledger.plans import (
    cumulative,
    estimates,
    fulfilment,
    geography,
    part_to_whole,
    performance,
    trends,
)
from tests.sqlcheck import assert_same_rows


SORTED = [
    (jobs.sales_by_year_month, trends.SALES_BY_YEAR_MONTH_SQL),
    (jobs.sales_by_month, trends.SALES_BY_MONTH_SQL),
    (jobs.sales_by_month_label, trends.SALES_BY_MONTH_LABEL_SQL),
    (jobs.category_sales_share, part_to_whole.CATEGORY_SALES_SHARE_SQL),
    (jobs.monthly_new_customers, cumulative.MONTHLY_NEW_CUSTOMERS_SQL),
    (jobs.top_products_by_year, performance.TOP_PRODUCTS_BY_YEAR_SQL),
    (jobs.bottom_products_by_year, performance.BOTTOM_PRODUCTS_BY_YEAR_SQL),
    (jobs.customer_repeat_purchase_rate, cumulative.CUSTOMER_REPEAT_PURCHASE_RATE_SQL),
    (jobs.monthly_shipping_performance, fulfilment.MONTHLY_SHIPPING_PERFORMANCE_SQL),
    (jobs.sales_by_customer_country, geography.SALES_BY_CUSTOMER_COUNTRY_SQL),
]


@pytest.mark.parametrize("job,sql", SORTED, ids=[c[0].__name__ for c in SORTED])
def test_sorted_results_keep_the_sql_order(spark, sf001, job, sql):
    # Each of these sorts on keys that are unique in its result, so the order is fixed.
    assert_same_rows(job(spark, sf001), sf001, sql, ordered=True)

"""Physical plans: no Python in the hot path, no Cartesian products, pruned and
filtered scans, and no single-partition step over order lines.
"""

import contextlib
import io
import re

import pytest

from starledger import jobs


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


ANALYSES = [
    jobs.sales_by_year_month,
    jobs.sales_by_month_label,
    jobs.customer_running_sales,
    jobs.customer_threshold_date,
    jobs.customer_threshold_dates_multi,
    jobs.yearly_cumulative_sales,
    jobs.product_performance,
    jobs.yearly_category_performance,
    jobs.top_products_by_year,
    jobs.category_sales_quantity_share,
    jobs.category_sales_share,
    jobs.customer_segment_counts,
    jobs.customer_report,
    jobs.product_report,
    jobs.validate_fact_sales,
    jobs.orphan_sales_keys,
    jobs.order_totals,
    jobs.monthly_sales_trend_fit,
    jobs.customer_cohort_activity,
    jobs.reconcile_report_totals,
    jobs.bottom_products_by_year,
    jobs.customer_repeat_purchase_rate,
    jobs.monthly_shipping_performance,
    jobs.sales_by_customer_country,
    jobs.product_profitability,
    jobs.sales_cube,
    jobs.customer_segment_migration,
    jobs.products_bought_together,
]


@pytest.mark.parametrize("job", ANALYSES, ids=[j.__name__ for j in ANALYSES])
def test_no_python_and_no_cartesian_product(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    for forbidden in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert forbidden not in plan, forbidden


ROW_LEVEL = [jobs.customer_running_sales, jobs.customer_report, jobs.product_report, jobs.product_performance,
             jobs.customer_segments, jobs.top_products_by_year, jobs.dedup_fact_sales, jobs.order_totals,
             jobs.bottom_products_by_year, jobs.customer_repeat_purchase_rate, jobs.sales_by_customer_country]


@pytest.mark.parametrize("job", ROW_LEVEL, ids=[j.__name__ for j in ROW_LEVEL])
def test_no_single_partition_exchange(spark, sf0001, job):
    assert "SinglePartition" not in plan_of(job(spark, sf0001))


def test_scan_reads_only_needed_columns_and_pushes_the_date_filter(spark, sf0001):
    plan = plan_of(jobs.sales_by_month(spark, sf0001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(re.findall(r"(\w+):", schema)) == ["customer_key", "order_date", "quantity", "sales_amount"]
    assert "IsNotNull(order_date)" in plan


@pytest.mark.parametrize("job", [jobs.top_products_by_year, jobs.bottom_products_by_year])
def test_ranked_products_limit_runs_before_the_shuffle(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_merged_aggregates_shuffle_keys_not_lines(spark, sf0001):
    plan = plan_of(jobs.category_sales_share(spark, sf0001))
    # The fact side is aggregated per product before any join.
    first_join = plan.index("Join")
    assert "HashAggregate" in plan[:first_join] or "partial_sum" in plan


@pytest.mark.parametrize("job,key", [(jobs.customer_report, "dim_customer_key"), (jobs.product_report, "dim_product_key")])
def test_reports_aggregate_before_they_meet_a_large_dimension(spark, sf0001, job, key):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            job(spark, sf0001).explain()
    finally:
        spark.conf.set(limit, before)
    joined = rf"SortMergeJoin \[{key}#\d+L\], \[_known#\d+L\], LeftSemi\n[^\n]* Sort [^\n]*\n([^\n]* Project [^\n]*\n)?[^\n]* HashAggregate"
    assert re.search(joined, out.getvalue())

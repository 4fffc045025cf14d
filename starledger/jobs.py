"""Jobs: each analysis applied to the tables stored in one folder.

Every job takes a SparkSession and the folder holding ``fact_sales.parquet``,
``dim_customers.parquet`` and ``dim_products.parquet`` and returns the
analysis as a lazy DataFrame with the library's default parameters.  Jobs
that write tables or run streams do their writing before returning the
written result read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators import dimensions
from starledger.plans import (
    anomalies,
    baskets,
    cube,
    cumulative,
    demand,
    drivers,
    estimates,
    fulfilment,
    geography,
    incremental,
    migration,
    modeling,
    overlap,
    part_to_whole,
    performance,
    prices,
    profit,
    publish,
    quality,
    reconcile,
    reports,
    repurchase,
    restatements,
    sampling,
    segmentation,
    sequences,
    spells,
    trends,
    warehouse,
)
from starledger.session import job_folder
from starledger.streaming import crossing, dedup, runner, silence, totals
from starledger.streaming import reports as stream_reports
from starledger.sources.tables import (
    load_star,
    read_dim_customers,
    read_dim_products,
    read_fact_sales,
    table_path,
)

#: Files that one micro-batch of a stream takes at most.
FILES_PER_BATCH = 1000


def sales_by_year_month(spark: SparkSession, folder: str) -> DataFrame:
    return trends.sales_by_year_month(load_star(spark, folder).sales)


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return trends.sales_by_month(load_star(spark, folder).sales)


def sales_by_month_label(spark: SparkSession, folder: str) -> DataFrame:
    return trends.sales_by_month_label(load_star(spark, folder).sales)


def monthly_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    star = load_star(spark, folder)
    return trends.monthly_sales_by_category(star.sales, star.products)


def approx_monthly_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    return trends.approx_monthly_distinct_customers(load_star(spark, folder).sales)


def customer_running_sales(spark: SparkSession, folder: str) -> DataFrame:
    return cumulative.customer_running_sales(load_star(spark, folder).sales)


def customer_threshold_date(spark: SparkSession, folder: str) -> DataFrame:
    return cumulative.customer_threshold_date(load_star(spark, folder).sales)


def customer_threshold_dates_multi(spark: SparkSession, folder: str) -> DataFrame:
    return cumulative.customer_threshold_dates_multi(load_star(spark, folder).sales)


def yearly_cumulative_sales(spark: SparkSession, folder: str) -> DataFrame:
    return cumulative.yearly_cumulative_sales(load_star(spark, folder).sales)


def monthly_new_customers(spark: SparkSession, folder: str) -> DataFrame:
    return cumulative.monthly_new_customers(load_star(spark, folder).sales)


def customer_cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    return cumulative.customer_cohort_activity(load_star(spark, folder).sales)


def yearly_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    star = load_star(spark, folder)
    return performance.yearly_product_sales(star.sales, star.products)


def product_sales_change(spark: SparkSession, folder: str) -> DataFrame:
    star = load_star(spark, folder)
    return performance.product_sales_change(star.sales, star.products)


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    star = load_star(spark, folder)
    return performance.product_performance(star.sales, star.products)


def yearly_category_performance(spark: SparkSession, folder: str) -> DataFrame:
    star = load_star(spark, folder)
    return performance.yearly_category_performance(star.sales, star.products)


def top_products_by_year(spark: SparkSession, folder: str) -> DataFrame:
    star = load_star(spark, folder)
    return performance.top_products_by_year(star.sales, star.products)


def bottom_products_by_year(spark: SparkSession, folder: str) -> DataFrame:
    star = load_star(spark, folder)
    return performance.bottom_products_by_year(star.sales, star.products)


def customer_repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    return cumulative.customer_repeat_purchase_rate(load_star(spark, folder).sales)


def monthly_shipping_performance(spark: SparkSession, folder: str) -> DataFrame:
    return fulfilment.monthly_shipping_performance(load_star(spark, folder).sales)


def sales_by_customer_country(spark: SparkSession, folder: str) -> DataFrame:
    star = load_star(spark, folder)
    return geography.sales_by_customer_country(star.sales, star.customers)


def category_sales_quantity_share(spark: SparkSession, folder: str) -> DataFrame:
    star = load_star(spark, folder)
    return part_to_whole.category_sales_quantity_share(star.sales, star.products)


def category_sales_share(spark: SparkSession, folder: str) -> DataFrame:
    star = load_star(spark, folder)
    return part_to_whole.category_sales_share(star.sales, star.products)


def category_quantity_share(spark: SparkSession, folder: str) -> DataFrame:
    star = load_star(spark, folder)
    return part_to_whole.category_quantity_share(star.sales, star.products)


def product_cost_bands(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.product_cost_bands(load_star(spark, folder).products)


def product_cost_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.product_cost_ranges(load_star(spark, folder).products)


def customer_full_names(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.customer_full_names(load_star(spark, folder).customers)


def customer_ages(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.customer_ages(load_star(spark, folder).customers)


def customer_life_spans(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.customer_life_spans(load_star(spark, folder).sales)


def customer_recency(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.customer_recency(load_star(spark, folder).sales)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    star = load_star(spark, folder)
    return segmentation.customer_segments(star.sales, star.customers)


def customer_segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    star = load_star(spark, folder)
    return segmentation.customer_segment_counts(star.sales, star.customers)


def customer_report(spark: SparkSession, folder: str, as_of=None, min_months: int = 12, vip_spend=5000) -> DataFrame:
    """The customer report of a day (today by default)."""
    star = load_star(spark, folder)
    return reports.customer_report(star.sales, star.customers, as_of, min_months, vip_spend)


def product_report(spark: SparkSession, folder: str) -> DataFrame:
    star = load_star(spark, folder)
    return reports.product_report(star.sales, star.products)


def product_avg_selling_price(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_avg_selling_price(load_star(spark, folder).sales)


def customer_report_by_age_group(spark: SparkSession, folder: str) -> DataFrame:
    star = load_star(spark, folder)
    return reports.customer_report_by_age_group(star.sales, star.customers)


def product_segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    star = load_star(spark, folder)
    return reports.product_segment_counts(star.sales, star.products)


def product_report_by_category(spark: SparkSession, folder: str) -> DataFrame:
    star = load_star(spark, folder)
    return reports.product_report_by_category(star.sales, star.products)


def product_profitability(spark: SparkSession, folder: str) -> DataFrame:
    star = load_star(spark, folder)
    return profit.product_profitability(star.sales, star.products)


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    star = load_star(spark, folder)
    return cube.sales_cube(star.sales, star.customers, star.products)


def customer_segment_migration(spark: SparkSession, folder: str, min_months: int = 12, vip_spend=5000) -> DataFrame:
    return migration.customer_segment_migration(load_star(spark, folder).sales, min_months, vip_spend)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    star = load_star(spark, folder)
    return baskets.products_bought_together(star.sales, star.products)


# Quality, keys and orders.


def validate_fact_sales(
    spark: SparkSession, folder: str, most_lines: dict | None = None, most_share: dict | None = None, action: str = "fail"
) -> DataFrame:
    """The validation report; with limits, the job fails (or warns) where a check breaches one."""
    star = load_star(spark, folder)
    report = quality.validate_fact_sales(star.sales, star.customers, star.products)
    if most_lines or most_share:
        quality.enforce_limits(report, most_lines, most_share, action)
    return report


def quarantine_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Write clean and quarantined lines to a new folder; return the quarantined lines."""
    star = load_star(spark, folder)
    return publish.split_fact_sales(star.sales, star.customers, star.products, job_folder(spark, "fact_sales_split"))[1]


def orphan_sales_keys(spark: SparkSession, folder: str) -> DataFrame:
    star = load_star(spark, folder)
    return quality.orphan_sales_keys(star.sales, star.customers, star.products)


def product_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.product_name_conflicts(load_star(spark, folder).products)


def dedup_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Write the deduplicated lines to a new folder and return them read back."""
    path = job_folder(spark, "fact_sales_dedup")
    publish.write_dedup_fact_sales(load_star(spark, folder).sales, path)
    return read_fact_sales(spark, path)


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.order_totals(load_star(spark, folder).sales)


def join_sales_products(spark: SparkSession, folder: str) -> DataFrame:
    star = load_star(spark, folder)
    return dimensions.join_sales_products(star.sales, star.products)


def join_sales_customers(spark: SparkSession, folder: str) -> DataFrame:
    star = load_star(spark, folder)
    return dimensions.join_sales_customers(star.sales, star.customers)


def read_fact_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return read_fact_sales(spark, table_path(folder, "fact_sales"), check_columns=True)


def read_dim_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    return read_dim_customers(spark, table_path(folder, "dim_customers"), check_key=True)


def read_dim_products_job(spark: SparkSession, folder: str) -> DataFrame:
    return read_dim_products(spark, table_path(folder, "dim_products"), check_key=True)


def reconcile_report_totals(spark: SparkSession, folder: str) -> DataFrame:
    star = load_star(spark, folder)
    return reconcile.reconcile_report_totals(star.sales, star.customers, star.products)


# Estimates and models.


def approx_product_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_product_distinct_buyers(load_star(spark, folder).sales)


def approx_customer_spend_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_customer_spend_percentiles(load_star(spark, folder).sales)


def monthly_sales_trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    star = load_star(spark, folder)
    return modeling.monthly_sales_trend_fit(star.sales, star.products)


def customer_rfm_clusters(spark: SparkSession, folder: str) -> DataFrame:
    star = load_star(spark, folder)
    return modeling.customer_rfm_clusters(star.sales, star.customers)


def customer_repurchase_scores(
    spark: SparkSession, folder: str, cutoff: dt.date = dt.date(2014, 4, 1), horizon: int = 90
) -> DataFrame:
    return repurchase.customer_repurchase_scores(load_star(spark, folder).sales, cutoff, horizon)


def customer_product_recommendations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    star = load_star(spark, folder)
    return baskets.customer_product_recommendations(star.sales, star.products, k)


def sales_change_drivers(spark: SparkSession, folder: str, base=drivers.BASE, current=drivers.CURRENT) -> DataFrame:
    star = load_star(spark, folder)
    return drivers.sales_change_drivers(star.sales, star.products, base, current)


def open_orders_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return fulfilment.open_orders_by_day(load_star(spark, folder).sales)


def price_before_order(spark: SparkSession, folder: str) -> DataFrame:
    return prices.price_before_order(load_star(spark, folder).sales)


def customer_purchase_spells(spark: SparkSession, folder: str, gap: int = 90) -> DataFrame:
    return spells.customer_purchase_spells(load_star(spark, folder).sales, gap)


def repurchase_survival(spark: SparkSession, folder: str) -> DataFrame:
    return spells.repurchase_survival(load_star(spark, folder).sales)


def frequent_product_sequences(spark: SparkSession, folder: str, min_percent: float = 1.0) -> DataFrame:
    star = load_star(spark, folder)
    return sequences.frequent_product_sequences(star.sales, star.products, min_percent)


def unusual_sales_days(spark: SparkSession, folder: str, factor: float = 5) -> DataFrame:
    return anomalies.unusual_sales_days(load_star(spark, folder).sales, factor)


def monthly_sales_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return restatements.monthly_sales_restatements(load_star(spark, folder).sales)


def product_demand_forecast(spark: SparkSession, folder: str, cutoff=dt.date(2014, 7, 1), months: int = 3) -> DataFrame:
    return demand.product_demand_forecast(load_star(spark, folder).sales, cutoff, months)


def category_customer_overlap(
    spark: SparkSession, folder: str, target: str | None = None, first_month: dt.date | None = None, last_month: dt.date | None = None
) -> DataFrame:
    """Customers that categories share in a range of months, from the summaries stored in target.

    Without a target, summaries of the folder's order lines are stored first.
    """
    if target is None:
        star, target = load_star(spark, folder), job_folder(spark, "customer_sketches")
        overlap.monthly_customer_sketches(star.sales, star.products).write.parquet(target)
    return overlap.category_customer_overlap(spark.read.parquet(target), first_month, last_month)


def sampled_sales_totals(spark: SparkSession, folder: str, target: str | None = None, k: int = 10_000) -> DataFrame:
    """Estimated sales per year and category from the sample stored in target.

    Without a target, a sample of at most k of the folder's order lines is stored first.
    """
    if target is None:
        star, target = load_star(spark, folder), job_folder(spark, "sales_sample")
        sampling.priority_sample(star.sales, star.products, k).write.parquet(target)
    return sampling.sampled_sales_totals(spark.read.parquet(target))


# Materialised results.


def write_fact_sales_by_month(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the lines partitioned by order month to the target (a new folder if none) and return them read back."""
    path = target or job_folder(spark, "fact_sales_by_month")
    publish.write_fact_sales_by_month(load_star(spark, folder).sales, path)
    return publish.read_fact_sales_by_month(spark, path)


def publish_customer_report(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Publish the customer report of a day (today by default)."""
    star = load_star(spark, folder)
    root = job_folder(spark, "published")
    return publish.publish_customer_report(spark, star.sales, star.customers, root, as_of)


def publish_product_report(spark: SparkSession, folder: str) -> DataFrame:
    star = load_star(spark, folder)
    root = job_folder(spark, "published")
    return publish.publish_product_report(spark, star.sales, star.products, root)


def customer_report_snapshot(spark: SparkSession, folder: str, target: str | None = None, as_of=None) -> DataFrame:
    """Add the customer report of a day (today by default) to the history in target, and return that snapshot.

    Without a target, a new history begins.
    """
    star = load_star(spark, folder)
    history = target or job_folder(spark, "customer_report_history")
    day = as_of or spark.range(1).select(F.current_date().alias("d")).first()["d"]
    return publish.append_customer_report_snapshot(spark, star.sales, star.customers, history, day)


def refresh_sales_warehouse(
    spark: SparkSession, folder: str, target: str | None = None, as_of: dt.date | None = None
) -> DataFrame:
    """Bring new load days into the warehouse in target and publish its reports as of a day (today by default).

    Without a target, a new warehouse begins.
    """
    target = target or job_folder(spark, "sales_warehouse")
    return warehouse.refresh_sales_warehouse(spark, load_star(spark, folder), target, as_of or dt.date.today())


# Incremental merges.


def _merged(spark: SparkSession, folder: str, totals: incremental.DailyTotals, target: str, days: list | None) -> DataFrame:
    totals.merge_load_days(load_star(spark, folder).sales, target, days)
    return totals.read(spark, target)


def incremental_customer_totals_merge(spark: SparkSession, folder: str, target: str | None = None, days: list | None = None) -> DataFrame:
    """Merge the load days that the customer totals in target lack, or the given ones anew, and return the totals.

    Without a target, a new table begins.
    """
    return _merged(spark, folder, incremental.customer_totals(), target or job_folder(spark, "customer_totals"), days)


def incremental_product_totals_merge(spark: SparkSession, folder: str, target: str | None = None, days: list | None = None) -> DataFrame:
    """Merge the load days that the product totals in target lack, or the given ones anew, and return the totals.

    Without a target, a new table begins.
    """
    return _merged(spark, folder, incremental.product_totals(), target or job_folder(spark, "product_totals"), days)


# Streams over the order lines, read as a file stream and run to completion.
# A job that is given the target of an earlier run resumes where that one stopped.


def _lines_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The order lines of ``folder``, and no files beside them, read as a stream."""
    return runner.read_fact_stream(spark, os.path.join(folder, "fact_sales.parque[t]"), FILES_PER_BATCH)


def stream_sales_by_month(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return totals.stream_sales_by_month(spark, _lines_stream(spark, folder), target or job_folder(spark, "stream_sales_by_month"))


def stream_customer_totals(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return totals.stream_customer_totals(
        spark, _lines_stream(spark, folder), target or job_folder(spark, "stream_customer_totals")
    )


def stream_late_arrivals(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return totals.stream_late_arrivals(spark, _lines_stream(spark, folder), target or job_folder(spark, "stream_late_arrivals"))


def stream_dedup_fact_sales(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return dedup.stream_dedup_fact_sales(spark, _lines_stream(spark, folder), target or job_folder(spark, "stream_dedup"))


def stream_customer_threshold_crossing(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return crossing.stream_customer_threshold_crossing(
        spark, _lines_stream(spark, folder), target or job_folder(spark, "stream_threshold_crossing")
    )


def stream_silent_customers(spark: SparkSession, folder: str, target: str | None = None, min_days: int = 3, factor: int = 3) -> DataFrame:
    return silence.stream_silent_customers(
        spark, _lines_stream(spark, folder), target or job_folder(spark, "stream_silent_customers"), min_days, factor
    )


def stream_customer_report(
    spark: SparkSession, folder: str, target: str | None = None, as_of=None, min_months: int = 12, vip_spend=5000
) -> DataFrame:
    """The customer report of a day (today by default) over all lines streamed so far."""
    target = target or job_folder(spark, "stream_customer_report")
    return stream_reports.stream_customer_report(
        spark, _lines_stream(spark, folder), load_star(spark, folder).customers, target, as_of, min_months, vip_spend
    )


def stream_product_report(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    star = load_star(spark, folder)
    return stream_reports.stream_product_report(
        spark, _lines_stream(spark, folder), star.products, target or job_folder(spark, "stream_product_report")
    )

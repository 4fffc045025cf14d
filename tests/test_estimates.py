"""Approximate statistics within their stated error, and models against brute force."""

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from starledger.plans import estimates, modeling, trends
from starledger.sources.tables import load_star, table_path


@pytest.fixture(scope="module")
def star(spark, sf001):
    return load_star(spark, sf001)


def test_approx_distinct_within_five_percent(star):
    approx = estimates.approx_product_distinct_buyers(star.sales)
    exact = star.sales.groupBy("product_key").agg(F.count_distinct("customer_key").alias("exact"))
    both = approx.join(exact, "product_key").collect()
    assert both and all(abs(r["approx_customers"] - r["exact"]) <= 0.05 * r["exact"] for r in both)
    monthly = trends.approx_monthly_distinct_customers(star.sales).join(
        trends.sales_by_month(star.sales).withColumnRenamed("order_date", "order_month"), "order_month"
    )
    for r in monthly.collect():
        assert abs(r["approx_customers"] - r["total_customers"]) <= 0.05 * r["total_customers"]


def test_spend_percentiles_within_rank_error(star, sf001):
    spends = [
        float(v)
        for (v,) in duckdb.sql(
            f"SELECT sum(sales_amount) s FROM '{table_path(sf001, 'fact_sales')}' "
            "WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING s IS NOT NULL ORDER BY s"
        ).fetchall()
    ]
    n = len(spends)
    for r in estimates.approx_customer_spend_percentiles(star.sales).collect():
        assert r["customers"] == n
        target = math.ceil(r["percentile"] * n)
        lo, hi = max(1, math.floor(target - 0.01 * n)), min(n, math.ceil(target + 0.01 * n))
        assert float(r["spend"]) in spends[lo - 1 : hi], r


def test_trend_fit_matches_numpy(star):
    points = modeling.category_month_points(star.sales, star.products).collect()
    fits = {r["category"]: r for r in modeling.monthly_sales_trend_fit(star.sales, star.products).collect()}
    by_cat = {}
    for p in points:
        by_cat.setdefault(p["category"], []).append((p["x"], float(p["y"])))
    for cat, pts in by_cat.items():
        xs, ys = np.array([x for x, _ in pts], float), np.array([y for _, y in pts])
        slope, intercept = np.polyfit(xs, ys, 1)
        fit = fits[cat]
        assert fit["months"] == len(pts)
        assert math.isclose(fit["slope"], slope, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(fit["intercept"], intercept, rel_tol=1e-6, abs_tol=1e-3)
        assert math.isclose(fit["forecast"], intercept + slope * (xs.max() + 1), rel_tol=1e-6, abs_tol=1e-3)


def test_rfm_clusters_cover_every_customer_once(star):
    clusters = modeling.customer_rfm_clusters(star.sales, star.customers, k=4)
    rfm = modeling.customer_rfm(star.sales, star.customers)
    got = clusters.collect()
    assert len(got) == rfm.count() == len({r["customer_key"] for r in got})
    assert {r["cluster"] for r in got} <= set(range(4))
    again = {r["customer_key"]: r["cluster"] for r in modeling.customer_rfm_clusters(star.sales, star.customers, k=4).collect()}
    assert again == {r["customer_key"]: r["cluster"] for r in got}
    means = clusters.groupBy("cluster", "spend_rank").agg(F.avg("monetary").alias("m")).collect()
    assert len({round(float(r["m"]), 2) for r in means}) == len(means)
    by_rank = [float(r["m"]) for r in sorted(means, key=lambda r: r["spend_rank"])]
    assert [r["spend_rank"] for r in sorted(means, key=lambda r: r["spend_rank"])] == list(range(1, len(means) + 1))
    assert by_rank == sorted(by_rank, reverse=True)

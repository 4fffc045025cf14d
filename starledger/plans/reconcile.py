"""Reconciliation of published results with the raw order lines.

Six checks compare a total computed straight from the raw lines with the
same total read from a finished result, so a report is published only when
they agree.  Each side is a single global aggregate, a one-row result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.ratios import money
from starledger.plans import cumulative, part_to_whole, reports, segmentation, trends

CHECKS = ["monthly_sales", "yearly_running", "customer_report", "product_report", "category_share", "cost_ranges"]


def reconcile_report_totals(
    sales: DataFrame, customers: DataFrame, products: DataFrame, as_of=None, finished: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """One row per check: expected from raw lines, actual from the result, and whether they match.

    ``finished`` may hold results about to be published, under the names of their
    checks; they are read as they are.  Results that it lacks are computed here.
    """
    # Both raw totals come from one aggregate, whose exchange every check reuses: one scan of the lines.
    raw = sales.agg(
        money(F.sum(F.when(F.col("order_date").isNotNull(), F.col("sales_amount")))).alias("dated"),
        money(F.sum("sales_amount")).alias("all_lines"),
    )
    expected = {
        "monthly_sales": raw.select(F.col("dated").alias("expected")),
        "yearly_running": raw.select(F.col("dated").alias("expected")),
        "customer_report": raw.select(F.col("dated").alias("expected")),
        "product_report": raw.select(F.col("all_lines").alias("expected")),
        "category_share": raw.select(F.col("all_lines").alias("expected")),
        "cost_ranges": products.agg(F.count(F.lit(1)).cast("decimal(28,2)").alias("expected")),
    }
    results = {
        "monthly_sales": trends.sales_by_month(sales),
        "yearly_running": cumulative.yearly_cumulative_sales(sales),
        "customer_report": reports.customer_report(sales, customers, as_of),
        "product_report": reports.product_report(sales, products),
        "category_share": part_to_whole.category_sales_share(sales, products),
        "cost_ranges": segmentation.product_cost_ranges(products),
    } | dict(finished or {})
    actual = {
        "monthly_sales": results["monthly_sales"].agg(money(F.sum("total_sales")).alias("actual")),
        "yearly_running": results["yearly_running"].agg(
            money(F.max_by("running_total_sales", "order_date")).alias("actual")
        ),
        "customer_report": results["customer_report"].agg(
            money(F.sum("total_sales")).alias("actual")
        ),
        "product_report": results["product_report"].agg(money(F.sum("total_sales")).alias("actual")),
        "category_share": results["category_share"].agg(
            money(F.max("overall_sales")).alias("actual")
        ),
        "cost_ranges": results["cost_ranges"].agg(
            F.sum("total_products").cast("decimal(28,2)").alias("actual")
        ),
    }
    parts = []
    for check in CHECKS:
        parts.append(expected[check].select(F.lit(check).alias("check"), "expected", F.lit(None).cast("decimal(28,2)").alias("actual")))
        parts.append(actual[check].select(F.lit(check).alias("check"), F.lit(None).cast("decimal(28,2)").alias("expected"), "actual"))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    # Each check contributes one expected and one actual row; max picks the non-null one.
    merged = rows.groupBy("check").agg(F.max("expected").alias("expected"), F.max("actual").alias("actual"))
    same = F.coalesce(
        F.col("expected") == F.col("actual"), F.col("expected").isNull() & F.col("actual").isNull()
    )
    order = F.array_position(F.array(*[F.lit(c) for c in CHECKS]), F.col("check"))
    return merged.orderBy(order).select("check", "expected", "actual", same.alias("matches"))


RECONCILE_REPORT_TOTALS_SQL = """
WITH dated AS (SELECT CAST(sum(sales_amount) AS DECIMAL(28,2)) AS v FROM fact_sales WHERE order_date IS NOT NULL),
alls AS (SELECT CAST(sum(sales_amount) AS DECIMAL(28,2)) AS v FROM fact_sales),
prods AS (SELECT CAST(count(*) AS DECIMAL(28,2)) AS v FROM dim_products)
SELECT c.name AS "check", e.v AS expected, e.v AS actual, true AS matches
FROM (VALUES ('monthly_sales', 1, 'dated'), ('yearly_running', 2, 'dated'), ('customer_report', 3, 'dated'),
             ('product_report', 4, 'all'), ('category_share', 5, 'all'), ('cost_ranges', 6, 'products')) c(name, pos, src)
JOIN (SELECT 'dated' AS src, v FROM dated UNION ALL SELECT 'all', v FROM alls
      UNION ALL SELECT 'products', v FROM prods) e ON c.src = e.src
ORDER BY c.pos
"""

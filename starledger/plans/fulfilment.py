"""Order fulfilment: how fast dated order lines ship, how many ship late, and what is open on each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.calendar import month_start
from starledger.functions.ratios import money
from starledger.plans.trends import dated


def monthly_shipping_performance(sales: DataFrame) -> DataFrame:
    """Per order month: lines, shipped lines, days from order to shipping and the late share.

    ``avg_days_to_ship`` and ``max_days_to_ship`` cover lines with a shipping
    date.  A line is late when it shipped after its due date; ``late_share``
    divides the late lines by the lines that have both dates, and is null in a
    month without such lines.
    """
    days = F.datediff("shipping_date", "order_date")
    both = F.col("shipping_date").isNotNull() & F.col("due_date").isNotNull()
    late = F.col("shipping_date") > F.col("due_date")
    per_month = dated(sales).groupBy(month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("shipping_date").alias("shipped_lines"),
        F.avg(days).alias("avg_days_to_ship"),
        F.max(days).alias("max_days_to_ship"),
        F.count(F.when(late, 1)).alias("late_lines"),
        F.count(F.when(both, 1)).alias("_comparable"),
    )
    share = F.col("late_lines") / F.nullif(F.col("_comparable"), F.lit(0))
    return per_month.withColumn("late_share", share).drop("_comparable").orderBy("order_month")


MONTHLY_SHIPPING_PERFORMANCE_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       count(*) AS lines,
       count(shipping_date) AS shipped_lines,
       avg(date_diff('day', order_date, shipping_date)) AS avg_days_to_ship,
       CAST(max(date_diff('day', order_date, shipping_date)) AS INTEGER) AS max_days_to_ship,
       count(*) FILTER (WHERE shipping_date > due_date) AS late_lines,
       count(*) FILTER (WHERE shipping_date > due_date)
         / nullif(count(*) FILTER (WHERE shipping_date IS NOT NULL AND due_date IS NOT NULL), 0) AS late_share
FROM fact_sales
WHERE order_date IS NOT NULL
GROUP BY 1
ORDER BY 1
"""


def open_orders_by_day(sales: DataFrame) -> DataFrame:
    """Per calendar day from the first to the last order date: orders and lines placed but not yet shipped.

    A line is open from its order date until the day before it ships, and to the
    end if it has no shipping date.  It is overdue from the day after its due
    date.  An order with several open lines counts once a day.

    Nothing is joined to the days that it spans.  Beginnings add one and ends take
    one away, and running sums over the calendar give the days between.  For
    orders, each line's span counts only where it reaches beyond the spans
    that began before it.  An order has no more spans than there are days.
    """
    rows, day = dated(sales), F.col("order_date")
    open_rows = rows.where("shipping_date is null or shipping_date > order_date")
    step = lambda at, *signed: F.struct(at.alias("day"), *(value.alias(name) for name, value in signed))
    line = [("open_lines", F.lit(1)), ("open_sales", F.coalesce("sales_amount", F.lit(0)))]
    lines = open_rows.select(F.explode(F.array(step(day, *line), step(F.col("shipping_date"), *((n, -v) for n, v in line)))).alias("change"))
    line_changes = lines.groupBy("change.day").agg(F.sum("change.open_lines").alias("open_lines"), F.sum("change.open_sales").alias("open_sales"))

    overdue_from = F.when(F.col("due_date").isNotNull(), F.greatest(day, F.date_add("due_date", 1)))
    kinds = F.array(F.struct(F.lit("open_orders").alias("kind"), day.alias("start")), F.struct(F.lit("overdue_orders").alias("kind"), overdue_from.alias("start")))
    until = F.coalesce("shipping_date", F.lit("9999-12-31").cast("date"))
    spans = (
        open_rows.select("order_number", until.alias("until"), F.explode(kinds).alias("span")).where("order_number is not null and span.start < until")
        .groupBy("order_number", "span.kind", "span.start").agg(F.max("until").alias("until"))
    )
    earlier = Window.partitionBy("order_number", "kind").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    pieces = spans.withColumn("start", F.greatest("start", F.max("until").over(earlier))).where("start < until")
    changes = pieces.select("kind", F.explode(F.array(step(F.col("start"), ("n", F.lit(1))), step(F.col("until"), ("n", F.lit(-1))))).alias("change"))
    order_changes = changes.groupBy("change.day").pivot("kind", ["open_orders", "overdue_orders"]).agg(F.sum("change.n"))

    calendar = rows.agg(F.min("order_date").alias("a"), F.max("order_date").alias("b")).select(F.explode(F.sequence("a", "b")).alias("day"))
    to_date = Window.orderBy("day")  # one row per calendar day
    total = lambda c: F.coalesce(F.sum(c).over(to_date), F.lit(0))
    return calendar.join(line_changes, "day", "left").join(order_changes, "day", "left").select(
        "day", *(total(c).cast("long").alias(c) for c in ("open_orders", "overdue_orders", "open_lines")), money(total("open_sales")).alias("open_sales")
    )


OPEN_ORDERS_BY_DAY_SQL = """
WITH f AS (SELECT * FROM fact_sales WHERE order_date IS NOT NULL),
c AS (SELECT CAST(unnest(generate_series((SELECT min(order_date) FROM f), (SELECT max(order_date) FROM f), INTERVAL 1 DAY)) AS DATE) AS day)
SELECT day, count(DISTINCT order_number) AS open_orders, count(DISTINCT order_number) FILTER (WHERE due_date < day) AS overdue_orders,
       count(order_number) AS open_lines, coalesce(sum(sales_amount), 0) AS open_sales
FROM c LEFT JOIN f ON order_date <= day AND (shipping_date > day OR shipping_date IS NULL)
GROUP BY 1
"""

"""Data quality of the order lines: checks, quarantine, orphan keys, name
conflicts and deduplication of repeated deliveries.

Dimension membership is decided by left-joining the dimension's key column
only; row-level flags are then counted in one global aggregation whose
partial aggregates are a single row per task.  Repeated deliveries are found
by grouping on the nine columns that identify a line, which spreads even a
hot customer's lines over all partitions.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions.calendar import MICROS_PER_DAY, micros_since_utc_midnight
from starledger.operators.dimensions import attach
from starledger.sources.schemas import FACT_COLUMNS, LINE_IDENTITY

LATE_AFTER_DAYS = 30

# Row-level checks, in report order, with the names used in reasons.
ROW_CHECKS = [
    "missing_order_date",
    "missing_customer",
    "unknown_customer",
    "unknown_product",
    "missing_amount",
    "bad_quantity",
    "amount_mismatch",
]
# All checks counted by the validation report, in report order.
ALL_CHECKS = ROW_CHECKS + ["repeated_delivery", "late_arrival"]


class QualityLimitError(ValueError):
    """A quality check failed more rows than its limit allows."""


def with_membership(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with ``dim_customer_key`` and ``dim_product_key``, null when not in the dimension."""
    with_customer = attach(sales, customers, "customer_key", (), "dim_customer_key")
    return attach(with_customer, products, "product_key", (), "dim_product_key")


def row_check_flags(lines: DataFrame) -> dict[str, Column]:
    """Boolean column per row-level check over lines carrying dimension membership."""
    amount, qty, price = F.col("sales_amount"), F.col("quantity"), F.col("price")
    return {
        "missing_order_date": F.col("order_date").isNull(),
        "missing_customer": F.col("customer_key").isNull(),
        "unknown_customer": F.col("customer_key").isNotNull() & F.col("dim_customer_key").isNull(),
        "unknown_product": F.col("dim_product_key").isNull(),
        "missing_amount": amount.isNull(),
        "bad_quantity": qty.isNull() | (qty <= 0),
        "amount_mismatch": F.coalesce(
            amount.isNotNull() & qty.isNotNull() & price.isNotNull() & (qty > 0) & (amount != qty * price),
            F.lit(False),
        ),
    }


def is_late(days: int = LATE_AFTER_DAYS) -> Column:
    """Dated line loaded more than ``days`` after midnight UTC of its order date."""
    delay = micros_since_utc_midnight("loaded_at", "order_date")
    return F.col("order_date").isNotNull() & (delay > F.lit(days * MICROS_PER_DAY))


def validate_fact_sales(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per check with the number of failing lines and the total number of lines.

    The lines are grouped on the columns that identify a line, which the
    repeated-delivery check needs; each group keeps its number of copies and of
    late copies, and the checks of a line's own values are weighted by the copies.
    Lines with unknown keys are counted from per-key totals, so only one row per
    key meets a dimension.
    """
    copies = sales.groupBy(*LINE_IDENTITY).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.count(F.when(is_late(), True)).alias("_late_copies"),
    )
    unknown = {"unknown_customer": "customer", "unknown_product": "product"}
    flags = {name: flag for name, flag in row_check_flags(copies).items() if name not in unknown}
    flags["unknown_product"] = F.col("product_key").isNull()
    failing = lambda name: F.sum(F.when(flags[name], F.col("_copies"))) if name in flags else F.lit(0)
    own = copies.agg(
        F.sum("_copies").alias("total_rows"),
        *[failing(name).cast("long").alias(name) for name in ROW_CHECKS],
        F.sum(F.col("_copies") - 1).alias("repeated_delivery"),
        F.sum("_late_copies").alias("late_arrival"),
    )
    orphans = orphan_sales_keys(sales, customers, products).agg(
        *[F.sum(F.when(F.col("key_kind") == kind, F.col("lines"))).alias(name) for name, kind in unknown.items()]
    )
    both = own.unionByName(orphans, allowMissingColumns=True)
    counts = both.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ["total_rows", *ALL_CHECKS]])
    out = counts.unpivot("total_rows", ALL_CHECKS, "check", "failing_rows")
    order = F.array_position(F.array(*[F.lit(c) for c in ALL_CHECKS]), F.col("check"))
    return out.orderBy(order).select("check", "failing_rows", "total_rows")


def enforce_limits(
    report: DataFrame, most_lines: Mapping[str, int] | None = None, most_share: Mapping[str, float] | None = None, action: str = "fail"
) -> list[str]:
    """Compare a validation report with per-check limits and fail or warn.

    ``most_lines`` allows a check that number of failing lines, ``most_share``
    that share of all lines (1.0 allows all).  The report has one row per check,
    so only those rows reach the driver.  Returns the breached checks.
    """
    breaches = []
    for row in report.collect():
        lines, share = (most_lines or {}).get(row["check"]), (most_share or {}).get(row["check"])
        if (lines is not None and row["failing_rows"] > lines) or (share is not None and row["failing_rows"] > share * row["total_rows"]):
            breaches.append(f"{row['check']}: {row['failing_rows']} of {row['total_rows']} lines")
    if breaches and action == "fail":
        raise QualityLimitError("; ".join(breaches))
    for message in breaches:
        warnings.warn(message, stacklevel=2)
    return breaches


def with_reasons(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every line, fact columns unchanged, plus ``reasons``: its failed row checks in ascending order."""
    lines = with_membership(sales, customers, products)
    flags = row_check_flags(lines)
    failed = F.array(*[F.when(flag, F.lit(name)) for name, flag in flags.items()])
    return lines.select(*FACT_COLUMNS, F.array_sort(F.array_compact(failed)).alias("reasons"))


def quarantine_fact_sales(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Lines failing at least one row check, repeats kept, with their reasons."""
    return with_reasons(sales, customers, products).where(F.size("reasons") > 0)


def clean_fact_sales(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Lines passing every row check, columns unchanged."""
    return with_reasons(sales, customers, products).where(F.size("reasons") == 0).drop("reasons")


def orphan_sales_keys(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Customer and product keys used by lines but missing from their dimension, with lines and sales.

    The lines are read once: each line yields its customer key and its product
    key, tagged by kind, and is aggregated per kind and key on the map side
    before the shuffle.  One anti-join against both dimensions' keys, tagged
    the same way, then keeps the missing ones; it sees one row per distinct key.
    """
    keys = F.explode(
        F.array(
            F.struct(F.lit("customer").alias("key_kind"), F.col("customer_key").alias("key")),
            F.struct(F.lit("product").alias("key_kind"), F.col("product_key").alias("key")),
        )
    )
    tagged = sales.select(keys.alias("k"), "sales_amount", "order_date").select(
        "k.key_kind", "k.key", "sales_amount", "order_date"
    )
    per_key = (
        tagged.where(F.col("key").isNotNull())
        .groupBy("key_kind", "key")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("sales_amount").alias("total_sales"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    known = customers.select(F.lit("customer").alias("key_kind"), F.col("customer_key").alias("key")).unionByName(
        products.select(F.lit("product").alias("key_kind"), F.col("product_key").alias("key"))
    )
    missing = per_key.join(known, ["key_kind", "key"], "left_anti")
    return missing.select("key_kind", "key", "lines", "total_sales", "first_order_date", "last_order_date")


def product_name_conflicts(products: DataFrame) -> DataFrame:
    """Product names held by two or more products, with their keys and distinct categories."""
    named = products.where(F.col("product_name").isNotNull())
    groups = named.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.array_sort(F.collect_list("product_key")).alias("product_keys"),
        F.array_sort(F.collect_set("category")).alias("categories"),
    )
    return groups.where(F.col("product_count") >= 2)


def dedup_fact_sales(sales: DataFrame) -> DataFrame:
    """One row per distinct line (all columns but loaded_at, nulls equal), with the earliest loaded_at."""
    return sales.groupBy(*LINE_IDENTITY).agg(F.min("loaded_at").alias("loaded_at"))


def order_totals(sales: DataFrame) -> DataFrame:
    """One row per sales order with its customer, first date, lines, products, units, value and last load."""
    per_order = sales.groupBy("order_number").agg(
        F.min("customer_key").alias("_cmin"),
        F.max("customer_key").alias("_cmax"),
        F.min("order_date").alias("order_date"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("product_key").alias("products"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("sales_amount").alias("total_sales"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    customer = F.when(F.col("_cmin") == F.col("_cmax"), F.col("_cmin"))
    return per_order.select(
        "order_number",
        customer.alias("customer_key"),
        "order_date",
        "lines",
        "products",
        "total_quantity",
        "total_sales",
        "last_loaded_at",
    )


VALIDATE_FACT_SALES_SQL = """
WITH m AS (
  SELECT f.*, c.customer_key AS dck, p.product_key AS dpk
  FROM fact_sales f
  LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
  LEFT JOIN dim_products p ON f.product_key = p.product_key),
flags AS (
  SELECT count(*) AS total_rows,
    count(*) FILTER (WHERE order_date IS NULL) AS missing_order_date,
    count(*) FILTER (WHERE customer_key IS NULL) AS missing_customer,
    count(*) FILTER (WHERE customer_key IS NOT NULL AND dck IS NULL) AS unknown_customer,
    count(*) FILTER (WHERE dpk IS NULL) AS unknown_product,
    count(*) FILTER (WHERE sales_amount IS NULL) AS missing_amount,
    count(*) FILTER (WHERE quantity IS NULL OR quantity <= 0) AS bad_quantity,
    count(*) FILTER (WHERE sales_amount IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
                     AND quantity > 0 AND sales_amount <> quantity * price) AS amount_mismatch,
    count(*) FILTER (WHERE order_date IS NOT NULL
                     AND loaded_at > CAST(order_date AS TIMESTAMPTZ) + INTERVAL 30 DAY) AS late_arrival
  FROM m),
rep AS (
  SELECT count(*) - count(DISTINCT (order_number, product_key, customer_key, order_date, shipping_date,
                                    due_date, sales_amount, quantity, price)) AS repeated_delivery
  FROM fact_sales)
SELECT c.name AS "check",
       CASE c.name WHEN 'missing_order_date' THEN missing_order_date WHEN 'missing_customer' THEN missing_customer
         WHEN 'unknown_customer' THEN unknown_customer WHEN 'unknown_product' THEN unknown_product
         WHEN 'missing_amount' THEN missing_amount WHEN 'bad_quantity' THEN bad_quantity
         WHEN 'amount_mismatch' THEN amount_mismatch WHEN 'late_arrival' THEN late_arrival
         ELSE rep.repeated_delivery END AS failing_rows,
       total_rows
FROM (VALUES ('missing_order_date', 1), ('missing_customer', 2), ('unknown_customer', 3),
             ('unknown_product', 4), ('missing_amount', 5), ('bad_quantity', 6), ('amount_mismatch', 7),
             ('repeated_delivery', 8), ('late_arrival', 9)) c(name, pos), flags, rep
ORDER BY c.pos
"""

QUARANTINE_FACT_SALES_SQL = """
WITH m AS (
  SELECT f.*, c.customer_key AS dck, p.product_key AS dpk
  FROM fact_sales f
  LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
  LEFT JOIN dim_products p ON f.product_key = p.product_key),
r AS (
  SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount,
         quantity, price, loaded_at,
         list_sort(list_filter([
           CASE WHEN order_date IS NULL THEN 'missing_order_date' END,
           CASE WHEN customer_key IS NULL THEN 'missing_customer' END,
           CASE WHEN customer_key IS NOT NULL AND dck IS NULL THEN 'unknown_customer' END,
           CASE WHEN dpk IS NULL THEN 'unknown_product' END,
           CASE WHEN sales_amount IS NULL THEN 'missing_amount' END,
           CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity' END,
           CASE WHEN sales_amount IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL AND quantity > 0
                     AND sales_amount <> quantity * price THEN 'amount_mismatch' END], lambda x: x IS NOT NULL)) AS reasons
  FROM m)
SELECT * FROM r WHERE len(reasons) > 0
"""

ORPHAN_SALES_KEYS_SQL = """
SELECT 'customer' AS key_kind, f.customer_key AS key, count(*) AS lines, sum(f.sales_amount) AS total_sales,
       min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date
FROM fact_sales f
WHERE f.customer_key IS NOT NULL AND f.customer_key NOT IN (SELECT customer_key FROM dim_customers)
GROUP BY 2
UNION ALL
SELECT 'product', f.product_key, count(*), sum(f.sales_amount), min(f.order_date), max(f.order_date)
FROM fact_sales f
WHERE f.product_key IS NOT NULL AND f.product_key NOT IN (SELECT product_key FROM dim_products)
GROUP BY 2
"""

PRODUCT_NAME_CONFLICTS_SQL = """
SELECT product_name, count(*) AS product_count, list_sort(list(product_key)) AS product_keys,
       list_sort(list(DISTINCT category) FILTER (WHERE category IS NOT NULL)) AS categories
FROM dim_products WHERE product_name IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""

DEDUP_FACT_SALES_SQL = """
SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount, quantity,
       price, min(loaded_at) AS loaded_at
FROM fact_sales GROUP BY ALL
"""

ORDER_TOTALS_SQL = """
SELECT order_number,
       CASE WHEN min(customer_key) = max(customer_key) THEN min(customer_key) END AS customer_key,
       min(order_date) AS order_date, count(*) AS lines, count(DISTINCT product_key) AS products,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, sum(sales_amount) AS total_sales,
       max(loaded_at) AS last_loaded_at
FROM fact_sales GROUP BY 1
"""

JOIN_SALES_PRODUCTS_SQL = """
SELECT f.*, p.product_key AS dim_product_key, p.product_name, p.category, p.subcategory, p.cost
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
"""

JOIN_SALES_CUSTOMERS_SQL = """
SELECT f.*, c.customer_key AS dim_customer_key, c.customer_number, c.first_name, c.last_name, c.birthdate
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
"""

READ_FACT_SALES_SQL = "SELECT * FROM fact_sales"
READ_DIM_CUSTOMERS_SQL = "SELECT * FROM dim_customers"
READ_DIM_PRODUCTS_SQL = "SELECT * FROM dim_products"

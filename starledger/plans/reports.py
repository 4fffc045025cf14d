"""The customer and product reports and their roll-ups.

Each report aggregates the order lines by their key before it meets the
dimension.  Only the lines of null and unknown keys, which form one group, are
read again for their distinct counts.  The descriptive attributes are joined to
the one-row-per-key result, so wide text columns never travel through the big
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.calendar import age_years, as_of_date, completed_months
from starledger.functions.labels import age_group, customer_segment, product_segment
from starledger.functions.names import full_name
from starledger.functions.ratios import guarded_ratio, mean_price, money, unit_price
from starledger.operators.dimensions import aggregate_by_dimension, dimension_columns
from starledger.plans.trends import dated

CUSTOMER_REPORT_COLUMNS = [
    "customer_key",
    "customer_name",
    "customer_number",
    "age",
    "age_group",
    "total_orders",
    "total_sales",
    "customer_segment",
    "total_quantity",
    "total_products",
    "last_order_date",
    "recency",
    "life_span",
    "avg_order_value",
    "avg_monthly_spending",
]

PRODUCT_REPORT_COLUMNS = [
    "product_key",
    "product_name",
    "category",
    "subcategory",
    "cost",
    "last_sale_date",
    "product_segment",
    "total_orders",
    "total_sales",
    "total_quantity",
    "total_customers",
    "avg_selling_price",
    "avg_order_revenue",
    "avg_monthly_revenue",
]


def customer_aggregates(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Per dimension customer key (null for unknown customers) over dated lines: the report's totals."""
    lines = dated(sales).select("order_number", "product_key", "customer_key", "order_date", "sales_amount", "quantity")
    return aggregate_by_dimension(lines, customers, "customer_key", [
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ], {"total_orders": "order_number", "total_products": "product_key"})


def finish_customer_report(
    per_customer: DataFrame, customers: DataFrame, as_of=None, min_months: int = 12, vip_spend=5000
) -> DataFrame:
    """Turn per-customer totals into report rows: identity, age band, segment, recency, averages."""
    attrs = dimension_columns(
        customers, "customer_key", ["customer_number", "first_name", "last_name", "birthdate"], "_attr_key"
    )
    rep = per_customer.join(attrs, per_customer["dim_customer_key"] == attrs["_attr_key"], "left")
    when = as_of_date(as_of)
    rep = rep.select(
        F.col("dim_customer_key").alias("customer_key"),
        full_name("first_name", "last_name").alias("customer_name"),
        "customer_number",
        age_years("birthdate", when).alias("age"),
        "total_orders",
        money("total_sales").alias("total_sales"),
        F.col("total_quantity").cast("long").alias("total_quantity"),
        "total_products",
        "last_order_date",
        completed_months("last_order_date", when).alias("recency"),
        completed_months("first_order_date", "last_order_date").alias("life_span"),
    )
    return rep.select(
        "customer_key",
        "customer_name",
        "customer_number",
        "age",
        age_group("age").alias("age_group"),
        "total_orders",
        "total_sales",
        customer_segment("life_span", "total_sales", min_months, vip_spend).alias("customer_segment"),
        "total_quantity",
        "total_products",
        "last_order_date",
        "recency",
        "life_span",
        guarded_ratio("total_sales", "total_orders").alias("avg_order_value"),
        guarded_ratio("total_sales", "life_span").alias("avg_monthly_spending"),
    )


def customer_report(
    sales: DataFrame, customers: DataFrame, as_of=None, min_months: int = 12, vip_spend=5000
) -> DataFrame:
    """One row per customer with dated sales: identity, age band, totals, segment, recency, averages.

    Dated lines of null or unknown customers form one row with null attributes.
    ``as_of`` (a date or ISO text, today by default) fixes age and recency.
    """
    per_customer = customer_aggregates(sales, customers)
    return finish_customer_report(per_customer, customers, as_of, min_months, vip_spend)


def product_aggregates(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per dimension product key (null for unknown products) over all lines: the report's totals."""
    lines = sales.select("order_number", "product_key", "customer_key", "order_date", "sales_amount", "quantity")
    return aggregate_by_dimension(lines, products, "product_key", [
        F.max("order_date").alias("last_sale_date"),
        F.min("order_date").alias("first_sale_date"),
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        mean_price(F.sum(unit_price()), F.count(unit_price())).alias("avg_selling_price"),
    ], {"total_orders": "order_number", "total_customers": "customer_key"})


def finish_product_report(
    per_product: DataFrame, products: DataFrame, high_above=50000, mid_below=500000
) -> DataFrame:
    """Turn per-product totals into report rows: attributes, segment and average revenues."""
    attrs = dimension_columns(
        products, "product_key", ["product_name", "category", "subcategory", "cost"], "_attr_key"
    )
    rep = per_product.join(attrs, per_product["dim_product_key"] == attrs["_attr_key"], "left")
    life_span = completed_months("first_sale_date", "last_sale_date")
    return rep.select(
        F.col("dim_product_key").alias("product_key"),
        "product_name",
        "category",
        "subcategory",
        "cost",
        "last_sale_date",
        product_segment("total_sales", high_above, mid_below).alias("product_segment"),
        "total_orders",
        money("total_sales").alias("total_sales"),
        F.col("total_quantity").cast("long").alias("total_quantity"),
        "total_customers",
        "avg_selling_price",
        guarded_ratio("total_sales", "total_orders").alias("avg_order_revenue"),
        guarded_ratio("total_sales", life_span).alias("avg_monthly_revenue"),
    )


def product_report(sales: DataFrame, products: DataFrame, high_above=50000, mid_below=500000) -> DataFrame:
    """One row per product sold, dated or not, plus one null-key row for unknown products."""
    return finish_product_report(product_aggregates(sales, products), products, high_above, mid_below)


def product_avg_selling_price(sales: DataFrame) -> DataFrame:
    """Per fact product key: the unweighted mean unit price of its lines, and how many lines have one."""
    priced = F.col("sales_amount").isNotNull() & F.col("quantity").isNotNull() & (F.col("quantity") != 0)
    return sales.groupBy("product_key").agg(
        mean_price(F.sum(unit_price()), F.count(unit_price())).alias("avg_selling_price"),
        F.count(F.when(priced, True)).alias("priced_lines"),
    )


def customer_report_by_age_group(
    sales: DataFrame, customers: DataFrame, as_of=None, min_months: int = 12, vip_spend=5000
) -> DataFrame:
    """The customer report rolled up by age band and segment."""
    rep = customer_report(sales, customers, as_of, min_months, vip_spend)
    out = rep.groupBy("age_group", "customer_segment").agg(
        F.count("customer_key").alias("customers"),
        F.sum("total_orders").alias("total_orders"),
        money(F.sum("total_sales")).alias("total_sales"),
    )
    return out.withColumn(
        "avg_sales_per_customer",
        F.when(F.col("customers") > 0, F.col("total_sales").cast("double") / F.col("customers")),
    )


def product_segment_counts(sales: DataFrame, products: DataFrame, high_above=50000, mid_below=500000) -> DataFrame:
    """Number of products and their sales per performance segment of the product report."""
    rep = product_report(sales, products, high_above, mid_below)
    return rep.groupBy("product_segment").agg(
        F.count("product_key").alias("products"),
        money(F.sum("total_sales")).alias("total_sales"),
    )


def product_report_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """The product report rolled up by category, with the number of high performers."""
    rep = product_report(sales, products)
    high = (F.col("product_segment") == "High Performer") & F.col("product_key").isNotNull()
    return rep.groupBy("category").agg(
        F.count("product_key").alias("products"),
        F.sum("total_orders").alias("total_orders"),
        money(F.sum("total_sales")).alias("total_sales"),
        F.count(F.when(high, True)).alias("high_performers"),
    )

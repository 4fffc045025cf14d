"""Declared schemas of the three tables.

Schemas are declared, never inferred: a file whose column cannot be read as
the declared type fails the read instead of silently producing nulls.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

FACT_SALES_SCHEMA = T.StructType(
    [
        T.StructField("order_number", T.StringType()),
        T.StructField("product_key", T.LongType()),
        T.StructField("customer_key", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("shipping_date", T.DateType()),
        T.StructField("due_date", T.DateType()),
        T.StructField("sales_amount", MONEY),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", MONEY),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

DIM_CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_key", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_number", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("marital_status", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("birthdate", T.DateType()),
        T.StructField("create_date", T.DateType()),
    ]
)

DIM_PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_key", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_number", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("maintenance", T.StringType()),
        T.StructField("cost", MONEY),
        T.StructField("product_line", T.StringType()),
        T.StructField("start_date", T.DateType()),
    ]
)

FACT_COLUMNS = [f.name for f in FACT_SALES_SCHEMA.fields]
# Columns that identify one order line; deliveries of the same line differ only in loaded_at.
LINE_IDENTITY = [c for c in FACT_COLUMNS if c != "loaded_at"]

"""Readers, writers and declared schemas of the star-schema tables."""

from starledger.sources.schemas import (
    DIM_CUSTOMERS_SCHEMA,
    DIM_PRODUCTS_SCHEMA,
    FACT_SALES_SCHEMA,
)
from starledger.sources.tables import (
    StarSchema,
    load_star,
    read_dim_customers,
    read_dim_products,
    read_fact_sales,
)

__all__ = [
    "DIM_CUSTOMERS_SCHEMA",
    "DIM_PRODUCTS_SCHEMA",
    "FACT_SALES_SCHEMA",
    "StarSchema",
    "load_star",
    "read_dim_customers",
    "read_dim_products",
    "read_fact_sales",
]

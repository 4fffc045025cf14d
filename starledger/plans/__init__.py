"""The analyses: pure functions from the star-schema tables to a lazy DataFrame.

Each module groups one family of analyses; module-level ``*_SQL`` constants
state the same results as SQL over tables named ``fact_sales``,
``dim_customers`` and ``dim_products``, and the test suite checks each
analysis against its SQL run by an independent engine.
"""

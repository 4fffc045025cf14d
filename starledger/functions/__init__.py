"""Column expressions: calendar arithmetic, labels, names and exact ratios.

All of them are compositions of built-in Spark expressions, so they stay
inside whole-stage code generation and never call back into Python.
"""

from starledger.functions.calendar import (
    age_years,
    completed_months,
    month_index,
    month_label,
    month_start,
    utc_date,
    year_start,
)
from starledger.functions.labels import (
    age_group,
    change_label,
    cost_range,
    customer_segment,
    product_segment,
    versus_average_label,
)
from starledger.functions.names import full_name
from starledger.functions.ratios import (
    guarded_ratio,
    money,
    round_half_away_ratio,
    to_double,
)

__all__ = [
    "age_group",
    "age_years",
    "change_label",
    "completed_months",
    "cost_range",
    "customer_segment",
    "full_name",
    "guarded_ratio",
    "money",
    "month_index",
    "month_label",
    "month_start",
    "product_segment",
    "round_half_away_ratio",
    "to_double",
    "utc_date",
    "versus_average_label",
    "year_start",
]

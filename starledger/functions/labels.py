"""Band and segment labels.

Branches are tested in order and the first match wins; a null input matches
no comparison and falls through to the last label, as a SQL ``CASE`` does.
Labels are case-sensitive as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cost_range(cost) -> Column:
    """Cost band: below 100, 100-500 (ends included), 500-1000 (above 500), else Above 1000."""
    c = _col(cost)
    return (
        F.when(c < 100, "below 100")
        .when(c.between(100, 500), "100-500")
        .when(c.between(500, 1000), "500-1000")
        .otherwise("Above 1000")
    )


def age_group(age) -> Column:
    """Age band: Under 20, 20-29, 30-39, 40-49, else 50 and above (null ages included)."""
    a = _col(age)
    return (
        F.when(a < 20, "Under 20")
        .when(a.between(20, 29), "20-29")
        .when(a.between(30, 39), "30-39")
        .when(a.between(40, 49), "40-49")
        .otherwise("50 and above")
    )


def customer_segment(life_span, spend, min_months: int = 12, vip_spend=5000) -> Column:
    """VIP or Regular with at least ``min_months`` of history, split at ``vip_spend``; else New."""
    ls, s = _col(life_span), _col(spend)
    return (
        F.when((ls >= min_months) & (s > vip_spend), "VIP")
        .when((ls >= min_months) & (s <= vip_spend), "Regular")
        .otherwise("New")
    )


def product_segment(total_sales, high_above=50000, mid_below=500000) -> Column:
    """High Performer above ``high_above``, else Mid Ranger below ``mid_below``, else Low Performer."""
    t = _col(total_sales)
    return (
        F.when(t > high_above, "High Performer")
        .when(t < mid_below, "Mid Ranger")
        .otherwise("Low Performer")
    )


def versus_average_label(sign) -> Column:
    """Above_avg for a positive difference from the mean, below_avg for negative, else Average."""
    s = _col(sign)
    return F.when(s > 0, "Above_avg").when(s < 0, "below_avg").otherwise("Average")


def change_label(diff) -> Column:
    """Increase for a positive change, decrease for negative, else No change."""
    d = _col(diff)
    return F.when(d > 0, "Increase").when(d < 0, "decrease").otherwise("No change")

"""SQL fragments shared by the analyses' reference SQL."""


def completed_months_sql(start: str, end: str) -> str:
    """SQL for completed months from ``start`` to ``end``, truncated toward zero."""
    key = "((year({d}) * 12 + month({d})) * 32 + day({d}))"
    return f"CAST(trunc(({key.format(d=end)} - {key.format(d=start)}) / 32.0) AS INTEGER)"


def age_group_sql(age: str) -> str:
    return (
        f"CASE WHEN {age} < 20 THEN 'Under 20' WHEN {age} BETWEEN 20 AND 29 THEN '20-29' "
        f"WHEN {age} BETWEEN 30 AND 39 THEN '30-39' WHEN {age} BETWEEN 40 AND 49 THEN '40-49' "
        "ELSE '50 and above' END"
    )


def customer_segment_sql(life_span: str, spend: str, min_months: int = 12, vip_spend: int = 5000) -> str:
    return (
        f"CASE WHEN {life_span} >= {min_months} AND {spend} > {vip_spend} THEN 'VIP' "
        f"WHEN {life_span} >= {min_months} AND {spend} <= {vip_spend} THEN 'Regular' ELSE 'New' END"
    )


def cost_range_sql(cost: str) -> str:
    return (
        f"CASE WHEN {cost} < 100 THEN 'below 100' WHEN {cost} BETWEEN 100 AND 500 THEN '100-500' "
        f"WHEN {cost} BETWEEN 500 AND 1000 THEN '500-1000' ELSE 'Above 1000' END"
    )

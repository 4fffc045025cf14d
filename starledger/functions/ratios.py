"""Exact and guarded ratios.

Money stays ``decimal`` through every sum.  Ratios that are reported as
doubles divide the exact decimal total, cast to double, by the count, which
gives the correctly rounded double of the exact quotient.  Rounded
percentages are computed with exact integer division of decimals (``div``),
so a value lying exactly on a half is never mis-rounded by an intermediate
decimal scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOTAL_MONEY = T.DecimalType(28, 2)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c) -> Column:
    """Cast a money total to ``decimal(28,2)``, the type of a sum of ``decimal(18,2)``."""
    return _col(c).cast(TOTAL_MONEY)


def to_double(c) -> Column:
    return _col(c).cast("double")


def guarded_ratio(total, divisor) -> Column:
    """``total / divisor`` as a double, or 0 when either is 0; null stays null."""
    t, d = _col(total), _col(divisor)
    return F.when((t == 0) | (d == 0), F.lit(0.0)).otherwise(t.cast("double") / d.cast("double"))


def round_half_away_ratio(numerator, denominator, scale: int, places: int) -> Column:
    """``round(numerator * scale / denominator, places)`` with halves away from zero, exactly.

    Both inputs are exact decimals or integers.  The result is a double that
    equals the exactly rounded decimal; null when either input is null or the
    denominator is 0.
    """
    n, d = _col(numerator), _col(denominator)
    unit = 10**places
    num = F.abs(n) * F.lit(scale * unit)
    den = F.abs(d)
    rounded = F.call_function("div", num * 2 + den, den * 2)
    sign = F.signum(n) * F.signum(d)
    # An integer divided by a power of ten is correctly rounded in double.
    return F.when(d != 0, rounded.cast("double") * sign / F.lit(float(unit)))


def unit_price(amount: str = "sales_amount", quantity: str = "quantity") -> Column:
    """A line's price per unit to 20 decimals; null for a null or zero quantity."""
    return F.col(amount).cast("decimal(38,20)") / F.nullif(F.col(quantity).cast("decimal(10,0)"), F.lit(0).cast("decimal(10,0)"))


def mean_price(total, lines) -> Column:
    """The mean of a sum of unit prices, rounded to one place with halves away from zero, as a double.

    Prices such as a third are cut at 20 decimals, which can put a mean that is
    exactly a half just below it.  The rounding therefore allows for 18 decimals.
    """
    mean = _col(total) / F.nullif(_col(lines), F.lit(0))
    allowance = F.signum(mean).cast("decimal(1,0)") * F.lit("0.000000000000000001").cast("decimal(18,18)")
    return F.round(mean.cast("decimal(38,20)") + allowance, 1).cast("double")


def cents_quotient(total, times, by) -> Column:
    """``total * times / by`` in cents, to 18 decimals; ``total`` is money, the others are whole numbers.

    Whole cents are divided exactly, so only the fraction of a cent is cut.
    """
    product = (_col(total) * 100).cast("decimal(24,0)") * _col(times).cast("decimal(14,0)")
    divisor = _col(by).cast("decimal(14,0)")
    whole = F.call_function("div", product, divisor).cast("decimal(19,0)")
    return whole + (product % divisor).cast("decimal(20,5)") / divisor


def cents_to_money(cents) -> Column:
    """A sum of ``cents_quotient`` rounded to whole cents, halves away from zero, as money.

    Fractions such as a third are cut, which can put a sum that is exactly a
    half just below it.  The rounding allows for that.
    """
    c = _col(cents)
    allowance = F.signum(c).cast("decimal(1,0)") * F.lit("0.000000000001").cast("decimal(12,12)")
    return money(F.round(c + allowance, 0).cast("decimal(26,0)") / 100)

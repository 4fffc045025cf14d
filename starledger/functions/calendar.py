"""Calendar arithmetic on dates.

``completed_months`` counts a month only once the day of the month is reached,
with no month-end exception: 31 January to 28 February is 0 months and
29 February 2012 to 28 February 2013 is 11.  It is computed from year, month
and day with integer arithmetic, so it does not depend on the session time
zone (``months_between`` and ``timestampdiff`` do not give these results).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# English month abbreviations used in text month labels such as 2013-jan.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def _as_column(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    if isinstance(value, (dt.date, dt.datetime)):
        return F.lit(value)
    raise TypeError(f"expected a column, a column name or a date, got {value!r}")


def as_of_date(as_of=None) -> Column:
    """The evaluation date: ``as_of`` when given (a date or ISO text), else today."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        return F.lit(dt.date.fromisoformat(as_of))
    return _as_column(as_of)


def _day_key(d: Column) -> Column:
    # 32 > any day of month, so comparing keys compares (year, month, day).
    return (F.year(d) * 12 + F.month(d)) * 32 + F.dayofmonth(d)


def completed_months(start, end) -> Column:
    """Completed calendar months from ``start`` to ``end``; negative when end precedes start."""
    s, e = _as_column(start), _as_column(end)
    diff = _day_key(e) - _day_key(s)
    # Truncation toward zero gives the mirrored count when end precedes start.
    return F.call_function("div", diff, F.lit(32)).cast("int")


def age_years(birthdate, as_of=None) -> Column:
    """Completed years from ``birthdate`` to ``as_of`` (today by default)."""
    return F.call_function("div", completed_months(birthdate, as_of_date(as_of)), F.lit(12)).cast("int")


def month_start(d) -> Column:
    """First day of the month, as a date."""
    return F.trunc(_as_column(d), "month")


def year_start(d) -> Column:
    """1 January of the year, as a date."""
    return F.trunc(_as_column(d), "year")


def month_index(d, base_year: int = 2011) -> Column:
    """Months since January of ``base_year``: 12 * (year - base_year) + month - 1."""
    c = _as_column(d)
    return (F.year(c) - base_year) * 12 + F.month(c) - 1


def month_label(d) -> Column:
    """Text label of the month: four-digit year, hyphen, lower-case English abbreviation."""
    c = _as_column(d)
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.concat(F.lpad(F.year(c).cast("string"), 4, "0"), F.lit("-"), F.element_at(names, F.month(c)))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = _as_column(ts)
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def micros_since_utc_midnight(ts, d) -> Column:
    """Microseconds from midnight UTC of date ``d`` to instant ``ts``."""
    return F.unix_micros(_as_column(ts)) - F.unix_date(_as_column(d)).cast("long") * F.lit(MICROS_PER_DAY)

"""Display names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first, last) -> Column:
    """First name, one space, last name; a null part counts as empty, nothing is trimmed."""
    f = F.col(first) if isinstance(first, str) else first
    l = F.col(last) if isinstance(last, str) else last
    return F.concat(F.coalesce(f, F.lit("")), F.lit(" "), F.coalesce(l, F.lit("")))

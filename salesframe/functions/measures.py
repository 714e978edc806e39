"""Numeric helpers with the report conventions.

Percentages are rounded half away from zero to two places and are NULL
when the divisor is zero or NULL (never an error, even under ANSI mode).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def percent_of(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """round(part x 100 / whole, places); NULL on a zero or NULL divisor."""
    return F.round(F.try_divide(_c(part).cast("double") * F.lit(100.0), _c(whole).cast("double")), places)


def ratio_percent(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """round(part / whole x 100, places); NULL on a zero or NULL divisor."""
    return F.round(F.try_divide(_c(part).cast("double"), _c(whole).cast("double")) * F.lit(100.0), places)


def year_month(day: Column | str) -> Column:
    """'YYYY-MM' text of a date; NULL for a NULL date."""
    return F.date_format(_c(day), "yyyy-MM")

"""Exact rounding and truncation helpers for reported figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_half_up(part: Column, whole: Column, places: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero, computed exactly.

    Integer counts stay in integer arithmetic:
    ``floor((part * 2 * 10^(places+2) + whole) / (2 * whole)) / 10^places``,
    so 201 of 20000 gives 1.01, where a binary floating-point division would
    give 1.0.  NULL when ``whole`` is not positive.
    """
    scale = 10 ** (places + 2)
    part = part.cast("long")
    whole = whole.cast("long")
    num = part * (2 * scale) + whole
    den = whole * 2
    floored = ((num - F.pmod(num, den)) / den).cast("long")
    return F.when(den > 0, floored / F.lit(float(10**places)))


def truncate_rounded(value: Column, places: int = 6) -> Column:
    """Round to ``places`` decimals, then truncate toward zero to a long.

    Rounding first keeps an exact fit that lands a hair under an integer from
    losing one unit.
    """
    return F.round(value, places).cast("long")


def growth_percent(current: Column, previous: Column) -> Column:
    """``100 * (current / previous - 1)``; NULL when ``previous`` is NULL or 0."""
    return F.lit(100.0) * (F.try_divide(current.cast("double"), previous.cast("double")) - F.lit(1.0))

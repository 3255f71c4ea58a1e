"""Numeric helpers that keep nulls and never divide by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round9(x: Column) -> Column:
    """floor(x * 1e9 + 0.5) / 1e9: nine-decimal rounding that keeps ties tied."""
    return F.floor(x * F.lit(1e9) + F.lit(0.5)) / F.lit(1e9)


def clip01(x: Column) -> Column:
    """Clamp to [0, 1], keeping nulls (least/greatest would drop them)."""
    return F.when(x < 0, F.lit(0.0)).when(x > 1, F.lit(1.0)).otherwise(x)


def min_max_norm(x: Column, lo: Column, hi: Column) -> Column:
    """(x - lo) / (hi - lo); 0.0 when the column is constant."""
    return F.when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo))


def percent(n: Column, total: Column, digits: int) -> Column:
    """100 * n / total rounded half to even; null when total is 0."""
    return F.bround(F.lit(100.0) * F.try_divide(n.cast("double"), total.cast("double")), digits)

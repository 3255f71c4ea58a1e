"""Hour-of-day features. A time window is a bucket of the hour of day pooled over all days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from routewatch.config import TimeParams

_T = TimeParams()


def hour_of_day(step: Column) -> Column:
    """step modulo 24, non-negative."""
    return F.pmod(step, F.lit(24)).cast("int")


def time_window(hour: Column, width: int = _T.window_hours) -> Column:
    """Start hour of the hour's bucket: 0, 3, ..., 21 for width 3."""
    return (F.floor(hour / F.lit(width)) * F.lit(width)).cast("int")


def window_label(start: Column, width: int = _T.window_hours) -> Column:
    """'00-02' .. '21-23': first and last hour of the bucket, two digits each."""
    return F.format_string("%02d-%02d", start, start + F.lit(width - 1))


def hour_risk_weight(hour: Column, params: TimeParams = _T) -> Column:
    """Peak hours weigh most, business hours next, the rest least (bounds inclusive)."""
    return (
        F.when(hour.between(params.peak_start, params.peak_end), F.lit(params.peak_weight))
        .when(hour.between(params.business_start, params.business_end), F.lit(params.business_weight))
        .otherwise(F.lit(params.off_peak_weight))
    )


def is_peak_hour(hour: Column, params: TimeParams = _T) -> Column:
    return hour.between(params.peak_start, params.peak_end).cast("int")


def log_amount(amount: Column) -> Column:
    """ln(1 + amount)."""
    return F.log(F.lit(1.0) + amount)

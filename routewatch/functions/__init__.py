"""Column expressions: all return ``pyspark.sql.Column`` and run inside whole-stage codegen."""

from routewatch.functions.draws import gaussian, keyed_uniform
from routewatch.functions.numeric import clip01, min_max_norm, percent, round9
from routewatch.functions.text import alert_message, normalise_channel, normalise_risk, severity
from routewatch.functions.time import (
    hour_of_day,
    hour_risk_weight,
    is_peak_hour,
    log_amount,
    time_window,
    window_label,
)

__all__ = [
    "alert_message", "clip01", "gaussian", "hour_of_day", "hour_risk_weight", "is_peak_hour",
    "keyed_uniform", "log_amount", "min_max_norm", "normalise_channel", "normalise_risk",
    "percent", "round9", "severity", "time_window", "window_label",
]

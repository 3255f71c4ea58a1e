"""Default parameters of the risk jobs.

Every job takes these as defaults; callers may pass their own instances.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

# Channel codes a clean transaction may carry (the `type` column).
CHANNELS = ("CASH_OUT", "PAYMENT", "CASH_IN", "TRANSFER", "DEBIT")

# The time of step 0: steps count whole hours from here.
FEED_START = datetime(2024, 1, 1)

# Risk levels in display order; the index is the severity (High 0, Medium 1, Low 2).
RISK_LEVELS = ("High", "Medium", "Low")

# Class names in label-code order: labels are encoded alphabetically (High 0, Low 1, Medium 2).
CLASS_NAMES = ("High", "Low", "Medium")

# The 13 model inputs, in vector order.
MODEL_FEATURES = (
    "log_amount",
    "hour_of_day",
    "is_peak_hour",
    "hour_risk_weight",
    "route_fragility",
    "volume_in_window",
    "avg_log_amount_in_window",
    "vol_norm",
    "amt_norm",
    "volume_spike_ratio",
    "amount_channel_deviation",
    "rolling_failure_rate",
    "provider_load_norm",
)

# Columns that are functions of the label's own inputs and must never reach a model.
LEAKING_COLUMNS = ("stress_score", "timeout_rate", "success_rate")

# The five engineered features checked after the feature table is built.
ENGINEERED_FEATURES = (
    "volume_spike_ratio",
    "amount_channel_deviation",
    "rolling_failure_rate",
    "is_peak_hour",
    "provider_load_norm",
)


@dataclass(frozen=True)
class TimeParams:
    """Hour-of-day buckets and the hour weights used by the stress score."""

    window_hours: int = 3
    peak_start: int = 18
    peak_end: int = 21
    business_start: int = 9
    business_end: int = 17
    peak_weight: float = 1.5
    business_weight: float = 1.2
    off_peak_weight: float = 0.7


@dataclass(frozen=True)
class StressParams:
    """Weights of the composite stress score and the banding quantiles."""

    volume_weight: float = 0.35
    amount_weight: float = 0.25
    hour_weight: float = 0.20
    fragility_weight: float = 0.20
    hour_weight_scale: float = 1.5
    high_quantile: float = 0.85
    medium_quantile: float = 0.5


@dataclass(frozen=True)
class DrawParams:
    """Keyed pseudo-random draws: u = md5('<seed>:<salt>:<key>') scaled to [0, 1)."""

    seed: int = 42
    route_salt: str = "route"
    provider_salt: str = "provider"
    label_salt: str = "label"
    timeout_salts: tuple = ("timeout1", "timeout2")
    split_salt: str = "split"


@dataclass(frozen=True)
class TimeoutParams:
    """Noisy timeout rate: scale * stress + N(0, sigma), clipped to [0, 1]."""

    scale: float = 0.25
    sigma: float = 0.02


@dataclass(frozen=True)
class ForecastRules:
    """Thresholds of the ordered reason rules; the first matching rule wins."""

    spike: float = 1.5
    rolling: float = 0.6
    load: float = 0.8
    timeout: float = 0.15
    fragility: float = 0.5
    peak_share: float = 0.5


# Reason and recommended action of each rule, in rule order.
REASON_ACTIONS = (
    ("low", "Normal conditions", "No action"),
    ("spike", "Traffic spike", "Add capacity on the route"),
    ("rolling", "Sustained stress", "Shift traffic to a healthier route"),
    ("load", "Provider overload", "Rebalance across providers"),
    ("timeout", "Elevated timeouts", "Review timeouts and retries"),
    ("fragility", "Fragile route", "Prepare a failover route"),
    ("peak_share", "Peak-hour load", "Increase monitoring"),
    ("otherwise", "Elevated load", "Keep monitoring"),
)


@dataclass(frozen=True)
class ModelParams:
    """Settings of the two risk classifiers and of training-set preparation."""

    seed: int = 42
    test_share: float = 0.2
    smote_k: int = 5
    forest_trees: int = 100
    forest_depth: int = 15
    boost_rounds: int = 100
    boost_depth: int = 6
    boost_rate: float = 0.1
    max_bins: int = 64
    auc_tolerance: float = 0.005


@dataclass(frozen=True)
class RiskConfig:
    """All parameters of the risk jobs together."""

    time: TimeParams = TimeParams()
    stress: StressParams = StressParams()
    draws: DrawParams = DrawParams()
    timeout: TimeoutParams = TimeoutParams()
    rules: ForecastRules = ForecastRules()
    models: ModelParams = ModelParams()
    # Steps before this hour form the reference period of a saved baseline (days 1 to 21).
    baseline_cutoff_step: int = 504
    histogram_bins: int = 80
    alert_limit: int = 8


DEFAULT = RiskConfig()

"""Declared schemas of every table the jobs read or write."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_PAYMENTS = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("step", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("nameOrig", T.StringType()),
    T.StructField("oldbalanceOrg", T.DoubleType()),
    T.StructField("newbalanceOrig", T.DoubleType()),
    T.StructField("nameDest", T.StringType()),
    T.StructField("oldbalanceDest", T.DoubleType()),
    T.StructField("newbalanceDest", T.DoubleType()),
    T.StructField("isFraud", T.IntegerType()),
    T.StructField("isFlaggedFraud", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

# Clean transactions have the raw layout with a normalised type.
CLEAN_PAYMENTS = RAW_PAYMENTS

QUARANTINED_PAYMENTS = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("raw_type", T.StringType()),
    T.StructField("step", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

FORECAST_SNAPSHOTS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("route", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("time_window_label", T.StringType()),
    T.StructField("provider", T.StringType()),
    T.StructField("failure_risk", T.StringType()),
    T.StructField("transaction_count", T.LongType()),
    T.StructField("volume_spike_ratio", T.DoubleType()),
    T.StructField("timeout_pct", T.DoubleType()),
    T.StructField("success_pct", T.DoubleType()),
    T.StructField("reason", T.StringType()),
    T.StructField("recommended_action", T.StringType()),
])

# Display headers of the published forecast file, in column order.
FORECAST_HEADERS = (
    ("route", "Route"),
    ("channel", "Channel"),
    ("time_window_label", "Time Window"),
    ("provider", "Provider"),
    ("failure_risk", "Failure Risk"),
    ("transaction_count", "Transaction Count"),
    ("volume_spike_ratio", "Volume Spike Ratio"),
    ("timeout_pct", "Timeout Rate (%)"),
    ("success_pct", "Success Rate (%)"),
    ("reason", "Reason"),
    ("recommended_action", "Recommended Action"),
)

FORECAST = T.StructType([f for f in FORECAST_SNAPSHOTS.fields if f.name not in ("run_id", "published_at")])

MODEL_SCORES = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("probability", T.ArrayType(T.DoubleType())),
])

CHANNEL_ROUTES = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])

ROUTE_PROVIDERS = T.StructType([
    T.StructField("route_id", T.StringType()),
    T.StructField("provider_id", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])

ROUTES = T.StructType([
    T.StructField("route_id", T.StringType()),
    T.StructField("fragility", T.DoubleType()),
])

LABEL_NOISE = T.StructType([
    T.StructField("band", T.StringType()),
    T.StructField("draw_order", T.IntegerType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("probability", T.DoubleType()),
])

ENRICHED = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("step", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("log_amount", T.DoubleType()),
    T.StructField("nameOrig", T.StringType()),
    T.StructField("nameDest", T.StringType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("provider_id", T.StringType()),
    T.StructField("hour_of_day", T.IntegerType()),
    T.StructField("time_window", T.IntegerType()),
    T.StructField("time_window_label", T.StringType()),
    T.StructField("hour_risk_weight", T.DoubleType()),
    T.StructField("route_fragility", T.DoubleType()),
    T.StructField("volume_in_window", T.LongType()),
    T.StructField("avg_log_amount_in_window", T.DoubleType()),
    T.StructField("vol_norm", T.DoubleType()),
    T.StructField("amt_norm", T.DoubleType()),
    T.StructField("stress_score", T.DoubleType()),
    T.StructField("timeout_rate", T.DoubleType()),
    T.StructField("success_rate", T.DoubleType()),
    T.StructField("failure_risk", T.StringType()),
])

FEATURES = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("step", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("log_amount", T.DoubleType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("provider_id", T.StringType()),
    T.StructField("hour_of_day", T.IntegerType()),
    T.StructField("time_window", T.IntegerType()),
    T.StructField("time_window_label", T.StringType()),
    T.StructField("is_peak_hour", T.IntegerType()),
    T.StructField("hour_risk_weight", T.DoubleType()),
    T.StructField("route_fragility", T.DoubleType()),
    T.StructField("volume_in_window", T.LongType()),
    T.StructField("avg_log_amount_in_window", T.DoubleType()),
    T.StructField("vol_norm", T.DoubleType()),
    T.StructField("amt_norm", T.DoubleType()),
    T.StructField("timeout_rate", T.DoubleType()),
    T.StructField("success_rate", T.DoubleType()),
    T.StructField("stress_score", T.DoubleType()),
    T.StructField("volume_spike_ratio", T.DoubleType()),
    T.StructField("amount_channel_deviation", T.DoubleType()),
    T.StructField("rolling_failure_rate", T.DoubleType()),
    T.StructField("provider_load", T.LongType()),
    T.StructField("provider_load_norm", T.DoubleType()),
    T.StructField("failure_risk", T.StringType()),
])


def names(schema: T.StructType) -> list:
    return [f.name for f in schema.fields]

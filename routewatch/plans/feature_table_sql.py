"""Reference SQL (DuckDB dialect) stating what the feature jobs return."""

from routewatch.plans.enrichment_sql import CELLS_CTE, ENRICHED_CTE, PROVIDED_CTE, ROUTED_CTE, TIME_CTE

FEATURES_CTE = ENRICHED_CTE + """,
cellstats AS (
    SELECT route_id, time_window, count(*) AS volume_in_window,
           floor(avg(stress_score) * 1e9 + 0.5) / 1e9 AS window_avg_stress
    FROM enriched GROUP BY route_id, time_window
),
high AS (SELECT floor(quantile_cont(stress_score, 0.85) * 1e9 + 0.5) / 1e9 AS t FROM enriched),
cellflags AS (
    SELECT c.*, CASE WHEN c.window_avg_stress >= high.t THEN 1 ELSE 0 END AS window_stressed
    FROM cellstats c, high
),
cellfeat AS (
    SELECT route_id, time_window, window_avg_stress, window_stressed,
        volume_in_window / avg(volume_in_window::DOUBLE) OVER (PARTITION BY route_id) AS volume_spike_ratio,
        avg(window_stressed::DOUBLE) OVER (PARTITION BY route_id ORDER BY time_window
            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_failure_rate
    FROM cellflags
),
prov AS (SELECT provider_id, time_window, count(*) AS provider_load FROM enriched GROUP BY provider_id, time_window),
provn AS (
    SELECT *, CASE WHEN max(provider_load) OVER () = min(provider_load) OVER () THEN 0.0::DOUBLE
        ELSE (provider_load - min(provider_load) OVER ())::DOUBLE
             / (max(provider_load) OVER () - min(provider_load) OVER ())::DOUBLE END AS provider_load_norm
    FROM prov
),
chan AS (SELECT type, avg(log_amount) AS m, stddev_samp(log_amount) AS sd FROM enriched GROUP BY type),
features AS (
    SELECT e.txn_id, e.step, e.type, e.amount, e.log_amount, e.route_id, e.provider_id, e.hour_of_day,
        e.time_window, e.time_window_label, e.is_peak_hour, e.hour_risk_weight, e.route_fragility,
        e.volume_in_window, e.avg_log_amount_in_window, e.vol_norm, e.amt_norm, e.timeout_rate,
        e.success_rate, e.stress_score, cf.volume_spike_ratio,
        CASE WHEN ch.sd IS NULL OR ch.sd = 0 THEN NULL ELSE (e.log_amount - ch.m) / ch.sd END
            AS amount_channel_deviation,
        cf.rolling_failure_rate, p.provider_load, p.provider_load_norm, e.failure_risk
    FROM enriched e
    JOIN cellfeat cf ON e.route_id = cf.route_id AND e.time_window = cf.time_window
    JOIN provn p ON e.provider_id = p.provider_id AND e.time_window = p.time_window
    JOIN chan ch ON e.type = ch.type
)"""

BUILD_FEATURE_TABLE = "WITH " + FEATURES_CTE + "\nSELECT * FROM features"


def _corr(name: str) -> str:
    both = f"{name} IS NOT NULL AND stress_score IS NOT NULL"
    return f"""
SELECT '{name}' AS feature,
    CASE WHEN n < 2 OR sx = 0 OR sy = 0 THEN NULL ELSE r END AS r, n AS n_pairs FROM (
    SELECT corr({name}::DOUBLE, stress_score) AS r, count(*) FILTER (WHERE {both}) AS n,
        stddev_pop({name}::DOUBLE) FILTER (WHERE {both}) AS sx,
        stddev_pop(stress_score) FILTER (WHERE {both}) AS sy
    FROM features)"""


FEATURE_CORRELATIONS = "WITH " + FEATURES_CTE + "\n" + "\nUNION ALL".join(
    _corr(n) for n in ("volume_spike_ratio", "amount_channel_deviation", "rolling_failure_rate",
                       "is_peak_hour", "provider_load_norm"))

FEATURE_NULL_COUNTS = "WITH " + FEATURES_CTE + "\n" + "\nUNION ALL".join(
    f"\nSELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null, count(*) AS n_rows FROM features"
    for c in ("volume_spike_ratio", "amount_channel_deviation", "rolling_failure_rate",
              "is_peak_hour", "provider_load", "provider_load_norm"))

ROUTE_BASELINE = "WITH " + ROUTED_CTE + "," + CELLS_CTE + """
SELECT route_id, avg(volume_in_window::DOUBLE) AS route_avg_volume, count(*) AS n_windows
FROM cells GROUP BY route_id"""

VOLUME_SPIKE_RATIO = "WITH " + ROUTED_CTE + "," + CELLS_CTE + """
SELECT route_id, time_window, volume_in_window,
    volume_in_window / avg(volume_in_window::DOUBLE) OVER (PARTITION BY route_id) AS volume_spike_ratio
FROM cells"""

CHANNEL_AMOUNT_ZSCORE = "WITH " + TIME_CTE + """,
chan AS (SELECT type, avg(log_amount) AS m, stddev_samp(log_amount) AS sd FROM timed GROUP BY type)
SELECT t.txn_id, t.type, t.log_amount,
    CASE WHEN c.sd IS NULL OR c.sd = 0 THEN NULL ELSE (t.log_amount - c.m) / c.sd END AS amount_channel_deviation
FROM timed t JOIN chan c ON t.type = c.type"""

ROLLING_FAILURE_RATE = "WITH " + FEATURES_CTE + """
SELECT route_id, time_window, window_stressed, rolling_failure_rate FROM cellfeat"""

PROVIDER_LOAD = "WITH " + PROVIDED_CTE + """,
prov AS (SELECT provider_id, time_window, count(*) AS provider_load FROM provided GROUP BY provider_id, time_window)
SELECT *, CASE WHEN max(provider_load) OVER () = min(provider_load) OVER () THEN 0.0::DOUBLE
    ELSE (provider_load - min(provider_load) OVER ())::DOUBLE
         / (max(provider_load) OVER () - min(provider_load) OVER ())::DOUBLE END AS provider_load_norm
FROM prov"""

ROUTE_RISK_SCORECARD = "WITH " + FEATURES_CTE + """,
per_route AS (
    SELECT route_id, count(*) AS n,
        count(*) FILTER (WHERE failure_risk = 'High') / count(*) AS high_share,
        count(*) FILTER (WHERE failure_risk = 'Medium') / count(*) AS medium_share,
        count(*) FILTER (WHERE failure_risk = 'Low') / count(*) AS low_share,
        avg(stress_score) AS mean_stress, avg(timeout_rate) AS mean_timeout_rate
    FROM enriched GROUP BY route_id
),
worst AS (
    SELECT route_id,
        min(time_window) FILTER (WHERE r = 1) AS worst_window,
        count(*) FILTER (WHERE window_stressed = 1) AS stressed_windows
    FROM (SELECT *, row_number() OVER (PARTITION BY route_id ORDER BY window_avg_stress DESC, time_window) AS r
          FROM cellfeat)
    GROUP BY route_id
)
SELECT p.route_id, p.n, p.high_share, p.medium_share, p.low_share, p.mean_stress, p.mean_timeout_rate,
    r.fragility, w.worst_window, w.stressed_windows
FROM per_route p LEFT JOIN routes r ON p.route_id = r.route_id LEFT JOIN worst w ON p.route_id = w.route_id"""

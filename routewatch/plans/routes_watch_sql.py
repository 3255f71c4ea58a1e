"""Reference SQL (DuckDB dialect) stating what the jobs on routes by hour and on failures return."""

from routewatch.plans.enrichment_sql import ENRICHED_CTE, ROUTED_CTE, STRESS_CTE, draw
from routewatch.plans.feature_table_sql import FEATURES_CTE
from routewatch.plans.forecasting_sql import FORECAST_ROUTE_RISK

TRAFFIC_SURGES = "WITH " + ROUTED_CTE + """,
v AS (SELECT route_id, step, count(*) AS volume FROM routed GROUP BY ALL),
days AS (
    SELECT v.route_id, v.step, avg(coalesce(e.volume, 0)) AS usual_volume
    FROM v CROSS JOIN range(1, 8) r(d) LEFT JOIN v e ON e.route_id = v.route_id AND e.step = v.step - 24 * d
    WHERE v.step - 24 * d >= (SELECT min(step) FROM v) GROUP BY ALL
),
ratios AS (
    SELECT route_id, step, volume, usual_volume,
        CASE WHEN usual_volume > 0 THEN floor(volume / usual_volume * 1e9 + 0.5) / 1e9 END AS surge_ratio
    FROM v LEFT JOIN days USING (route_id, step)
)
SELECT *, coalesce(surge_ratio >= 1.5, false) AS is_surge FROM ratios"""

STRESS_INCIDENTS = "WITH " + ROUTED_CTE + """,
h AS (SELECT route_id, step, any_value(hour_risk_weight) AS w, count(*) AS n, avg(log_amount) AS a FROM routed GROUP BY ALL),
b AS (SELECT min(n) AS n0, max(n) AS n1, min(a) AS a0, max(a) AS a1 FROM h),
s AS (
    SELECT h.route_id, step, n, floor((0.35::DOUBLE * CASE WHEN n1 = n0 THEN 0 ELSE (n - n0) / (n1 - n0) END
        + 0.25::DOUBLE * CASE WHEN a1 = a0 THEN 0 ELSE (a - a0) / (a1 - a0) END
        + 0.20::DOUBLE * (w / 1.5::DOUBLE) + 0.20::DOUBLE * fragility) * 1e9 + 0.5) / 1e9 AS stress
    FROM h CROSS JOIN b LEFT JOIN routes USING (route_id)
),
high AS (
    SELECT floor(quantile_cont(stress, 0.85) * 1e9 + 0.5) / 1e9 AS t FROM routed JOIN s USING (route_id, step)
),
runs AS (
    SELECT s.*, step - row_number() OVER (PARTITION BY route_id ORDER BY step) AS run FROM s, high WHERE stress >= t
)
SELECT route_id, min(step) AS start_step, max(step) AS end_step, count(*) AS n_hours, sum(n)::BIGINT AS n_transactions,
    max(stress) AS peak_stress, arg_max(step, (stress, -step)) AS peak_step
FROM runs GROUP BY route_id, run"""

ROUTE_OUTAGE_IMPACT = "WITH " + STRESS_CTE + f""",
pairs AS (
    SELECT f.type, f.route_id AS failed, o.route_id AS target,
        (o.weight / sum(o.weight) OVER (PARTITION BY f.type, f.route_id))::DECIMAL(38,18) AS share
    FROM channel_routes f JOIN channel_routes o ON f.type = o.type AND f.route_id <> o.route_id
),
bounds AS (
    SELECT *, coalesce(sum(share) OVER (earlier ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::DOUBLE AS lo,
        CASE WHEN lead(target) OVER earlier IS NULL THEN 1 ELSE
            (sum(share) OVER (earlier ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE END AS hi
    FROM pairs WINDOW earlier AS (PARTITION BY type, failed ORDER BY target)
),
redrawn AS (
    SELECT failed AS failed_route, target AS route_id, time_window, hour_risk_weight, log_amount
    FROM routed JOIN bounds ON routed.type = bounds.type AND routed.route_id = failed
        AND {draw('failover')} >= lo AND {draw('failover')} < hi
    UNION ALL
    SELECT f.route_id, r.route_id, time_window, hour_risk_weight, log_amount
    FROM routed r JOIN (SELECT DISTINCT route_id FROM channel_routes) f ON r.route_id <> f.route_id
),
after AS (
    SELECT failed_route, route_id, time_window, count(*) AS volume_after, avg(log_amount) AS a FROM redrawn GROUP BY ALL
),
b AS (SELECT min(volume_in_window) AS v0, max(volume_in_window) AS v1, min(avg_log_amount_in_window) AS a0,
             max(avg_log_amount_in_window) AS a1 FROM cells),
scored AS (
    SELECT failed_route, route_id, time_window, volume_after, floor((
        0.35::DOUBLE * CASE WHEN v1 = v0 THEN 0 ELSE (volume_after - v0) / (v1 - v0) END
        + 0.25::DOUBLE * CASE WHEN a1 = a0 THEN 0 ELSE (a - a0) / (a1 - a0) END
        + 0.20::DOUBLE * (hour_risk_weight / 1.5::DOUBLE) + 0.20::DOUBLE * fragility) * 1e9 + 0.5) / 1e9 AS stress
    FROM redrawn JOIN after USING (failed_route, route_id, time_window) CROSS JOIN b LEFT JOIN routes USING (route_id)
),
present AS (
    SELECT route_id, time_window, count(*) AS n, floor(avg(stress_score) * 1e9 + 0.5) / 1e9 AS stress
    FROM stressed GROUP BY ALL
)
SELECT failed_route, s.route_id, s.time_window, coalesce(any_value(p.n), 0) AS volume_before, any_value(volume_after) AS volume_after,
    any_value(p.stress) AS stress_before, floor(avg(s.stress) * 1e9 + 0.5) / 1e9 AS stress_after,
    coalesce(any_value(p.stress) >= any_value(high_threshold), false)::INTEGER AS stressed_before,
    (floor(avg(s.stress) * 1e9 + 0.5) / 1e9 >= any_value(high_threshold))::INTEGER AS stressed_after
FROM scored s CROSS JOIN thresholds LEFT JOIN present p ON s.route_id = p.route_id AND s.time_window = p.time_window
GROUP BY failed_route, s.route_id, s.time_window"""

_FEATURES = ("log_amount", "hour_of_day", "is_peak_hour", "hour_risk_weight", "route_fragility", "volume_in_window",
             "avg_log_amount_in_window", "vol_norm", "amt_norm", "volume_spike_ratio", "amount_channel_deviation",
             "rolling_failure_rate", "provider_load_norm")

FEATURE_DRIFT = "WITH " + FEATURES_CTE + ",\nvalues_of AS (" + "\nUNION ALL ".join(
    f"SELECT '{name}' AS feature, step >= 504 AS recent, "
    f"{f'coalesce({name}, 0)' if name == 'amount_channel_deviation' else name}::DOUBLE AS v FROM features"
    for name in _FEATURES) + """),
steps AS (
    SELECT feature, v, sum(count(*) FILTER (WHERE NOT recent)) OVER upto / nullif(sum(count(*) FILTER (WHERE NOT recent)) OVER whole, 0)
        - sum(count(*) FILTER (WHERE recent)) OVER upto / nullif(sum(count(*) FILTER (WHERE recent)) OVER whole, 0) AS gap
    FROM values_of GROUP BY feature, v WINDOW upto AS (PARTITION BY feature ORDER BY v), whole AS (PARTITION BY feature)
)
SELECT feature, count(*) FILTER (WHERE NOT recent) AS n_reference, count(*) FILTER (WHERE recent) AS n_recent,
    avg(v) FILTER (WHERE NOT recent) AS reference_mean, avg(v) FILTER (WHERE recent) AS recent_mean,
    (SELECT max(abs(gap)) FROM steps WHERE steps.feature = values_of.feature) AS distance
FROM values_of GROUP BY feature"""

ALERT_PRIORITIES = "WITH " + ENRICHED_CTE + f""",
alerts AS (SELECT * FROM ({FORECAST_ROUTE_RISK}) WHERE failure_risk = 'High')
SELECT row_number() OVER (ORDER BY count(DISTINCT nameOrig) DESC, route, channel, a.time_window_label, provider)::INTEGER AS priority,
    route, channel, a.time_window_label, provider, count(*) AS n_at_risk, sum(amount) AS amount_at_risk,
    count(DISTINCT nameOrig) AS senders_at_risk, count(DISTINCT nameDest) AS receivers_at_risk,
    any_value(reason) AS reason, any_value(recommended_action) AS recommended_action
FROM alerts a JOIN enriched e ON e.route_id = route AND e.type = channel AND e.time_window_label = a.time_window_label
    AND e.provider_id = provider AND e.failure_risk = 'High'
GROUP BY route, channel, a.time_window_label, provider"""

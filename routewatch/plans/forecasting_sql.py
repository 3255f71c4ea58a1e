"""Reference SQL (DuckDB dialect) stating what the forecast jobs return."""

from routewatch.plans.enrichment_sql import ENRICHED_CTE
from routewatch.plans.feature_table_sql import FEATURES_CTE

_REASON = """
    CASE WHEN failure_risk = 'Low' THEN 'Normal conditions'
         WHEN spike >= 1.5 THEN 'Traffic spike'
         WHEN rolling >= 0.6 THEN 'Sustained stress'
         WHEN load >= 0.8 THEN 'Provider overload'
         WHEN timeout >= 0.15 THEN 'Elevated timeouts'
         WHEN fragility >= 0.5 THEN 'Fragile route'
         WHEN peak_share >= 0.5 THEN 'Peak-hour load'
         ELSE 'Elevated load' END AS reason,
    CASE WHEN failure_risk = 'Low' THEN 'No action'
         WHEN spike >= 1.5 THEN 'Add capacity on the route'
         WHEN rolling >= 0.6 THEN 'Shift traffic to a healthier route'
         WHEN load >= 0.8 THEN 'Rebalance across providers'
         WHEN timeout >= 0.15 THEN 'Review timeouts and retries'
         WHEN fragility >= 0.5 THEN 'Prepare a failover route'
         WHEN peak_share >= 0.5 THEN 'Increase monitoring'
         ELSE 'Keep monitoring' END AS recommended_action"""


def _signals(keys: str) -> str:
    return f"""
grouped AS (
    SELECT {keys}, count(*) AS transaction_count,
        count(*) FILTER (WHERE failure_risk = 'High') AS h,
        count(*) FILTER (WHERE failure_risk = 'Medium') AS m,
        count(*) FILTER (WHERE failure_risk = 'Low') AS l,
        avg(volume_spike_ratio) AS spike, avg(rolling_failure_rate) AS rolling,
        avg(provider_load_norm) AS load, avg(timeout_rate) AS timeout, avg(route_fragility) AS fragility,
        avg(is_peak_hour::DOUBLE) AS peak_share, avg(success_rate) AS success
    FROM (SELECT *, route_id AS route, type AS channel, provider_id AS provider FROM features)
    GROUP BY {keys}
),
classed AS (
    SELECT *, CASE WHEN h >= m AND h >= l THEN 'High' WHEN m >= l THEN 'Medium' ELSE 'Low' END AS failure_risk
    FROM grouped
),
sig AS (SELECT *, {_REASON} FROM classed)"""


FOUR = "route, channel, time_window_label, provider"
THREE = "route, channel, time_window_label"

FORECAST_ROUTE_RISK = "WITH " + FEATURES_CTE + "," + _signals(FOUR) + f"""
SELECT {FOUR}, failure_risk, transaction_count, spike AS volume_spike_ratio, 100.0 * timeout AS timeout_pct,
    100.0 * success AS success_pct, reason, recommended_action
FROM sig"""

FORECAST_SIGNALS = "WITH " + FEATURES_CTE + "," + _signals(FOUR) + f"""
SELECT {FOUR}, failure_risk, spike, rolling, load, timeout, fragility, peak_share, reason, recommended_action
FROM sig"""

FORECAST_THREE_KEYS = "WITH " + FEATURES_CTE + "," + _signals(THREE) + f""",
busiest AS (
    SELECT {THREE}, provider FROM (
        SELECT route_id AS route, type AS channel, time_window_label, provider_id AS provider,
            row_number() OVER (PARTITION BY route_id, type, time_window_label
                               ORDER BY count(*) DESC, provider_id) AS r
        FROM features GROUP BY route_id, type, time_window_label, provider_id
    ) WHERE r = 1
)
SELECT s.route, s.channel, s.time_window_label, b.provider, s.failure_risk, s.transaction_count,
    s.spike AS volume_spike_ratio, 100.0 * s.timeout AS timeout_pct, 100.0 * s.success AS success_pct,
    s.reason, s.recommended_action
FROM sig s JOIN busiest b USING (route, channel, time_window_label)"""

FORECAST_ACCURACY = "WITH " + ENRICHED_CTE + """,
f AS (
    SELECT DISTINCT ON (run_id, route, channel, time_window_label, provider) *, lower(trim(failure_risk)) AS level,
        floor(epoch(published_at - TIMESTAMP '2024-01-01') / 3600) AS p
    FROM forecast_snapshots WHERE lower(trim(failure_risk)) IN ('high', 'medium', 'low')
),
covered AS (
    SELECT run_id, route, count(*) AS n, count(*) FILTER (WHERE lower(e.failure_risk) = level) AS agree
    FROM f JOIN enriched e ON e.route_id = route AND e.type = channel AND e.provider_id = provider
        AND e.time_window_label = f.time_window_label AND e.step BETWEEN p + 1 AND p + 24
    GROUP BY run_id, route
)
SELECT run_id, route, count(*) AS n_groups, coalesce(any_value(n), 0) AS n_transactions, coalesce(any_value(agree), 0) AS n_agree,
    any_value(agree) / any_value(n) AS agreement
FROM f LEFT JOIN covered USING (run_id, route) GROUP BY run_id, route"""

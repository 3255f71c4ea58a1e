"""Reference SQL (DuckDB dialect) stating what the monitoring views return."""

CLEAN_SNAPSHOTS_CTE = """
snap AS (
    SELECT DISTINCT * REPLACE (CASE lower(trim(failure_risk)) WHEN 'high' THEN 'High'
        WHEN 'medium' THEN 'Medium' WHEN 'low' THEN 'Low' END AS failure_risk)
    FROM forecast_snapshots
),
clean AS (SELECT * FROM snap WHERE failure_risk IS NOT NULL)"""

GROUP = "route, channel, time_window_label, provider"

INGEST_FORECAST_SNAPSHOTS = "WITH " + CLEAN_SNAPSHOTS_CTE + "\nSELECT * FROM clean"

LATEST_FORECAST = "WITH " + CLEAN_SNAPSHOTS_CTE + """
SELECT * FROM clean WHERE run_id = (SELECT run_id FROM clean ORDER BY published_at DESC, run_id DESC LIMIT 1)"""

RISK_KPIS = "WITH " + CLEAN_SNAPSHOTS_CTE + """
SELECT run_id, total, high_n, medium_n, low_n,
    round_even(100.0::DOUBLE * high_n / total, 0) AS high_pct,
    round_even(100.0::DOUBLE * medium_n / total, 0) AS medium_pct,
    round_even(100.0::DOUBLE * low_n / total, 0) AS low_pct
FROM (SELECT run_id, count(*) AS total,
        count(*) FILTER (WHERE failure_risk = 'High') AS high_n,
        count(*) FILTER (WHERE failure_risk = 'Medium') AS medium_n,
        count(*) FILTER (WHERE failure_risk = 'Low') AS low_n
      FROM clean GROUP BY run_id)"""


def _crosstab(dim: str) -> str:
    return "WITH " + CLEAN_SNAPSHOTS_CTE + f"""
SELECT run_id, {dim},
    count(*) FILTER (WHERE failure_risk = 'High') AS high,
    count(*) FILTER (WHERE failure_risk = 'Medium') AS medium,
    count(*) FILTER (WHERE failure_risk = 'Low') AS low
FROM clean GROUP BY run_id, {dim}"""


RISK_BY_ROUTE = _crosstab("route")
RISK_BY_WINDOW = _crosstab("time_window_label")

FILTER_OPTIONS = """
SELECT dimension, value, row_number() OVER (PARTITION BY dimension ORDER BY value) AS option_rank FROM (
    SELECT DISTINCT 'route' AS dimension, route AS value FROM forecast_snapshots WHERE route IS NOT NULL
    UNION SELECT DISTINCT 'channel', channel FROM forecast_snapshots WHERE channel IS NOT NULL
    UNION SELECT DISTINCT 'time_window_label', time_window_label FROM forecast_snapshots
        WHERE time_window_label IS NOT NULL
)"""

FORECAST_TABLE = "WITH " + CLEAN_SNAPSHOTS_CTE + f"""
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY severity, {GROUP}) AS position,
    {GROUP}, failure_risk, severity, transaction_count, volume_spike_ratio, timeout_pct, success_pct,
    reason, recommended_action
FROM (SELECT *, CASE failure_risk WHEN 'High' THEN 0 WHEN 'Medium' THEN 1 ELSE 2 END AS severity
      FROM clean WHERE failure_risk IN ('High', 'Medium'))"""

ALERT_FEED = "WITH " + CLEAN_SNAPSHOTS_CTE + f"""
SELECT run_id, alert_rank, route, channel, time_window_label, provider,
    'Channel: ' || coalesce(channel, '') || ' | Route: ' || coalesce(route, '') || ' | Provider: '
    || coalesce(provider, '') || ' | Time Window: ' || coalesce(time_window_label, '')
    || ' | Risk: High | Reason: ' || coalesce(reason, '') || ' | Action: ' || coalesce(recommended_action, '')
    AS message
FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY {GROUP}) AS alert_rank
      FROM clean WHERE failure_risk = 'High')
WHERE alert_rank <= 8"""

HAS_HIGH_ALERTS = "WITH " + CLEAN_SNAPSHOTS_CTE + """
SELECT r.run_id, coalesce(h.n, 0) > 0 AS has_alerts, coalesce(h.n, 0) AS n_high
FROM (SELECT DISTINCT run_id FROM forecast_snapshots) r
LEFT JOIN (SELECT run_id, count(*) AS n FROM clean WHERE failure_risk = 'High' GROUP BY run_id) h
    ON r.run_id = h.run_id"""

FORECAST_HISTORY = "WITH " + CLEAN_SNAPSHOTS_CTE + f"""
SELECT {GROUP}, count(*) AS n_runs, count(*) FILTER (WHERE failure_risk = 'High') AS n_high,
    count(*) FILTER (WHERE failure_risk = 'High') / count(*) AS high_share,
    min(published_at) AS first_published, max(published_at) AS last_published,
    arg_max(failure_risk, (published_at, run_id)) AS latest_risk
FROM clean GROUP BY {GROUP}"""

RISK_ESCALATIONS = "WITH " + CLEAN_SNAPSHOTS_CTE + f""",
seq AS (
    SELECT *, CASE failure_risk WHEN 'High' THEN 0 WHEN 'Medium' THEN 1 ELSE 2 END AS sev,
        lag(run_id) OVER w AS previous_run_id, lag(failure_risk) OVER w AS previous_risk
    FROM clean WINDOW w AS (PARTITION BY {GROUP} ORDER BY published_at, run_id)
)
SELECT {GROUP}, run_id, published_at, failure_risk, previous_run_id, previous_risk FROM seq
WHERE previous_risk IS NOT NULL
  AND sev < CASE previous_risk WHEN 'High' THEN 0 WHEN 'Medium' THEN 1 ELSE 2 END"""

DAILY_ROUTE_RISK_TREND = "WITH " + CLEAN_SNAPSHOTS_CTE + """
SELECT published_at::DATE AS day, route, count(DISTINCT run_id) AS n_runs, count(*) AS n_rows,
    count(*) FILTER (WHERE failure_risk = 'High') AS n_high,
    count(*) FILTER (WHERE failure_risk = 'High') / count(*) AS high_share
FROM clean GROUP BY published_at::DATE, route"""

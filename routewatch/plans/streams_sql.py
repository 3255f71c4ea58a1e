"""Reference SQL (DuckDB dialect) stating what the streaming jobs' final tables hold."""

from routewatch.plans.enrichment_sql import CELLS_CTE, CLEAN_CTE, ROUTED_CTE, TIME_CTE
from routewatch.plans.monitoring_sql import CLEAN_SNAPSHOTS_CTE

STREAM_INGEST_PAYMENTS = "WITH " + CLEAN_CTE + "\nSELECT * FROM clean"

STREAM_HOURLY_VOLUME = "WITH " + TIME_CTE + "\nSELECT hour_of_day, count(*) AS n FROM timed GROUP BY hour_of_day"

STREAM_CELL_LOAD = "WITH " + ROUTED_CTE + "," + CELLS_CTE + """
SELECT route_id, time_window, volume_in_window, avg_log_amount_in_window FROM cell_raw"""

STREAM_ALERT_FEED = "WITH " + CLEAN_SNAPSHOTS_CTE + """
SELECT run_id, published_at, route, channel, time_window_label, provider,
    'Channel: ' || coalesce(channel, '') || ' | Route: ' || coalesce(route, '') || ' | Provider: '
    || coalesce(provider, '') || ' | Time Window: ' || coalesce(time_window_label, '')
    || ' | Risk: High | Reason: ' || coalesce(reason, '') || ' | Action: ' || coalesce(recommended_action, '')
    AS message
FROM clean WHERE failure_risk = 'High'"""

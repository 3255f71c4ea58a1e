"""Reference SQL (DuckDB dialect) stating what the operational summaries return."""

from routewatch.plans.enrichment_sql import ENRICHED_CTE, ROUTED_CTE

ROUTE_SHARE_CHECK = "WITH " + ROUTED_CTE + """,
counts AS (SELECT type, route_id, count(*) AS n FROM routed GROUP BY type, route_id),
observed AS (SELECT *, n / sum(n) OVER (PARTITION BY type) AS share FROM counts)
SELECT coalesce(o.type, w.type) AS type, coalesce(o.route_id, w.route_id) AS route_id,
    coalesce(o.n, 0) AS n, coalesce(o.share, 0.0) AS share, w.weight,
    coalesce(o.share, 0.0) - w.weight AS deviation
FROM observed o FULL JOIN channel_routes w ON o.type = w.type AND o.route_id = w.route_id"""

PROVIDER_RISK_SUMMARY = "WITH " + ENRICHED_CTE + """
SELECT provider_id, time_window, count(*) AS provider_load,
    count(*) FILTER (WHERE failure_risk = 'High') / count(*) AS high_share,
    avg(stress_score) AS mean_stress, avg(timeout_rate) AS mean_timeout_rate
FROM enriched GROUP BY provider_id, time_window"""

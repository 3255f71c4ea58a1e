"""Reference SQL (DuckDB dialect) stating what the training-set jobs return."""

from routewatch.plans.enrichment_sql import draw
from routewatch.plans.feature_table_sql import FEATURES_CTE

VECTORS_CTE = FEATURES_CTE + """,
vectors AS (
    SELECT txn_id,
        [log_amount, hour_of_day::DOUBLE, is_peak_hour::DOUBLE, hour_risk_weight, route_fragility,
         volume_in_window::DOUBLE, avg_log_amount_in_window, vol_norm, amt_norm, volume_spike_ratio,
         coalesce(amount_channel_deviation, 0.0::DOUBLE), rolling_failure_rate, provider_load_norm] AS features,
        failure_risk,
        CASE failure_risk WHEN 'High' THEN 0 WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 END AS label
    FROM features
)"""

SPLIT_CTE = VECTORS_CTE + f""",
split AS (
    SELECT txn_id, label,
        CASE WHEN row_number() OVER (PARTITION BY label ORDER BY {draw('split')}, txn_id)
                  <= floor(0.2 * count(*) OVER (PARTITION BY label) + 0.5) THEN 'test' ELSE 'train' END AS split
    FROM vectors
)"""

FEATURE_VECTORS = "WITH " + VECTORS_CTE + "\nSELECT * FROM vectors"

STRATIFIED_SPLIT = "WITH " + SPLIT_CTE + "\nSELECT * FROM split"

CLASS_WEIGHTS = "WITH " + SPLIT_CTE + """
SELECT label, n, sum(n) OVER () / (count(*) OVER () * n) AS weight
FROM (SELECT label, count(*) AS n FROM split WHERE split = 'train' GROUP BY label)"""

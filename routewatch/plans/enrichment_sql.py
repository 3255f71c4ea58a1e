"""Reference SQL (DuckDB dialect) stating what the ingestion and enrichment jobs return.

Each constant is a complete query over the input tables registered as views under
their own names. The tests run it next to the Spark job and compare the rows.
Shared steps are common table expressions composed below.
"""

# Latest delivery per transaction, validated; type trimmed and upper-cased.
LATEST_CTE = """
latest AS (
    SELECT * EXCLUDE (rn, type), upper(trim(type)) AS type, type AS raw_type FROM (
        SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) AS rn
        FROM payments
    ) WHERE rn = 1
),
checked AS (
    SELECT *, CASE
        WHEN step IS NULL THEN 'missing step'
        WHEN step < 0 THEN 'negative step'
        WHEN type IS NULL THEN 'missing type'
        WHEN type NOT IN ('CASH_OUT', 'PAYMENT', 'CASH_IN', 'TRANSFER', 'DEBIT') THEN 'unknown type'
        WHEN amount IS NULL THEN 'missing amount'
        WHEN amount < 0 THEN 'negative amount'
    END AS reason
    FROM latest
)"""

CLEAN_CTE = LATEST_CTE + """,
clean AS (
    SELECT txn_id, step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest,
           oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud, ingested_at
    FROM checked WHERE reason IS NULL
)"""


def draw(salt: str) -> str:
    """Keyed uniform draw of a transaction for a salt."""
    return (f"(('0x' || substr(md5('42:{salt}:' || txn_id::VARCHAR), 1, 13))::BIGINT::DOUBLE"
            " / 4503599627370496.0::DOUBLE)")


def _intervals(name: str, table: str, key: str, outcome: str, weight: str, order: str) -> str:
    cum = (f"SUM({weight}::DECIMAL(38,18)) OVER (PARTITION BY {key} ORDER BY {order} "
           "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")
    return f"""
{name} AS (
    SELECT {key} AS k, {outcome} AS outcome,
        ({cum} - {weight}::DECIMAL(38,18))::DOUBLE AS lo,
        CASE WHEN row_number() OVER (PARTITION BY {key} ORDER BY {order} DESC) = 1 THEN 1.0::DOUBLE
             ELSE ({cum})::DOUBLE END AS hi
    FROM {table}
)"""


TIME_CTE = CLEAN_CTE + """,
timed AS (
    SELECT *, hour_of_day // 3 * 3 AS time_window,
        printf('%02d-%02d', hour_of_day // 3 * 3, hour_of_day // 3 * 3 + 2) AS time_window_label,
        CASE WHEN hour_of_day BETWEEN 18 AND 21 THEN 1.5::DOUBLE
             WHEN hour_of_day BETWEEN 9 AND 17 THEN 1.2::DOUBLE ELSE 0.7::DOUBLE END AS hour_risk_weight,
        CASE WHEN hour_of_day BETWEEN 18 AND 21 THEN 1 ELSE 0 END AS is_peak_hour,
        ln(1 + amount) AS log_amount
    FROM (SELECT *, (step % 24)::INTEGER AS hour_of_day FROM clean)
)"""

ROUTED_CTE = TIME_CTE + "," + _intervals("route_iv", "channel_routes", "type", "route_id", "weight", "route_id") + f""",
routed AS (
    SELECT t.*, r.outcome AS route_id FROM timed t
    JOIN route_iv r ON t.type = r.k AND {draw('route')} >= r.lo AND {draw('route')} < r.hi
)"""

PROVIDED_CTE = ROUTED_CTE + "," + _intervals(
    "provider_iv", "route_providers", "route_id", "provider_id", "weight", "provider_id") + f""",
provided AS (
    SELECT t.*, p.outcome AS provider_id FROM routed t
    JOIN provider_iv p ON t.route_id = p.k AND {draw('provider')} >= p.lo AND {draw('provider')} < p.hi
)"""

CELLS_CTE = """
cell_raw AS (
    SELECT route_id, time_window, count(*) AS volume_in_window,
           avg(log_amount) AS avg_log_amount_in_window
    FROM routed GROUP BY route_id, time_window
),
cells AS (
    SELECT *,
        CASE WHEN max(volume_in_window) OVER () = min(volume_in_window) OVER () THEN 0.0::DOUBLE
             ELSE (volume_in_window - min(volume_in_window) OVER ())::DOUBLE
                  / (max(volume_in_window) OVER () - min(volume_in_window) OVER ())::DOUBLE END AS vol_norm,
        CASE WHEN max(avg_log_amount_in_window) OVER () = min(avg_log_amount_in_window) OVER () THEN 0.0::DOUBLE
             ELSE (avg_log_amount_in_window - min(avg_log_amount_in_window) OVER ())
                  / (max(avg_log_amount_in_window) OVER () - min(avg_log_amount_in_window) OVER ()) END AS amt_norm
    FROM cell_raw
)"""

STRESS_CTE = ROUTED_CTE + "," + CELLS_CTE + """,
stressed AS (
    SELECT t.*, c.volume_in_window, c.avg_log_amount_in_window, c.vol_norm, c.amt_norm,
        r.fragility AS route_fragility,
        floor((0.35::DOUBLE * c.vol_norm + 0.25::DOUBLE * c.amt_norm
               + 0.20::DOUBLE * (t.hour_risk_weight / 1.5::DOUBLE) + 0.20::DOUBLE * r.fragility)
              * 1e9 + 0.5) / 1e9 AS stress_score
    FROM routed t JOIN cells c USING (route_id, time_window) LEFT JOIN routes r USING (route_id)
),
thresholds AS (
    SELECT count(*) AS n,
        floor(quantile_cont(stress_score, 0.85) * 1e9 + 0.5) / 1e9 AS high_threshold,
        floor(quantile_cont(stress_score, 0.5) * 1e9 + 0.5) / 1e9 AS medium_threshold
    FROM stressed
)"""

LABELS_CTE = STRESS_CTE + "," + _intervals(
    "label_iv", "label_noise", "band", "outcome", "probability", "draw_order") + f""",
banded AS (
    SELECT s.*, CASE WHEN s.stress_score >= th.high_threshold THEN 'High'
                     WHEN s.stress_score >= th.medium_threshold THEN 'Medium' ELSE 'Low' END AS band
    FROM stressed s, thresholds th
),
labelled AS (
    SELECT b.*, l.outcome AS failure_risk FROM banded b
    LEFT JOIN label_iv l ON b.band = l.k AND {draw('label')} >= l.lo AND {draw('label')} < l.hi
)"""

TIMEOUT_EXPR = f"""(0.25::DOUBLE * stress_score + 0.02::DOUBLE *
    (sqrt(-2.0::DOUBLE * ln(1.0::DOUBLE - {draw('timeout1')})) * cos(2.0::DOUBLE * pi() * {draw('timeout2')})))"""

TIMEOUT_CTE = f"""
timed_out AS (
    SELECT *, 1.0::DOUBLE - timeout_rate AS success_rate FROM (
        SELECT *, CASE WHEN raw_rate < 0 THEN 0.0::DOUBLE WHEN raw_rate > 1 THEN 1.0::DOUBLE
                       ELSE raw_rate END AS timeout_rate
        FROM (SELECT *, {TIMEOUT_EXPR} AS raw_rate FROM labelled)
    )
)"""

# ----------------------------------------------------------------- queries

INGEST_PAYMENTS = "WITH " + CLEAN_CTE + "\nSELECT * FROM clean"

QUARANTINED_PAYMENTS = "WITH " + LATEST_CTE + """
SELECT txn_id, reason, raw_type, step, amount, ingested_at FROM checked WHERE reason IS NOT NULL"""

INGESTION_COUNTS = "WITH " + LATEST_CTE + """,
distinct_rows AS (SELECT DISTINCT * FROM payments)
SELECT
    (SELECT count(*) FROM payments) AS rows_read,
    (SELECT count(*) FROM payments) - (SELECT count(*) FROM distinct_rows) AS exact_repeats,
    (SELECT count(*) FROM distinct_rows) - (SELECT count(DISTINCT txn_id) FROM payments) AS superseded,
    (SELECT count(*) FROM checked WHERE reason IS NOT NULL) AS quarantined,
    (SELECT count(*) FROM checked WHERE reason IS NULL) AS kept"""

TIME_FEATURES = "WITH " + TIME_CTE + """
SELECT txn_id, hour_of_day, time_window, time_window_label, hour_risk_weight, is_peak_hour, log_amount
FROM timed"""

ROUTE_ASSIGNMENT = "WITH " + ROUTED_CTE + "\nSELECT txn_id, type, route_id FROM routed"

PROVIDER_ASSIGNMENT = "WITH " + PROVIDED_CTE + "\nSELECT txn_id, route_id, provider_id FROM provided"

CELL_LOAD = "WITH " + ROUTED_CTE + "," + CELLS_CTE + "\nSELECT * FROM cells"

STRESS_SCORES = "WITH " + STRESS_CTE + """
SELECT txn_id, route_id, time_window, hour_risk_weight, route_fragility, stress_score FROM stressed"""

STRESS_THRESHOLDS = "WITH " + STRESS_CTE + "\nSELECT * FROM thresholds"

ROUTE_WINDOW_STRESS = "WITH " + STRESS_CTE + """,
per_cell AS (
    SELECT route_id, time_window, count(*) AS n,
           floor(avg(stress_score) * 1e9 + 0.5) / 1e9 AS window_avg_stress
    FROM stressed GROUP BY route_id, time_window
)
SELECT p.*, CASE WHEN p.window_avg_stress >= th.high_threshold THEN 1 ELSE 0 END AS window_stressed,
    row_number() OVER (ORDER BY p.window_avg_stress DESC, p.route_id, p.time_window) AS stress_rank
FROM per_cell p, thresholds th"""

TIMEOUT_INJECTION = "WITH " + LABELS_CTE + "," + TIMEOUT_CTE + """
SELECT txn_id, stress_score, timeout_rate, success_rate FROM timed_out"""

RISK_LABELS = "WITH " + LABELS_CTE + "\nSELECT txn_id, stress_score, band, failure_risk FROM labelled"

LABEL_DISTRIBUTION = "WITH " + LABELS_CTE + """
SELECT failure_risk, n, round_even(100.0::DOUBLE * n / sum(n) OVER (), 1) AS pct,
       row_number() OVER (ORDER BY n DESC, failure_risk) AS count_rank
FROM (SELECT failure_risk, count(*) AS n FROM labelled GROUP BY failure_risk)"""

ENRICHED_CTE = PROVIDED_CTE + "," + CELLS_CTE + """,
stressed AS (
    SELECT t.*, c.volume_in_window, c.avg_log_amount_in_window, c.vol_norm, c.amt_norm,
        r.fragility AS route_fragility,
        floor((0.35::DOUBLE * c.vol_norm + 0.25::DOUBLE * c.amt_norm
               + 0.20::DOUBLE * (t.hour_risk_weight / 1.5::DOUBLE) + 0.20::DOUBLE * r.fragility)
              * 1e9 + 0.5) / 1e9 AS stress_score
    FROM provided t JOIN cells c USING (route_id, time_window) LEFT JOIN routes r USING (route_id)
),
thresholds AS (
    SELECT count(*) AS n,
        floor(quantile_cont(stress_score, 0.85) * 1e9 + 0.5) / 1e9 AS high_threshold,
        floor(quantile_cont(stress_score, 0.5) * 1e9 + 0.5) / 1e9 AS medium_threshold
    FROM stressed
),""" + _intervals("label_iv", "label_noise", "band", "outcome", "probability", "draw_order") + f""",
banded AS (
    SELECT s.*, CASE WHEN s.stress_score >= th.high_threshold THEN 'High'
                     WHEN s.stress_score >= th.medium_threshold THEN 'Medium' ELSE 'Low' END AS band
    FROM stressed s, thresholds th
),
labelled AS (
    SELECT b.*, l.outcome AS failure_risk FROM banded b
    LEFT JOIN label_iv l ON b.band = l.k AND {draw('label')} >= l.lo AND {draw('label')} < l.hi
),""" + TIMEOUT_CTE + """,
enriched AS (
    SELECT txn_id, step, type, amount, log_amount, nameOrig, nameDest, route_id, provider_id,
        hour_of_day, time_window, time_window_label, hour_risk_weight, route_fragility,
        volume_in_window, avg_log_amount_in_window, vol_norm, amt_norm, stress_score,
        timeout_rate, success_rate, failure_risk, is_peak_hour
    FROM timed_out
)"""

ENRICH_TRANSACTIONS = "WITH " + ENRICHED_CTE + "\nSELECT * EXCLUDE (is_peak_hour) FROM enriched"

BASELINE_STRESS_SCORING = "WITH " + ROUTED_CTE + """,
reference AS (SELECT * FROM routed WHERE step < 504),
cell_raw AS (
    SELECT route_id, time_window, count(*) AS volume_in_window,
           avg(log_amount) AS avg_log_amount_in_window
    FROM reference GROUP BY route_id, time_window
),
cells AS (
    SELECT *,
        CASE WHEN max(volume_in_window) OVER () = min(volume_in_window) OVER () THEN 0.0::DOUBLE
             ELSE (volume_in_window - min(volume_in_window) OVER ())::DOUBLE
                  / (max(volume_in_window) OVER () - min(volume_in_window) OVER ())::DOUBLE END AS vol_norm,
        CASE WHEN max(avg_log_amount_in_window) OVER () = min(avg_log_amount_in_window) OVER () THEN 0.0::DOUBLE
             ELSE (avg_log_amount_in_window - min(avg_log_amount_in_window) OVER ())
                  / (max(avg_log_amount_in_window) OVER () - min(avg_log_amount_in_window) OVER ()) END AS amt_norm
    FROM cell_raw
),
ref_scored AS (
    SELECT floor((0.35::DOUBLE * c.vol_norm + 0.25::DOUBLE * c.amt_norm
               + 0.20::DOUBLE * (t.hour_risk_weight / 1.5::DOUBLE) + 0.20::DOUBLE * r.fragility)
              * 1e9 + 0.5) / 1e9 AS stress_score
    FROM reference t JOIN cells c USING (route_id, time_window) LEFT JOIN routes r USING (route_id)
),
thresholds AS (
    SELECT floor(quantile_cont(stress_score, 0.85) * 1e9 + 0.5) / 1e9 AS high_threshold,
           floor(quantile_cont(stress_score, 0.5) * 1e9 + 0.5) / 1e9 AS medium_threshold
    FROM ref_scored
),
later AS (
    SELECT t.txn_id, t.route_id, t.time_window,
        CASE WHEN c.vol_norm IS NULL THEN NULL ELSE
        floor((0.35::DOUBLE * c.vol_norm + 0.25::DOUBLE * c.amt_norm
               + 0.20::DOUBLE * (t.hour_risk_weight / 1.5::DOUBLE) + 0.20::DOUBLE * r.fragility)
              * 1e9 + 0.5) / 1e9 END AS stress_score
    FROM routed t LEFT JOIN cells c USING (route_id, time_window) LEFT JOIN routes r USING (route_id)
    WHERE t.step >= 504
)
SELECT l.*, CASE WHEN l.stress_score IS NULL THEN NULL
                 WHEN l.stress_score >= th.high_threshold THEN 'High'
                 WHEN l.stress_score >= th.medium_threshold THEN 'Medium' ELSE 'Low' END AS band
FROM later l, thresholds th"""

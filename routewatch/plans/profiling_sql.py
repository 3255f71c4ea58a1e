"""Reference SQL (DuckDB dialect) stating what the profiling jobs return."""

from routewatch.plans.enrichment_sql import CLEAN_CTE, TIME_CTE


def _histogram(source: str, value: str, bins: int = 80) -> str:
    return f"""
vals AS (SELECT {value} AS v FROM {source} WHERE {value} IS NOT NULL),
rng AS (
    SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
           CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM vals
),
width AS (SELECT lo, hi, (hi - lo) / {bins} AS w FROM rng),
first_guess AS (
    SELECT v, lo, w, least(greatest(floor((v - lo) / w)::INTEGER + 1, 1), {bins}) AS k0 FROM vals, width
),
binned AS (
    SELECT CASE WHEN v < lo + (k0 - 1) * w THEN k0 - 1
                WHEN k0 < {bins} AND v >= lo + k0 * w THEN k0 + 1 ELSE k0 END AS bin
    FROM first_guess
),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin)
SELECT g.bin::INTEGER AS bin, lo + (g.bin - 1) * w AS bin_lo, lo + g.bin * w AS bin_hi,
    coalesce(c.n, 0) AS n
FROM (SELECT range AS bin FROM range(1, {bins} + 1)) g CROSS JOIN width LEFT JOIN counts c ON g.bin = c.bin"""


AMOUNT_HISTOGRAM = "WITH " + CLEAN_CTE + "," + _histogram("clean", "amount")

LOG_AMOUNT_HISTOGRAM = "WITH " + TIME_CTE + "," + _histogram("timed", "log_amount")

CHANNEL_COUNTS = "WITH " + CLEAN_CTE + """
SELECT type, n, round_even(100.0::DOUBLE * n / sum(n) OVER (), 1) AS pct,
    row_number() OVER (ORDER BY n DESC, type) AS count_rank
FROM (SELECT type, count(*) AS n FROM clean GROUP BY type)"""

HOURLY_VOLUME = "WITH " + TIME_CTE + """
SELECT hour_of_day, count(*) AS n FROM timed GROUP BY hour_of_day"""

AMOUNT_BOX_STATS = "WITH " + CLEAN_CTE + """,
q AS (
    SELECT type, count(amount) AS n, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS median,
        quantile_cont(amount, 0.75) AS q3
    FROM clean GROUP BY type
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM q)
SELECT f.type, f.n, f.q1, f.median, f.q3,
    min(c.amount) FILTER (WHERE c.amount >= f.lo_f) AS whisker_lo,
    max(c.amount) FILTER (WHERE c.amount <= f.hi_f) AS whisker_hi,
    count(*) FILTER (WHERE c.amount < f.lo_f OR c.amount > f.hi_f) AS n_outliers
FROM f JOIN clean c ON c.type = f.type
GROUP BY f.type, f.n, f.q1, f.median, f.q3"""

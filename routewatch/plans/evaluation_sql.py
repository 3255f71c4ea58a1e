"""Reference SQL (DuckDB dialect) stating what the evaluation jobs return.

Class codes: 0 High, 1 Low, 2 Medium; probability lists them in that order.
"""

CLASSES_CTE = """
ms AS (SELECT * FROM model_scores WHERE label IS NOT NULL),
classes AS (SELECT * FROM (VALUES (0, 'High'), (1, 'Low'), (2, 'Medium')) t(code, name))"""

CONFUSION_MATRIX = "WITH " + CLASSES_CTE + """
SELECT m.model, a.name AS actual, p.name AS predicted,
    (SELECT count(*) FROM ms WHERE ms.model = m.model AND ms.label = a.code AND ms.prediction = p.code) AS n
FROM (SELECT DISTINCT model FROM ms) m, classes a, classes p"""

PER_CLASS_CTE = CLASSES_CTE + """,
per_class AS (
    SELECT m.model, c.name AS class_name,
        CASE WHEN pred = 0 THEN 0.0 ELSE tp / pred END AS precision,
        CASE WHEN sup = 0 THEN 0.0 ELSE tp / sup END AS recall, sup AS support
    FROM (SELECT DISTINCT model FROM ms) m, classes c,
    LATERAL (SELECT count(*) FILTER (WHERE label = c.code AND prediction = c.code) AS tp,
                    count(*) FILTER (WHERE label = c.code) AS sup,
                    count(*) FILTER (WHERE prediction = c.code) AS pred
             FROM ms WHERE ms.model = m.model)
),
reported AS (
    SELECT model, class_name, precision, recall,
        CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
        support
    FROM per_class
)"""

CLASS_REPORT = "WITH " + PER_CLASS_CTE + """
SELECT * FROM reported
UNION ALL
SELECT model, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM reported GROUP BY model
UNION ALL
SELECT model, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
    sum(f1 * support) / sum(support), sum(support) FROM reported GROUP BY model"""

AUC_CTE = CLASSES_CTE + """,
s AS (
    SELECT model, label, 0 AS cls, probability[1] AS score FROM ms
    UNION ALL SELECT model, label, 1, probability[2] FROM ms
    UNION ALL SELECT model, label, 2, probability[3] FROM ms
),
c AS (
    SELECT model, cls, score, count(*) FILTER (WHERE label = cls) AS pos,
        count(*) FILTER (WHERE label <> cls) AS neg
    FROM s GROUP BY model, cls, score
),
wins AS (
    SELECT a.model, a.cls, sum(a.pos * b.neg * CASE WHEN a.score > b.score THEN 1.0
        WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS w
    FROM c a JOIN c b ON a.model = b.model AND a.cls = b.cls GROUP BY a.model, a.cls
),
per AS (
    SELECT t.model, t.cls, CASE WHEN t.p = 0 OR t.n = 0 THEN NULL ELSE w.w / (t.p * t.n) END AS auc,
        t.p AS support
    FROM (SELECT model, cls, sum(pos) AS p, sum(neg) AS n FROM c GROUP BY model, cls) t
    JOIN wins w ON t.model = w.model AND t.cls = w.cls
),
auc AS (
    SELECT per.model, classes.name AS class_name, auc, support::BIGINT AS support
    FROM per JOIN classes ON per.cls = classes.code
    UNION ALL
    SELECT model, 'weighted', sum(auc * support) FILTER (WHERE auc IS NOT NULL)
        / sum(support) FILTER (WHERE auc IS NOT NULL),
        coalesce(sum(support) FILTER (WHERE auc IS NOT NULL), 0)::BIGINT
    FROM per GROUP BY model
)"""

ROC_AUC_OVR = "WITH " + AUC_CTE + "\nSELECT * FROM auc"

ALARM_CTE = """
alarm AS (
    SELECT model, tp, fp, fn, tn,
        CASE WHEN fp + tn = 0 THEN NULL ELSE fp / (fp + tn) END AS false_alarm_rate,
        CASE WHEN fn + tp = 0 THEN NULL ELSE fn / (fn + tp) END AS missed_rate
    FROM (SELECT model,
            count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tp,
            count(*) FILTER (WHERE label <> 0 AND prediction = 0) AS fp,
            count(*) FILTER (WHERE label = 0 AND prediction <> 0) AS fn,
            count(*) FILTER (WHERE label <> 0 AND prediction <> 0) AS tn
          FROM ms GROUP BY model)
)"""

ALARM_RATES = "WITH " + CLASSES_CTE + "," + ALARM_CTE + "\nSELECT * FROM alarm"

COMPARISON_CTE = AUC_CTE + "," + ALARM_CTE + """,
comparison AS (
    SELECT a.model, a.n, w.auc, a.accuracy, r.false_alarm_rate, r.missed_rate
    FROM (SELECT model, count(*) AS n, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
          FROM ms GROUP BY model) a
    LEFT JOIN (SELECT model, auc FROM auc WHERE class_name = 'weighted') w ON a.model = w.model
    LEFT JOIN alarm r ON a.model = r.model
),
chosen AS (
    SELECT model FROM comparison
    ORDER BY coalesce(auc >= (SELECT max(auc) FROM comparison) - 0.005, false) DESC,
             false_alarm_rate ASC NULLS LAST, model
    LIMIT 1
)"""

MODEL_COMPARISON = "WITH " + COMPARISON_CTE + """
SELECT c.*, c.model IN (SELECT model FROM chosen) AS selected FROM comparison c"""

MODEL_SUMMARY = "WITH " + COMPARISON_CTE + """
SELECT model, auc, accuracy, false_alarm_rate, missed_rate,
    round_even(accuracy * 100, 1) AS accuracy_pct, round_even(false_alarm_rate * 100, 1) AS false_alarm_pct,
    round_even(missed_rate * 100, 1) AS missed_pct
FROM comparison WHERE model IN (SELECT model FROM chosen)"""

ALARM_THRESHOLD_CURVE = """
WITH s AS (SELECT model, label = 0 AS high, probability[1] AS p FROM model_scores
           WHERE label IS NOT NULL AND probability[1] IS NOT NULL)
SELECT t.model, t.p AS threshold, count(*) FILTER (WHERE s.p >= t.p) AS n_alarms,
    count(*) FILTER (WHERE NOT high AND s.p >= t.p) / nullif(count(*) FILTER (WHERE NOT high), 0) AS false_alarm_rate,
    count(*) FILTER (WHERE high AND s.p < t.p) / nullif(count(*) FILTER (WHERE high), 0) AS missed_rate
FROM (SELECT DISTINCT model, p FROM s) t JOIN s ON s.model = t.model GROUP BY t.model, t.p"""

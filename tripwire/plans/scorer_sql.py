"""Reference SQL (DuckDB dialect) for the scorer reports, written independently
of the DataFrame plans: plain windows and ordered ``lag`` over whole groups,
which is fine for checking on small tables.  Each constant computes the report
of the same name over views ``readings`` and ``scorer_outputs``.
"""

# Current reading rows: latest received_at, exact repeats once, readings whose
# latest rows differ skipped.  Logged outputs are labeled from them (labels 0/1
# only), each score_id once.
CURRENT_READINGS_CTE = """
WITH dr AS (SELECT DISTINCT * FROM readings),
mx AS (SELECT *, max(received_at) OVER (PARTITION BY reading_id) AS _mx FROM dr),
lt AS (SELECT * EXCLUDE (_mx) FROM mx WHERE received_at = _mx),
cur AS (SELECT * FROM lt QUALIFY count(*) OVER (PARTITION BY reading_id) = 1)
"""

LABELED_OUTPUTS_CTE = CURRENT_READINGS_CTE + """,
lab AS (SELECT reading_id, machine_id, label FROM cur WHERE label IN (0, 1)),
so AS (SELECT * FROM scorer_outputs QUALIFY row_number() OVER (PARTITION BY score_id) = 1),
j AS (SELECT so.score_id, so.reading_id, so.scorer, so.score, so.prediction, lab.machine_id, lab.label
      FROM so JOIN lab USING (reading_id)),
sc AS (SELECT * FROM j WHERE score IS NOT NULL AND NOT isnan(score)),
pr AS (SELECT * FROM j WHERE prediction IS NOT NULL)
"""

_COUNTS = """,
cells AS (SELECT scorer, score AS threshold,
                 count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n
          FROM sc GROUP BY scorer, score),
cnt AS (SELECT scorer, row_number() OVER w AS point_no, threshold, p, n,
               sum(p) OVER w AS tp, sum(n) OVER w AS fp,
               sum(p) OVER (PARTITION BY scorer) AS pos, sum(n) OVER (PARTITION BY scorer) AS neg,
               count(*) OVER (PARTITION BY scorer) AS k
        FROM cells
        WINDOW w AS (PARTITION BY scorer ORDER BY threshold DESC ROWS UNBOUNDED PRECEDING))
"""

THRESHOLD_COUNTS_SQL = LABELED_OUTPUTS_CTE + _COUNTS + """
SELECT scorer, CAST(point_no AS BIGINT) AS point_no, threshold, CAST(p AS BIGINT) AS p,
       CAST(n AS BIGINT) AS n, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp
FROM cnt
"""

THRESHOLD_METRICS_SQL = LABELED_OUTPUTS_CTE + _COUNTS + """,
m AS (SELECT scorer, threshold, tp / (tp + fp) AS precision,
             CASE WHEN pos = 0 THEN 0.0 ELSE tp / pos END AS recall FROM cnt)
SELECT scorer, threshold, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       CASE WHEN 4 * precision + recall = 0 THEN 0.0 ELSE 5 * precision * recall / (4 * precision + recall) END AS f2
FROM m
"""

_CURVES = """,
roc AS (SELECT scorer, 0 AS point_no, 0.0 AS fpr, 0.0 AS tpr FROM cnt WHERE point_no = 1
        UNION ALL
        SELECT scorer, point_no, CASE WHEN neg = 0 THEN 0.0 ELSE fp / neg END,
               CASE WHEN pos = 0 THEN 0.0 ELSE tp / pos END FROM cnt
        UNION ALL
        SELECT scorer, k + 1, 1.0, 1.0 FROM cnt WHERE point_no = 1),
prc AS (SELECT scorer, 0 AS point_no, 0.0 AS recall, tp / (tp + fp) AS precision FROM cnt WHERE point_no = 1
        UNION ALL
        SELECT scorer, point_no, CASE WHEN pos = 0 THEN 0.0 ELSE tp / pos END, tp / (tp + fp) FROM cnt),
roc_area AS (SELECT scorer, sum(seg) AS area_under_roc FROM (
               SELECT scorer, (fpr - lag(fpr) OVER w) * (tpr + lag(tpr) OVER w) / 2 AS seg
               FROM roc WINDOW w AS (PARTITION BY scorer ORDER BY point_no)) GROUP BY scorer),
pr_area AS (SELECT scorer, sum(seg) AS area_under_pr FROM (
               SELECT scorer, (recall - lag(recall) OVER w) * (precision + lag(precision) OVER w) / 2 AS seg
               FROM prc WINDOW w AS (PARTITION BY scorer ORDER BY point_no)) GROUP BY scorer)
"""

PR_CURVE_SQL = LABELED_OUTPUTS_CTE + _COUNTS + _CURVES + """
SELECT scorer, CAST(point_no AS BIGINT) AS point_no, recall, precision FROM prc
"""

ROC_CURVE_SQL = LABELED_OUTPUTS_CTE + _COUNTS + _CURVES + """
SELECT scorer, CAST(point_no AS BIGINT) AS point_no, fpr, tpr FROM roc
"""

CURVE_AREAS_SQL = LABELED_OUTPUTS_CTE + _COUNTS + _CURVES + """
SELECT scorer, area_under_roc, area_under_pr FROM roc_area JOIN pr_area USING (scorer)
"""

_MACHINE_CURVES = """,
cells AS (SELECT scorer, machine_id, score,
                 count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n
          FROM sc GROUP BY scorer, machine_id, score),
cnt AS (SELECT scorer, machine_id, row_number() OVER w AS point_no,
               sum(p) OVER w AS tp, sum(n) OVER w AS fp,
               sum(p) OVER g AS pos, sum(n) OVER g AS neg, count(*) OVER g AS k
        FROM cells
        WINDOW w AS (PARTITION BY scorer, machine_id ORDER BY score DESC ROWS UNBOUNDED PRECEDING),
               g AS (PARTITION BY scorer, machine_id)),
roc AS (SELECT scorer, machine_id, 0 AS point_no, 0.0 AS fpr, 0.0 AS tpr FROM cnt WHERE point_no = 1
        UNION ALL
        SELECT scorer, machine_id, point_no, CASE WHEN neg = 0 THEN 0.0 ELSE fp / neg END,
               CASE WHEN pos = 0 THEN 0.0 ELSE tp / pos END FROM cnt
        UNION ALL
        SELECT scorer, machine_id, k + 1, 1.0, 1.0 FROM cnt WHERE point_no = 1)"""

# ROC points per scorer and machine: (0,0), one point per distinct score, (1,1).
ROC_CURVE_BY_MACHINE_SQL = LABELED_OUTPUTS_CTE + _MACHINE_CURVES + """
SELECT scorer, machine_id, CAST(point_no AS BIGINT) AS point_no, fpr, tpr FROM roc
"""

# PR points per scorer and machine: (0, precision at the highest score), then one per distinct score.
PR_CURVE_BY_MACHINE_SQL = LABELED_OUTPUTS_CTE + _MACHINE_CURVES + """,
prc AS (SELECT scorer, machine_id, 0 AS point_no, 0.0 AS recall, tp / (tp + fp) AS precision
        FROM cnt WHERE point_no = 1
        UNION ALL
        SELECT scorer, machine_id, point_no, CASE WHEN pos = 0 THEN 0.0 ELSE tp / pos END,
               tp / (tp + fp) FROM cnt)
SELECT scorer, machine_id, CAST(point_no AS BIGINT) AS point_no, recall, precision FROM prc
"""

ROC_AREA_BY_MACHINE_SQL = LABELED_OUTPUTS_CTE + _MACHINE_CURVES + """,
area AS (SELECT scorer, machine_id, sum(seg) AS area_under_roc FROM (
           SELECT scorer, machine_id, (fpr - lag(fpr) OVER w) * (tpr + lag(tpr) OVER w) / 2 AS seg
           FROM roc WINDOW w AS (PARTITION BY scorer, machine_id ORDER BY point_no))
         GROUP BY scorer, machine_id),
tot AS (SELECT scorer, machine_id, count(*) FILTER (WHERE label = 1) AS n_pos,
               count(*) FILTER (WHERE label = 0) AS n_neg FROM sc GROUP BY scorer, machine_id)
SELECT scorer, machine_id, CAST(n_pos AS BIGINT) AS n_pos, CAST(n_neg AS BIGINT) AS n_neg, area_under_roc
FROM tot JOIN area USING (scorer, machine_id)
"""

BEST_F1_THRESHOLD_SQL = LABELED_OUTPUTS_CTE + _COUNTS + """,
m AS (SELECT scorer, threshold, tp / (tp + fp) AS precision,
             CASE WHEN pos = 0 THEN 0.0 ELSE tp / pos END AS recall FROM cnt),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                     ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m)
SELECT scorer, threshold, precision, recall, f1 FROM f
QUALIFY row_number() OVER (PARTITION BY scorer ORDER BY f1 DESC, threshold DESC) = 1
"""

EVALUATE_LOGGED_SCORES_SQL = LABELED_OUTPUTS_CTE + _COUNTS + _CURVES + """,
s AS (SELECT scorer, count(*) AS n_scored, count(*) FILTER (WHERE label = 1) AS n_pos,
             count(*) FILTER (WHERE label = 0) AS n_neg FROM sc GROUP BY scorer),
p AS (SELECT scorer, count(*) AS n_predicted,
             avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy FROM pr GROUP BY scorer)
SELECT scorer, CAST(coalesce(n_scored, 0) AS BIGINT) AS n_scored, CAST(coalesce(n_pos, 0) AS BIGINT) AS n_pos,
       CAST(coalesce(n_neg, 0) AS BIGINT) AS n_neg, area_under_roc, area_under_pr,
       CAST(coalesce(n_predicted, 0) AS BIGINT) AS n_predicted, accuracy
FROM s JOIN roc_area USING (scorer) JOIN pr_area USING (scorer) FULL JOIN p USING (scorer)
"""

TEST_ERROR_SQL = LABELED_OUTPUTS_CTE + """
SELECT scorer, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE prediction <> label) AS BIGINT) AS n_wrong,
       count(*) FILTER (WHERE prediction <> label) / count(*) AS test_error
FROM pr GROUP BY scorer
"""

MISCLASSIFIED_ROWS_SQL = LABELED_OUTPUTS_CTE + """
SELECT score_id, reading_id, scorer, score, label, prediction FROM pr WHERE prediction <> label
"""

CLASS_LABELS_SQL = LABELED_OUTPUTS_CTE + """
SELECT scorer, label, CAST(count(*) AS BIGINT) AS n FROM pr GROUP BY scorer, label
"""

_CLASS_CELLS = """,
L AS (SELECT DISTINCT {g}, label FROM pr),
grid AS (SELECT {ga}, a.label AS label, b.label AS prediction FROM L a JOIN L b USING ({g})),
obs AS (SELECT {g}, label, prediction, count(*) AS n FROM pr GROUP BY {g}, label, prediction),
conf AS (SELECT {gg}, grid.label, grid.prediction, coalesce(obs.n, 0) AS n
         FROM grid LEFT JOIN obs USING ({g}, label, prediction)),
ov AS (SELECT {g}, count(*) AS n_rows,
              avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy FROM pr GROUP BY {g}),
tl AS (SELECT {g}, label, count(*) AS true_n, count(*) FILTER (WHERE prediction = label) AS tp
       FROM pr GROUP BY {g}, label),
pl AS (SELECT {g}, prediction AS label, count(*) AS pred_n FROM pr GROUP BY {g}, prediction),
pc0 AS (SELECT {g}, label, CASE WHEN coalesce(pred_n, 0) = 0 THEN 0.0 ELSE tp / pred_n END AS precision,
               tp / true_n AS recall FROM tl LEFT JOIN pl USING ({g}, label)),
pc AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                      ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM pc0),
rep AS (SELECT {g}, 'confusion' AS metric, label, prediction, CAST(n AS DOUBLE) AS value FROM conf
        UNION ALL SELECT {g}, 'accuracy', NULL, NULL, accuracy FROM ov
        UNION ALL SELECT {g}, 'overall_precision', NULL, NULL, accuracy FROM ov
        UNION ALL SELECT {g}, 'overall_recall', NULL, NULL, accuracy FROM ov
        UNION ALL SELECT {g}, 'precision', label, NULL, precision FROM pc
        UNION ALL SELECT {g}, 'recall', label, NULL, recall FROM pc
        UNION ALL SELECT {g}, 'f1', label, NULL, f1 FROM pc)
"""


def _class_cells(groups: str) -> str:
    cols = [c.strip() for c in groups.split(",")]
    return _CLASS_CELLS.format(g=groups, ga=", ".join(cols), gg=", ".join(f"grid.{c}" for c in cols))


CONFUSION_MATRIX_SQL = LABELED_OUTPUTS_CTE + _class_cells("scorer") + """
SELECT scorer, label, prediction, CAST(n AS BIGINT) AS n FROM conf
"""

OVERALL_METRICS_SQL = LABELED_OUTPUTS_CTE + _class_cells("scorer") + """
SELECT scorer, CAST(n_rows AS BIGINT) AS n_rows, accuracy, accuracy AS overall_precision,
       accuracy AS overall_recall FROM ov
"""

CLASS_METRICS_SQL = LABELED_OUTPUTS_CTE + _class_cells("scorer") + """
SELECT scorer, label, precision, recall, f1 FROM pc
"""

CLASS_REPORT_SQL = LABELED_OUTPUTS_CTE + _class_cells("scorer") + """
SELECT scorer, metric, CAST(label AS DOUBLE) AS label, CAST(prediction AS DOUBLE) AS prediction, value FROM rep
"""

BINARY_REPORT_SQL = LABELED_OUTPUTS_CTE + _class_cells("scorer") + """,
sc_list AS (SELECT DISTINCT scorer FROM pr),
extra AS (SELECT s.scorer, 'precision_1' AS metric, (SELECT precision FROM pc WHERE pc.scorer = s.scorer AND label = 1) AS value FROM sc_list s
          UNION ALL SELECT s.scorer, 'recall_0', (SELECT recall FROM pc WHERE pc.scorer = s.scorer AND label = 0) FROM sc_list s
          UNION ALL SELECT s.scorer, 'recall_1', (SELECT recall FROM pc WHERE pc.scorer = s.scorer AND label = 1) FROM sc_list s)
SELECT scorer, metric, CAST(label AS DOUBLE) AS label, CAST(prediction AS DOUBLE) AS prediction, value FROM rep
UNION ALL
SELECT scorer, metric, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), value FROM extra
"""

CLASS_REPORT_BY_MACHINE_SQL = LABELED_OUTPUTS_CTE + _class_cells("scorer, machine_id") + """
SELECT scorer, machine_id, metric, CAST(label AS DOUBLE) AS label, CAST(prediction AS DOUBLE) AS prediction,
       value FROM rep
"""

ERROR_RATE_BY_SITE_SQL = LABELED_OUTPUTS_CTE + """,
ms AS (SELECT machine_id, lower(regexp_replace(site, '^\\s+|\\s+$', '', 'g')) AS site FROM machines)
SELECT scorer, ms.site, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE prediction <> label) AS BIGINT) AS n_wrong,
       count(*) FILTER (WHERE prediction <> label) / count(*) AS error_rate
FROM pr LEFT JOIN ms USING (machine_id) GROUP BY scorer, ms.site
"""

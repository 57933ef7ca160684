"""Reference SQL (DuckDB dialect) for the closed-form model jobs: naive Bayes fits,
predictions and reports, and stored linear models.  Written independently of the
DataFrame plans; each constant computes the job of the same name.
"""

from tripwire.plans.export_sql import PARSED_LINES_CTE
from tripwire.plans.scorer_sql import CURRENT_READINGS_CTE, LABELED_OUTPUTS_CTE, _class_cells

# Examples fit for naive Bayes: finite, non-negative features of one file group.
_NB_EXAMPLES = """,
nb AS (SELECT * FROM keyed
       WHERE starts_with(file_name, 'all_machines_balanced/')
         AND list_bool_and(list_transform(features, lambda x: NOT isnan(x) AND NOT isinf(x) AND x >= 0))),
tr AS (SELECT * FROM nb WHERE u < 0.7),
te AS (SELECT * FROM nb WHERE u >= 0.7)
"""


def _nb_model(train: str) -> str:
    return f""",
st AS (SELECT label, count(*) AS n_c, sum(features[1]) AS s1, sum(features[2]) AS s2,
              sum(features[3]) AS s3, sum(features[4]) AS s4, sum(features[5]) AS s5
       FROM {train} GROUP BY label),
kk AS (SELECT count(*) AS k, sum(n_c) AS n FROM st),
model AS (SELECT label, ln((n_c + 1) / (n + k)) AS log_prior,
                 [ln((s1 + 1) / (s1 + s2 + s3 + s4 + s5 + 5)), ln((s2 + 1) / (s1 + s2 + s3 + s4 + s5 + 5)),
                  ln((s3 + 1) / (s1 + s2 + s3 + s4 + s5 + 5)), ln((s4 + 1) / (s1 + s2 + s3 + s4 + s5 + 5)),
                  ln((s5 + 1) / (s1 + s2 + s3 + s4 + s5 + 5))] AS theta,
                 n_c FROM st, kk)
"""


def _nb_predict(test: str) -> str:
    return f""",
scored AS (SELECT t.line_id, t.label, m.label AS cls,
                  m.log_prior + (t.features[1] * m.theta[1] + t.features[2] * m.theta[2]
                    + t.features[3] * m.theta[3] + t.features[4] * m.theta[4]
                    + t.features[5] * m.theta[5]) AS s
           FROM {test} t, model m),
preds AS (SELECT line_id, label, cls AS prediction FROM scored
          QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY s DESC, cls ASC) = 1)
"""


_REPORT = _class_cells("g") + """
SELECT metric, CAST(label AS DOUBLE) AS label, CAST(prediction AS DOUBLE) AS prediction, value FROM rep
"""

FIT_NAIVE_BAYES_SQL = PARSED_LINES_CTE + _NB_EXAMPLES + _nb_model("tr") + """
SELECT label, log_prior, theta AS log_likelihood, CAST(n_c AS BIGINT) AS n_rows FROM model
"""

PREDICT_NAIVE_BAYES_SQL = PARSED_LINES_CTE + _NB_EXAMPLES + _nb_model("tr") + _nb_predict("te") + """
SELECT line_id, label, prediction FROM preds
"""

NAIVE_BAYES_EXPERIMENT_SQL = (
    PARSED_LINES_CTE + _NB_EXAMPLES + _nb_model("tr") + _nb_predict("te")
    + ", pr AS (SELECT 1 AS g, label, prediction FROM preds)" + _REPORT
)

EXTERNAL_TEST_EVALUATION_SQL = PARSED_LINES_CTE + """,
fin AS (SELECT * FROM loaded
        WHERE list_bool_and(list_transform(features, lambda x: NOT isnan(x) AND NOT isinf(x) AND x >= 0))),
tr AS (SELECT * FROM fin WHERE starts_with(file_name, 'all_machines_balanced/')),
te AS (SELECT * FROM fin WHERE starts_with(file_name, 'holdout_2026q3/'))
""" + _nb_model("tr") + _nb_predict("te") + ", pr AS (SELECT 1 AS g, label, prediction FROM preds)" + _REPORT

NAIVE_BAYES_ON_READINGS_SQL = CURRENT_READINGS_CTE + """,
ex AS (SELECT reading_id AS line_id, [temperature, vibration, pressure, speed, current] AS features, label,
              CAST(('0x' || substr(md5('11:' || reading_id), 1, 8)) AS BIGINT) / 4294967296.0 AS u
       FROM cur WHERE label IN (0, 1)
         AND list_bool_and(list_transform([temperature, vibration, pressure, speed, current],
                           lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x) AND x >= 0))),
tr AS (SELECT * FROM ex WHERE u < 0.7),
te AS (SELECT * FROM ex WHERE u >= 0.7)
""" + _nb_model("tr") + _nb_predict("te") + ", pr AS (SELECT 1 AS g, label, prediction FROM preds)" + _REPORT


def _stored_score(model_filter: str) -> str:
    return f""",
m AS (SELECT * FROM stored_models WHERE {model_filter}),
sc0 AS (SELECT c.reading_id, c.machine_id, c.received_at, m.model_id, m.family, m.threshold,
               m.intercept + c.temperature * m.weights[1] + c.vibration * m.weights[2]
                 + c.pressure * m.weights[3] + c.speed * m.weights[4] + c.current * m.weights[5] AS margin
        FROM SRC c, m),
sc1 AS (SELECT *, CASE WHEN family = 'svm' THEN margin ELSE 1 / (1 + exp(-margin)) END AS score FROM sc0),
sc2 AS (SELECT *, CASE WHEN threshold IS NULL OR score IS NULL THEN NULL WHEN isnan(score) THEN CAST(0 AS DOUBLE)
                       WHEN score > threshold THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS prediction FROM sc1)
"""


SCORE_WITH_STORED_MODEL_SQL = LABELED_OUTPUTS_CTE + _stored_score("model_id = 102").replace(
    "SRC", "cur") + """
SELECT reading_id, machine_id, score, prediction FROM sc2
"""

SVM_MARGINS_SQL = LABELED_OUTPUTS_CTE + _stored_score(
    "family = 'svm' AND len(weights) = 5").replace("SRC", "cur") + """
SELECT reading_id, model_id, margin FROM sc2
"""

STREAM_SCORE_READINGS_SQL = LABELED_OUTPUTS_CTE + _stored_score("model_id = 102").replace(
    "SRC", "dr") + """
SELECT reading_id, received_at, score, prediction FROM sc2
"""

UPSERT_CURRENT_READINGS_SQL = LABELED_OUTPUTS_CTE + """
SELECT reading_id, machine_id, read_at, received_at, temperature, vibration, pressure, speed, current,
       label, status_text FROM cur
"""

STREAM_INGEST_READINGS_SQL = LABELED_OUTPUTS_CTE + """
SELECT reading_id, machine_id, read_at, received_at,
       [temperature, vibration, pressure, speed, current] AS features, label, status_text FROM dr
"""

STREAM_CONFUSION_CELLS_SQL = LABELED_OUTPUTS_CTE + """
SELECT scorer, label, prediction, CAST(count(*) AS BIGINT) AS n FROM pr GROUP BY scorer, label, prediction
"""

"""Scorer reports against independent SQL over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from tripwire.plans import scorer_jobs as sj
from tripwire.plans import scorer_sql as sq

CHECKED = [
    ("threshold_counts", sq.THRESHOLD_COUNTS_SQL),
    ("threshold_metrics", sq.THRESHOLD_METRICS_SQL),
    ("pr_curve", sq.PR_CURVE_SQL),
    ("roc_curve", sq.ROC_CURVE_SQL),
    ("curve_areas", sq.CURVE_AREAS_SQL),
    ("roc_area_by_machine", sq.ROC_AREA_BY_MACHINE_SQL),
    ("roc_curve_by_machine", sq.ROC_CURVE_BY_MACHINE_SQL),
    ("pr_curve_by_machine", sq.PR_CURVE_BY_MACHINE_SQL),
    ("best_f1_threshold", sq.BEST_F1_THRESHOLD_SQL),
    ("evaluate_logged_scores", sq.EVALUATE_LOGGED_SCORES_SQL),
    ("test_error", sq.TEST_ERROR_SQL),
    ("misclassified_rows", sq.MISCLASSIFIED_ROWS_SQL),
    ("class_labels", sq.CLASS_LABELS_SQL),
    ("confusion_matrix", sq.CONFUSION_MATRIX_SQL),
    ("overall_metrics", sq.OVERALL_METRICS_SQL),
    ("class_metrics", sq.CLASS_METRICS_SQL),
    ("class_report", sq.CLASS_REPORT_SQL),
    ("binary_report", sq.BINARY_REPORT_SQL),
    ("class_report_by_machine", sq.CLASS_REPORT_BY_MACHINE_SQL),
    ("error_rate_by_site", sq.ERROR_RATE_BY_SITE_SQL),
]


@pytest.mark.parametrize("name,sql", CHECKED, ids=[c[0] for c in CHECKED])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale, name, sql):
    tables_dir = data_dir(scale)
    got = getattr(sj, name)(spark, tables_dir)
    want = duck(tables_dir).sql(sql)
    assert got.columns == list(want.columns)
    assert_same_rows(got.collect(), want.fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_roc_area_within_bound(spark, scale):
    tables_dir = data_dir(scale)
    exact = {r["scorer"]: r for r in sj.curve_areas(spark, tables_dir).collect()}
    counts = {r["scorer"]: (r["n_pos"], r["n_neg"]) for r in sj.evaluate_logged_scores(spark, tables_dir).collect()}
    for r in sj.roc_area_approx(spark, tables_dir).collect():
        pos, neg = counts[r["scorer"]]
        assert r["n_rows"] == pos + neg
        bound = -(-r["n_rows"] // 1000) / (2 * max(pos, neg))
        assert abs(r["area_under_roc"] - exact[r["scorer"]]["area_under_roc"]) <= bound + 1e-12


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_quantiles_within_rank_bound(spark, scale):
    import math

    tables_dir = data_dir(scale)
    scores = duck(tables_dir).sql(
        "SELECT scorer, list(score ORDER BY score) AS s FROM "
        "(SELECT * FROM scorer_outputs QUALIFY row_number() OVER (PARTITION BY score_id) = 1) "
        "WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY scorer"
    ).fetchall()
    by_scorer = {name: s for name, s in scores}
    got = sj.score_quantiles_approx(spark, tables_dir).orderBy("scorer", "q").collect()
    last = {}
    for r in got:
        s = by_scorer[r["scorer"]]
        n = len(s)
        target = math.ceil(r["q"] * n)
        ranks = [i + 1 for i, v in enumerate(s) if v == r["value"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.001 * n
        assert r["value"] >= last.get(r["scorer"], -math.inf)
        last[r["scorer"]] = r["value"]

"""Laws of the experiment jobs on the sf0.01 tables."""

from __future__ import annotations

import hashlib
import math
from dataclasses import replace
from operator import mul

import pytest
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.linalg import Vectors

from tests.conftest import data_dir
from tripwire.plans import experiments as ex
from tripwire.plans import model_jobs as mj
from tripwire.sources.tables import SENSOR_COLUMNS


def _report(df):
    return {(r["metric"], r["label"], r["prediction"]): r["value"] for r in df.collect()}


def test_tree_rules_cover_the_test_rows(spark):
    rules = mj.tree_rules(spark, data_dir("sf0.01")).collect()
    assert len({r["leaf_id"] for r in rules}) == len(rules)
    assert all(r["n_wrong"] <= r["n_test"] for r in rules)
    nodes = mj.fit_tree(spark, data_dir("sf0.01")).collect()
    leaves = [n for n in nodes if n["feature"] is None]
    assert len(leaves) == len(rules)
    assert max(n["depth"] for n in nodes) <= 5
    assert len(nodes) == 2 * len(leaves) - 1


def test_forest_votes_and_shapes(spark):
    votes = mj.predict_forest_vote(spark, data_dir("sf0.01")).collect()
    assert all(0 <= r["votes_1"] <= 50 for r in votes)
    assert all(r["prediction"] == (1.0 if r["votes_1"] > 25 else 0.0) for r in votes)
    shapes = mj.fit_forest(spark, data_dir("sf0.01")).collect()
    assert sorted(r["tree_id"] for r in shapes) == list(range(50))
    assert all(r["depth"] <= 5 and r["n_nodes"] == 2 * r["n_leaves"] - 1 for r in shapes)


def test_boosted_tree_weights(spark):
    rows = mj.fit_boosted_trees(spark, data_dir("sf0.01")).orderBy("tree_id").collect()
    assert [r["weight"] for r in rows] == [1.0, 0.1, 0.1]
    assert all(r["depth"] <= 5 for r in rows)


def test_svm_experiment_matches_the_fit(spark):
    summary = mj.svm_experiment_100(spark, data_dir("sf0.01")).collect()[0]
    fit = mj.fit_svm(spark, data_dir("sf0.01")).orderBy("feature_index").collect()
    # Both runs follow the same trajectory; only the order of partial sums differs.
    assert list(summary["weights"]) == pytest.approx([r["weight"] for r in fit], rel=1e-9)
    assert summary["iterations"] == fit[0]["iterations"]
    assert 0.0 <= summary["area_under_roc"] <= 1.0 and 0.0 <= summary["area_under_pr"] <= 1.0


def test_compare_model_families(spark):
    rows = mj.compare_model_families(spark, data_dir("sf0.01")).collect()
    assert sorted(r["family"] for r in rows) == sorted(
        ["logistic", "svm", "naive_bayes", "tree", "forest", "boosted_trees", "perceptron"])
    assert len({(r["n_train"], r["n_test"]) for r in rows}) == 1
    nb = _report(mj.naive_bayes_experiment(spark, data_dir("sf0.01")))
    nb_row = next(r for r in rows if r["family"] == "naive_bayes")
    assert nb_row["accuracy"] == pytest.approx(nb[("accuracy", None, None)])


def test_one_svm_fit_serves_several_caps(spark, tmp_path):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/reading_lines.parquet")
    preset = ex.PRESETS["svm_100"]
    shared = ex.svm_experiment_at_caps(spark, lines, preset, [10, 30], f"{tmp_path}/shared")
    assert shared.columns[0] == "cap" and shared.count() == 2
    assert spark.read.parquet(f"{tmp_path}/shared/weight_trace").count() == 30
    for row in shared.collect():
        alone = ex.svm_experiment(spark, lines, replace(preset, params={"cap": row["cap"]}), f"{tmp_path}/alone").first()
        assert list(row["weights"]) == pytest.approx(list(alone["weights"]), rel=1e-9)
        assert tuple(row)[2:5] == tuple(alone)[1:4]
        assert tuple(row)[5:] == pytest.approx(tuple(alone)[4:])


def test_stored_copies_score_like_the_fitted_models(spark):
    tiny = data_dir("sf0.001")
    weights = [r["weight"] for r in mj.fit_svm(spark, tiny).orderBy("feature_index").collect()]
    coefficients = [r["coefficient"] for r in mj.fit_logistic(spark, tiny).orderBy("feature_index").collect()]
    sensors = spark.read.parquet(f"{tiny}/readings.parquet").select("reading_id", "received_at", *SENSOR_COLUMNS)
    latest = {r["reading_id"]: r for r in sensors.orderBy("received_at").collect()}
    rows = mj.store_fitted_linear_models(spark, tiny).collect()
    assert len(rows) == len({r["reading_id"] for r in rows}) > 1000
    for r in rows:
        x = [latest[r["reading_id"]][c] for c in SENSOR_COLUMNS]
        if None in x:
            assert r["svm_score"] is r["logistic_score"] is r["logistic_prediction"] is None
        elif any(map(math.isnan, x)):
            assert math.isnan(r["svm_score"]) and math.isnan(r["logistic_score"]) and r["logistic_prediction"] == 0.0
        else:
            assert r["svm_score"] == pytest.approx(sum(map(mul, weights, x)), rel=1e-6, abs=1e-6)
            z = sum(map(mul, coefficients, x))
            assert r["logistic_score"] == pytest.approx(1 / (1 + math.exp(-max(min(z, 700), -700))), abs=1e-6)


@pytest.mark.parametrize("name", ["logistic", "boosted_trees"])
def test_reports_equal_a_direct_fit(spark, name):
    tiny, preset = data_dir("sf0.001"), ex.PRESETS[name]
    learner = {
        "logistic": LogisticRegression(fitIntercept=False, maxIter=100, tol=1e-6),
        "boosted_trees": GBTClassifier(maxIter=3, maxDepth=5, stepSize=0.1, seed=0),
    }[name]
    parts = {True: [], False: []}
    for r in mj.model_examples(spark, tiny, preset.file_prefix).collect():
        u = int(hashlib.md5(f"11:{r['line_id']}".encode()).hexdigest()[:8], 16) / 2**32
        parts[u < preset.train_share].append((Vectors.dense(r["features"]), r["label"]))
    train, test = (spark.createDataFrame(parts[side], ["features", "label"]) for side in (True, False))
    judged = learner.fit(train).transform(test).groupBy("label", "prediction").count().collect()
    report = _report(getattr(mj, f"{name}_experiment")(spark, tiny))
    cells = {k[1:]: v for k, v in report.items() if k[0] == "confusion" and v}
    assert cells == {(r["label"], r["prediction"]): r["count"] for r in judged}

"""Learners, scoring and stateful jobs against brute force and Spark's own learners."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripwire.operators import estimators as est
from tripwire.operators import linear_models as lm
from tripwire.operators import svm, trees
from tripwire.operators.forests import bin_limits, binned_counts, fit_forest
from tripwire.operators.naive_bayes import NaiveBayesModel, fit_naive_bayes
from tripwire.operators.svm import fit_svm
from tripwire.plans.experiments import tree_rule_table


def noisy_rows(n=600, seed=0):
    g = np.random.default_rng(seed)
    x = g.random((n, 5))
    y = (x[:, 0] + g.normal(0, 0.7, n) > 0.5).astype(float)
    return x, y


def frame(spark, x, y):
    rows = [(i, [float(v) for v in xi], float(yi)) for i, (xi, yi) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "line_id long, features array<double>, label double")


def svm_brute_force(x, y, cap, step=1.0, reg=0.01, tol=0.001):
    s = 2 * y - 1
    w = np.zeros(x.shape[1])
    t = 0
    while t < cap:
        t += 1
        hinge = s * (x @ w) < 1
        g = (-(s[hinge])[:, None] * x[hinge]).sum(axis=0) / len(y)
        eta = step / math.sqrt(t)
        new = w * (1 - reg * eta) - eta * g
        diff = np.linalg.norm(new - w)
        w = new
        if t > 1 and diff < tol * max(np.linalg.norm(new), 1.0):
            break
    return w, t


@pytest.mark.parametrize("cap", [100, 1000])
def test_svm_matches_brute_force(spark, cap):
    x, y = noisy_rows(300)
    fit = fit_svm(frame(spark, x, y), cap=cap)
    w, t = svm_brute_force(x, y, cap)
    assert fit.iterations == t
    assert fit.weights == pytest.approx(list(w), rel=1e-9, abs=1e-12)
    assert len(fit.trace) == t and fit.trace[-1][1] == fit.weights


def test_svm_iterations_share_one_job_unless_rows_are_many(spark):
    x, y = noisy_rows(300)
    rows, tracker = frame(spark, x, y), spark.sparkContext.statusTracker()
    fits, jobs = [], []
    for limit in (300, 299):
        spark.sparkContext.setJobGroup(f"svm-{limit}", "")
        fits.append(fit_svm(rows, cap=50, rows_in_one_task=limit))
        jobs.append(len(tracker.getJobIdsForGroup(f"svm-{limit}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] < 10 and fits[0].iterations == fits[1].iterations == 50
    for one, many in zip(fits[0].trace, fits[1].trace):
        assert one[1] == pytest.approx(many[1], rel=1e-9, abs=1e-12) and one[3] == many[3]


@pytest.mark.parametrize("held", [0, 100, 1000])
def test_svm_reads_only_rows_near_the_margin(spark, monkeypatch, held):
    monkeypatch.setattr(svm, "ROWS_PER_CHUNK", 5)
    monkeypatch.setattr(svm, "MOST_HELD", held)
    x, y = noisy_rows(400)
    x[7, 2] = np.nan  # made up: a row without a margin
    rows, tracker = frame(spark, x, y), spark.sparkContext.statusTracker()
    one = fit_svm(rows, cap=150)
    spark.sparkContext.setJobGroup(f"svm-held-{held}", "")
    many = fit_svm(rows, cap=150, rows_in_one_task=0)
    jobs = len(tracker.getJobIdsForGroup(f"svm-held-{held}"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert held < 1000 or jobs < 100
    assert one.iterations == many.iterations and one.n_rows == many.n_rows == 400
    for a, b in zip(one.trace, many.trace):
        assert a[1] == pytest.approx(b[1], rel=1e-9, abs=1e-12) and a[3] == b[3]


def test_svm_without_a_complete_row(spark):
    x, y = np.full((3, 5), np.nan), np.array([0.0, 1.0, 1.0])
    assert fit_svm(frame(spark, x, y), cap=3, rows_in_one_task=0).weights == [0.0] * 5


def test_svm_matches_legacy_trainer(spark):
    from pyspark.mllib.classification import SVMWithSGD
    from pyspark.mllib.regression import LabeledPoint

    x, y = noisy_rows(200, seed=3)
    points = spark.sparkContext.parallelize(
        [LabeledPoint(float(b), [float(v) for v in a]) for a, b in zip(x, y)], 1
    )
    legacy = SVMWithSGD.train(points, iterations=100, step=1.0, regParam=0.01, miniBatchFraction=1.0)
    ours = fit_svm(frame(spark, x, y), cap=100)
    assert ours.weights == pytest.approx(list(legacy.weights), rel=1e-6, abs=1e-9)


def test_naive_bayes_matches_spark_ml(spark):
    from pyspark.ml.classification import NaiveBayes

    x, y = noisy_rows(400, seed=1)
    df = frame(spark, x, y)
    ours = fit_naive_bayes(df)
    ml = NaiveBayes(smoothing=1.0, modelType="multinomial", featuresCol=est.VECTOR).fit(est.with_vector(df))
    assert ours.log_prior == pytest.approx(list(ml.pi), rel=1e-9)
    assert np.allclose(np.array(ours.log_likelihood), ml.theta.toArray(), rtol=1e-9)
    a = {r["line_id"]: r["prediction"] for r in ours.transform(df).collect()}
    b = {r["line_id"]: r["prediction"] for r in ml.transform(est.with_vector(df)).collect()}
    assert a == b


def test_naive_bayes_save_and_load(spark):
    x, y = noisy_rows(100, seed=2)
    df = frame(spark, x, y)
    model = fit_naive_bayes(df)
    path = os.path.join(tempfile.mkdtemp(prefix="nb-"), "model")
    model.save(spark, path)
    loaded = NaiveBayesModel.load(spark, path)
    assert loaded == model
    assert ours_predictions(model, df) == ours_predictions(loaded, df)


def ours_predictions(model, df):
    return sorted((r["line_id"], r["prediction"]) for r in model.transform(df).collect())


def test_forest_vote_counts_every_tree(spark):
    x, y = noisy_rows(600)
    tx, _ = noisy_rows(120, seed=9)
    train, test = frame(spark, x, y), frame(spark, tx, np.zeros(len(tx)))
    model = est.random_forest(num_trees=15).fit(est.with_vector(train))
    path = os.path.join(tempfile.mkdtemp(prefix="rf-"), "forest")
    model.write().overwrite().save(path)
    forest = trees.saved_ensemble_nodes(spark, path)
    voted = {r["line_id"]: (r["votes_1"], r["prediction"])
             for r in trees.with_votes(test, model, forest).collect()}
    per_tree = np.zeros(len(tx))
    for t in model.trees:
        t_pred = t.transform(est.with_vector(test)).select("line_id", "prediction").collect()
        for r in t_pred:
            per_tree[r["line_id"]] += r["prediction"]
    for i in range(len(tx)):
        votes, pred = voted[i]
        assert votes == per_tree[i]
        assert pred == (1.0 if votes * 2 > 15 else 0.0)


def test_forest_grows_from_counts_of_equal_rows(spark, tmp_path):
    x, y = noisy_rows(600)
    once = frame(spark, x, y)
    many = once.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(50)))).drop("copy")
    # Fifty copies of every row are no more work for the trees, yet all of them count.
    cuts = bin_limits(many, 32)
    assert binned_counts(many, cuts).count() == binned_counts(once, cuts).count()
    model = fit_forest(est.random_forest(num_trees=15), many, f"{tmp_path}/forest")
    sizes = [nodes[0].n_rows for nodes in trees.saved_ensemble_nodes(spark, f"{tmp_path}/forest").values()]
    assert len(set(sizes)) > 1 and all(abs(n - 30_000) < 6 * 30_000**0.5 for n in sizes)
    spark_model = est.random_forest(num_trees=15).fit(est.with_vector(many))
    right, wanted = (est.predict(m, once, ["label"]).where("prediction = label").count() for m in (model, spark_model))
    assert abs(right - wanted) < 30


def test_tree_routing_matches_model(spark):
    x, y = noisy_rows(500, seed=4)
    df = frame(spark, x, y)
    model = est.decision_tree().fit(est.with_vector(df))
    path = os.path.join(tempfile.mkdtemp(prefix="tree-"), "tree")
    model.write().overwrite().save(path)
    nodes = trees.saved_tree_nodes(spark, path)
    ours = df.select("line_id", trees.prediction_expression(nodes, F.col("features")).alias("p"))
    theirs = model.transform(est.with_vector(df)).select("line_id", "prediction")
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, theirs.collect()))
    rules = tree_rule_table(spark, nodes, df).collect()
    assert sum(r["n_test"] for r in rules) == 500
    leaves = [n for n in trees.node_rows(nodes) if n[3] is None]
    assert sum(n[8] for n in leaves) == 500 and len(rules) == len(leaves)


def test_logistic_reaches_the_optimum(spark):
    x, y = noisy_rows(500, seed=6)
    model = est.logistic().fit(est.with_vector(frame(spark, x, y)))
    w = np.array(model.coefficients)
    p = 1 / (1 + np.exp(-(x @ w)))
    grad = x.T @ (y - p)
    assert np.abs(grad).max() < 1e-3 * len(y)


def test_stored_model_rules(spark):
    models = spark.createDataFrame(
        [(1, "svm", [1.0, 1.0, 1.0, 1.0, 1.0], 0.0, 0.0), (2, "svm", [1.0, 1.0, 1.0, 1.0], 0.0, None),
         (3, "logistic", [0.0, 0.0, 0.0, 0.0, 1.0], -1.0, 0.5)],
        "model_id long, family string, weights array<double>, intercept double, threshold double",
    )
    with pytest.raises(ValueError):
        lm.load_stored_model(models, 2)
    readings = spark.createDataFrame(
        [(1, 1.0, 1.0, 1.0, 1.0, 1.0), (2, None, 1.0, 1.0, 1.0, 1.0), (3, math.nan, 1.0, 1.0, 1.0, 1.0)],
        "reading_id long, temperature double, vibration double, pressure double, speed double, current double",
    )
    svm = {r["reading_id"]: r for r in lm.score(readings, lm.load_stored_model(models, 1)).collect()}
    assert svm[1]["score"] == 5.0 and svm[1]["prediction"] == 1.0
    assert svm[2]["score"] is None and svm[2]["prediction"] is None
    assert math.isnan(svm[3]["score"]) and svm[3]["prediction"] == 0.0
    logit = {r["reading_id"]: r for r in lm.score(readings, lm.load_stored_model(models, 3)).collect()}
    assert logit[1]["score"] == pytest.approx(0.5) and logit[1]["prediction"] == 0.0
    margins = lm.margins_all(readings, models).collect()
    assert sorted({r["model_id"] for r in margins}) == [1]


def test_svm_fit_at_a_smaller_cap_and_session_settings(spark):
    x, y = noisy_rows(300)
    rows, before = frame(spark, x, y), spark.conf.get("spark.sql.adaptive.enabled")
    long, short = fit_svm(rows, cap=60), fit_svm(rows, cap=20)
    assert long.at(20).iterations == short.iterations
    assert long.at(20).weights == pytest.approx(short.weights, rel=1e-9)
    assert long.at(100).weights == long.weights
    assert spark.conf.get("spark.sql.adaptive.enabled") == before


def test_evaluate_models_by_hand(spark):
    kinds = "model_id long, family string, weights array<double>, intercept double, threshold double"
    models = spark.createDataFrame(
        [(1, "svm", [1.0, 0.0, 0.0, 0.0, 0.0], 0.0, 2.5), (2, "logistic", [-1.0, 0.0, 0.0, 0.0, 0.0], 0.0, None),
         (3, "svm", [1.0, None, 0.0, 0.0, 0.0], 0.0, 0.0), (4, "logistic", [1.0, 0.0, 0.0, 0.0, 0.0], -9.0, 0.5)],
        kinds,
    )
    readings = spark.createDataFrame(
        [(v, 0.0, 0.0, 0.0, 0.0, y) for v, y in [(1.0, 0.0), (2.0, 1.0), (3.0, 0.0), (4.0, 1.0)]],
        "temperature double, vibration double, pressure double, speed double, current double, label double",
    )
    found = {r["model_id"]: tuple(r)[1:] for r in lm.evaluate_models(readings, models).collect()}
    assert set(found) == {1, 2, 4}
    assert found[1] == pytest.approx((4, 2, 0.75, 0.5 + (0.5 + 2 / 3) / 4, 0.5, 0.5, 0.5, 0.5))
    assert found[2][:3] == pytest.approx((4, 2, 0.25)) and found[2][4:] == (None,) * 4
    assert found[4][4:] == (0.5, 0.0, 1.0, 0.0)


@pytest.mark.parametrize("at_once", [300, 100_000])
def test_any_number_of_stored_models(spark, monkeypatch, at_once):
    monkeypatch.setattr(lm, "MODELS_AT_ONCE", at_once)
    n = 10_001 if at_once > 1_000 else 1_001
    models = spark.range(n).selectExpr(
        "id as model_id", "'svm' as family", "array(double(id), 0d, 0d, 0d, 1d) as weights", "0.5d as intercept", "0d as threshold"
    )
    kinds = "reading_id long, temperature double, vibration double, pressure double, speed double, current double, label double"
    readings = spark.createDataFrame([(1, 2.0, 0.0, 0.0, 0.0, 1.0, 1.0), (2, -1.0, 0.0, 0.0, 0.0, 0.0, 0.0)], kinds)
    margins = {(r["reading_id"], r["model_id"]): r["margin"] for r in lm.margins_all(readings, models).collect()}
    assert margins == {(r, m): x * m + y + 0.5 for r, x, y in [(1, 2.0, 1.0), (2, -1.0, 0.0)] for m in range(n)}
    judged = lm.evaluate_models(readings, models)
    assert judged.count() == n and judged.where("accuracy = 1 and area_under_roc = 1").count() == n - 1


def test_scores_of_a_task_are_limited(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(lm, "SCORES_A_TASK", 10)
    monkeypatch.setattr(
        lm.tc, "threshold_counts", lambda df, by, f=lm.tc.threshold_counts: seen.append(df.rdd.glom().map(len).collect()) or f(df, by)
    )
    models = spark.range(3).selectExpr(
        "id as model_id", "'svm' as family", "array(double(id), 0d, 0d, 0d, 0d) as weights", "0d as intercept", "0d as threshold"
    )
    x = "double(id) as temperature, 0d as vibration, 0d as pressure, 0d as speed, 0d as current, double(id >= 20) as label"
    examples = spark.range(0, 40, 1, 1).selectExpr(*x.split(", "))
    areas = {r["model_id"]: r["area_under_roc"] for r in lm.evaluate_models(examples, models).collect()}
    assert areas == pytest.approx({0: 0.5, 1: 1.0, 2: 1.0})
    assert sum(seen[0]) == 120 and max(seen[0]) <= 2 * 10


def test_models_without_examples(spark):
    kinds = "temperature double, vibration double, pressure double, speed double, current double, label double"
    models = spark.createDataFrame(
        [(1, "svm", [1.0] * 5, 0.0, 2.5), (2, "svm", [1.0] * 5, 0.0, None)],
        "model_id long, family string, weights array<double>, intercept double, threshold double",
    )
    found = sorted(tuple(r) for r in lm.evaluate_models(spark.createDataFrame([], kinds), models).collect())
    assert found == [(1, 0, 0, 0.0, 0.0, None, 0.0, None, None), (2, 0, 0, 0.0, 0.0, None, None, None, None)]

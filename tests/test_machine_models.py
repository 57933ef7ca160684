"""Logistic models of many groups against the best likelihood found by plain Newton steps."""

from __future__ import annotations

import numpy as np
import pytest

from tests.conftest import data_dir
from tripwire.operators import grouped_logistic as gl
from tripwire.plans import machine_models as mm
from tripwire.sources.tables import SENSOR_COLUMNS

KINDS = "machine_id long, " + ", ".join(f"{c} double" for c in SENSOR_COLUMNS) + ", label double"


def likelihood(weights, x, y):
    margin = x @ np.array(weights)
    return float(np.mean(y * margin - np.logaddexp(0, margin)))


def best_likelihood(x, y):
    scale = np.abs(x).max(axis=0) + 1e-9
    x, w = x / scale, np.zeros(x.shape[1])
    for _ in range(2_000):  # the majorised steps of a quarter of x'x never lose likelihood
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        w += np.linalg.pinv(x.T @ x / 4 + 1e-9 * np.eye(len(w))) @ (x.T @ (y - p))
    return likelihood(w, x, y)


@pytest.fixture(scope="module")
def groups():
    draw = np.random.default_rng(1)
    size = np.array([60.0, 0.3, 100.0, 1500.0, 9.0])
    made = {}
    for machine in range(12):
        x = np.abs(draw.normal(1, 0.3, (400, 5))) * size
        pull = x / size @ draw.normal(0, 2, 5)
        made[machine] = x, (pull + draw.logistic(size=400) > np.median(pull)).astype(float)
    x = made[0][0]
    made[20] = x, (x[:, 0] / 60 > x[:, 1] / 0.3).astype(float)  # separable
    made[21] = x, np.ones(400)
    made[22] = x[:3], np.array([1.0, 0.0, 1.0])  # fewer rows than weights
    made[23] = x * [1, 0, 1, 1, 0], made[0][1]  # two dead sensors
    made[24] = x[[0] * 10], np.array([1.0] * 7 + [0.0] * 3)  # one repeated row
    return made


@pytest.mark.parametrize("broadcast", [0, 1_000])
def test_every_group_reaches_the_best_likelihood(spark, groups, monkeypatch, broadcast):
    monkeypatch.setattr(gl, "MOST_BROADCAST", broadcast)
    rows = [(m, *map(float, r), float(label)) for m, (x, y) in groups.items() for r, label in zip(x, y)]
    found = gl.fit_logistic_by_group(spark.createDataFrame(rows, KINDS), "machine_id", SENSOR_COLUMNS).collect()
    assert sorted(r["machine_id"] for r in found) == sorted(groups)
    for r in found:
        x, y = groups[r["machine_id"]]
        best = 0 if r["machine_id"] in (20, 21) else best_likelihood(x, y)
        assert likelihood(r["weights"], x, y) >= best - 1e-4


def test_no_rows(spark):
    assert gl.fit_logistic_by_group(spark.createDataFrame([], KINDS), "machine_id", SENSOR_COLUMNS).count() == 0
    assert mm.compare_with_shared_model(spark.createDataFrame([], KINDS + ", train boolean")).count() == 0


def test_machines_beside_the_shared_model(spark, groups):
    rows = [(m, *map(float, r), float(label), i % 3 > 0) for m in (1, 2, 21) for i, (r, label) in enumerate(zip(*groups[m]))]
    rows += [(50, *rows[0][1:6], 1.0, False), (51, *rows[0][1:6], 1.0, True)]
    found = {r["machine_id"]: r for r in mm.compare_with_shared_model(spark.createDataFrame(rows, KINDS + ", train boolean")).collect()}
    for machine in (1, 2, 21):
        x, y = groups[machine]
        test = np.arange(400) % 3 == 0
        right = ((x @ np.array(found[machine]["weights"]) > 0) == y)[test].mean()
        assert found[machine]["own_accuracy"] == pytest.approx(right) and found[machine]["n_test"] == test.sum()
    assert found[50]["weights"] is None and found[50]["own_accuracy"] is None and found[50]["shared_accuracy"] in (0, 1)
    assert found[51]["weights"] and found[51]["own_accuracy"] is None and found[51]["shared_accuracy"] is None


def test_machines_of_the_readings_table(spark):
    found = mm.machine_models_against_shared(spark, data_dir("sf0.001")).collect()
    assert len({r["machine_id"] for r in found}) == len(found) > 50
    assert all((r["n_train"] > 0) == (r["weights"] is not None) for r in found)

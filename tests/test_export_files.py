"""Files written from export lines, and the perceptron jobs that read them."""

from __future__ import annotations

import math
import tempfile

import pytest

from tests.conftest import data_dir
from tripwire.plans import experiments as ex
from tripwire.plans import export_files as xf
from tripwire.sources import tables


@pytest.fixture(scope="module")
def lines(spark):
    return tables.table(spark, data_dir("sf0.001"), tables.READING_LINES)


def test_files_give_back_every_line(spark, lines):
    got = sorted(r["value"] for r in xf.scan_text_lines(spark, data_dir("sf0.001")).collect())
    assert got == sorted(r["value"].removesuffix("\r") for r in lines.collect())


def test_prepared_features_hold_no_null(spark, lines):
    rows = xf.prepare_csv_features(spark, data_dir("sf0.001")).collect()
    assert 0 < len(rows) < lines.count()
    assert all(len(r["features"]) == 5 and None not in r["features"] and r["label"] is not None for r in rows)


def test_perceptron_outputs(spark):
    weights = xf.fit_perceptron(spark, data_dir("sf0.001")).first()["weights"]
    assert len(weights) == 69 and all(map(math.isfinite, weights))
    scored = xf.score_table(spark, data_dir("sf0.001")).collect()
    assert scored
    for row in scored:
        chances = list(row["probability"])
        assert sum(chances) == pytest.approx(1) and row["prediction"] == chances.index(max(chances))


@pytest.mark.parametrize("preset", ["logistic", "naive_bayes", "tree", "perceptron", "svm_100"])
def test_presets_run_on_foreign_file_names(spark, lines, preset):
    renamed = lines.selectExpr("line_id", "concat('plant/', file_name) as file_name", "line_no", "value")
    assert ex.run_experiment(spark, renamed, preset, tempfile.mkdtemp(prefix="preset-")).count() > 0

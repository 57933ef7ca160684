"""Jobs that compare and choose models, against direct fits and DuckDB counts."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, duck
from tripwire.operators import class_metrics as cm
from tripwire.operators import estimators as est
from tripwire.plans import experiments as ex
from tripwire.plans import model_jobs as mj
from tripwire.plans import model_selection as ms
from tripwire.sources.readings import READING_COLUMNS, current_readings, reading_history

# For each month, usable readings known before it began and those read in it.
MONTH_SIZES_SQL = """
WITH months AS (SELECT DISTINCT date_trunc('month', read_at)::DATE AS month FROM readings WHERE read_at IS NOT NULL),
known AS (
    SELECT DISTINCT month, in_train, r.* FROM months, (VALUES (true), (false)) AS side(in_train), readings r
    WHERE NOT in_train OR r.received_at < month
), latest AS (
    SELECT *, count(*) OVER (PARTITION BY month, in_train, reading_id) AS versions
    FROM (SELECT * FROM known QUALIFY received_at = max(received_at) OVER (PARTITION BY month, in_train, reading_id))
)
SELECT month, count_if(in_train AND read_at < month) AS n_train,
    count_if(NOT in_train AND date_trunc('month', read_at) = month) AS n_test
FROM latest
WHERE versions = 1 AND label IN (0, 1) AND isfinite(temperature) AND isfinite(vibration) AND isfinite(pressure)
    AND isfinite(speed) AND isfinite(current)
GROUP BY month HAVING n_train > 0 AND n_test > 0 ORDER BY month
"""


def test_months_learn_only_from_what_had_arrived(spark):
    folder = data_dir("sf0.001")
    rows = ms.backtest_forest_by_month(spark, folder).orderBy("month").collect()
    assert [(r["month"], r["n_train"], r["n_test"]) for r in rows] == duck(folder).execute(MONTH_SIZES_SQL).fetchall()
    for r in rows:
        right = r["recall_0"] * (r["n_test"] - r["n_pos"]) + r["recall_1"] * r["n_pos"]
        assert right == pytest.approx(r["accuracy"] * r["n_test"])


def test_versions_of_a_reading(spark):
    day = lambda n: datetime(2026, 1, n)
    # (reading, arrival, value): a correction, a repeat, and a conflict that a later row ends
    rows = [(1, 1, 1.0), (1, 1, 1.0), (1, 5, 2.0), (2, 2, 1.0), (2, 3, 2.0), (2, 3, 3.0), (2, 9, 4.0), (3, 4, 1.0), (3, 4, 2.0)]
    columns = "reading_id long, received_at timestamp, temperature double"
    table = spark.createDataFrame([(i, day(at), value) for i, at, value in rows], columns)
    for column in READING_COLUMNS:
        if column not in table.columns:
            table = table.withColumn(column, F.lit(None).cast("double"))
    history = reading_history(table).cache()
    assert history.count() == 4
    for n in range(1, 12):
        known = history.where(F.col("received_at") < day(n)).where((F.col("replaced_at") >= day(n)) | F.col("replaced_at").isNull())
        current = current_readings(table.where(F.col("received_at") < day(n)))
        found, want = (sorted(map(tuple, t.select("reading_id", "temperature").collect())) for t in (known, current))
        assert found == want


def test_one_deep_tree_answers_for_all_depths(spark, tmp_path):
    rows = mj.model_examples(spark, data_dir("sf0.001"), ex.ALL_MACHINES).cache()
    deep = ex.fit_learner(est.decision_tree(max_depth=8), rows)
    cut = ms.right_by_depth(deep, f"{tmp_path}/deep", rows, [1, 3, 5, 8])
    for depth, right in zip([1, 3, 5, 8], cut):
        alone = ex.fit_learner(est.decision_tree(max_depth=depth), rows)
        assert est.predict(alone, rows, ["label"]).where("prediction = label").count() == right


def test_the_best_depth_is_tested_once(spark):
    rows = ms.tune_tree_depth(spark, data_dir("sf0.001")).collect()
    chosen = [r for r in rows if r["selected"]]
    assert len(chosen) == 1 and chosen[0]["cv_accuracy"] == max(r["cv_accuracy"] for r in rows)
    assert [r["max_depth"] for r in rows if r["test_accuracy"] is not None] == [chosen[0]["max_depth"]]


def test_all_families_on_external_rows(spark):
    folder = data_dir("sf0.001")
    rows = {r["family"]: r for r in ms.external_test_all_families(spark, folder).collect()}
    assert set(rows) == set(ex.FAMILIES) and len({tuple(r)[1:4] for r in rows.values()}) == 1
    report = mj.external_test_evaluation(spark, folder).where("metric = 'accuracy'").first()
    assert rows["naive_bayes"]["accuracy"] == pytest.approx(report["value"])


def test_all_experiments_whatever_the_files_are_called(spark, tmp_path, monkeypatch):
    shorter = replace(ex.PRESETS["svm_1000"], params={"cap": 5})
    monkeypatch.setattr(ex, "PRESETS", ex.PRESETS | {"svm_100": shorter, "svm_1000": shorter})
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/reading_lines.parquet")
    lines.withColumn("file_name", F.lit("other.csv")).write.parquet(f"{tmp_path}/some/reading_lines.parquet")
    lines.where("false").write.parquet(f"{tmp_path}/none/reading_lines.parquet")
    for row in ms.run_all_experiments(spark, f"{tmp_path}/some").collect():
        svm = row["experiment"].startswith("svm")
        assert row["n_train"] > 400 and row["n_test"] > 200
        assert (row["accuracy"] is None) == svm and (row["area_under_roc"] is None) != svm
    rows = ms.run_all_experiments(spark, f"{tmp_path}/none").collect()
    assert len(rows) == 8 and {tuple(r)[1:] for r in rows} == {(0, 0, None, None)}


def test_binary_summary_without_a_class(spark):
    cells = spark.createDataFrame([(0.0, 0.0, 3), (0.0, 1.0, 1)], "label double, prediction double, n long")
    assert tuple(cm.binary_summary(cells).first()) == (4, 0, 0.75, None, 0.75, None)
    assert tuple(cm.binary_summary(cells.where("false")).first()) == (0, 0, None, None, None, None)

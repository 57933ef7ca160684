"""Drift, importance and history of sensors, against DuckDB and hand-sized cases."""

from __future__ import annotations

import hashlib
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir, duck
from tripwire.operators import input_drift
from tripwire.operators.trailing_means import with_trailing_means
from tripwire.plans import experiments as ex
from tripwire.plans import model_jobs as mj
from tripwire.plans import sensor_influence as si


@pytest.mark.parametrize("at_once", [32, 3])
def test_drift_since_training(spark, small_dir, monkeypatch, at_once):
    monkeypatch.setattr(input_drift, "CUTS_AT_ONCE", at_once)
    found = si.stored_model_input_drift(spark, small_dir)
    want = duck(small_dir).execute(si.INPUT_DRIFT_SQL).fetchall()
    assert found.count() == 40
    assert_same_rows(found.collect(), want, places=9)


def test_drift_without_readings_or_training_time(spark, tiny_dir):
    readings, models = (spark.read.parquet(f"{tiny_dir}/{t}.parquet") for t in ("readings", "stored_models"))
    untrained = models.withColumn("trained_at", F.lit(None).cast("timestamp"))
    for rows, stored in ((readings.where("false"), models), (readings, untrained)):
        found = si.drift_since_training(rows, stored).collect()
        assert len(found) == 5 * models.count() and {tuple(r)[2:] for r in found} == {(0, 0, None, None, None)}


def test_means_of_the_last_day(spark):
    start = datetime(2026, 3, 1)
    # a reading exactly a day old is out, one read at the same moment is in
    hours = [0, 0.5, 0.5, 3, 23.999, 24, 24.25, 24.5, 30, 47.5, 48, 100]
    rows = [(m, start + timedelta(hours=h + m / 7), float(i * i + m)) for m in (1, 2) for i, h in enumerate(hours)]
    table = spark.createDataFrame(rows, "machine long, at timestamp, x double").withColumn("y", -F.col("x"))
    found = with_trailing_means(table, "machine", "at", ["x", "y"]).collect()
    assert len(found) == len(rows)
    for r in found:
        last_day = [x for m, at, x in rows if m == r["machine"] and r["at"] - timedelta(days=1) < at <= r["at"]]
        mean = sum(last_day) / len(last_day)
        assert r["means"] == pytest.approx([mean, -mean])


def test_means_take_linear_time_in_a_busy_hour(spark, capfd):
    rows = spark.range(100).select(F.lit(1).alias("machine"), F.timestamp_seconds("id").alias("at"), F.rand(1).alias("x"))
    with_trailing_means(rows, "machine", "at", ["x"]).explain()
    # Spark sums a frame that reaches to the end of the group anew for every row
    assert "Window" in (plan := capfd.readouterr().out) and "unboundedfollowing" not in plan


def test_neighbours_form_one_ring(spark):
    rows = spark.range(50).select(F.col("id").alias("line_id"), F.array(F.col("id").cast("double")).alias("features"))
    found = {r["line_id"]: r["others"][0] for r in si.with_neighbour(rows, "line_id", 12).collect()}
    order = sorted(range(50), key=lambda i: hashlib.md5(f"12:{i}".encode()).hexdigest())
    assert found == {a: float(b) for a, b in zip(order, order[1:] + order[:1])}
    assert si.with_neighbour(rows.where("false"), "line_id", 12).count() == 0


def test_importance_of_sensors(spark, tiny_dir):
    rows = si.sensor_importance_all_families(spark, tiny_dir).collect()
    assert {(r["family"], r["feature_index"]) for r in rows} == {(f, j) for f in ex.FAMILIES for j in range(5)}
    ranking = {r["family"]: r for r in mj.compare_model_families(spark, tiny_dir).collect()}
    for r in rows:
        assert (r["n_test"], r["accuracy"]) == (ranking[r["family"]]["n_test"], ranking[r["family"]]["accuracy"])
        assert r["importance"] == pytest.approx(r["accuracy"] - r["shuffled_accuracy"])
    assert any(r["importance"] > 0 for r in rows if r["family"] == "tree")


def test_only_features_that_a_model_reads_matter(spark):
    rows = spark.range(40).select(
        F.col("id").alias("line_id"), (F.col("id") % 2).cast("double").alias("label"), F.array((F.col("id") % 2).cast("double"), F.rand(1)).alias("features")
    )
    right = si.right_by_shuffled_feature(
        lambda df: df.withColumn("prediction", F.get("features", F.lit(0))), si.with_neighbour(rows, "line_id", 12), 2
    )
    assert right[-1] == right[1] == 40 and right[0] < 40


def test_forest_with_history(spark, tiny_dir):
    found = si.forest_with_sensor_history(spark, tiny_dir)
    means = """
        WITH latest AS (
            SELECT *, count(*) OVER (PARTITION BY reading_id) AS versions
            FROM (SELECT DISTINCT * FROM readings QUALIFY received_at = max(received_at) OVER (PARTITION BY reading_id))
        ), examples AS (
            SELECT * FROM latest WHERE versions = 1 AND read_at IS NOT NULL AND label IN (0, 1) AND isfinite(temperature)
                AND isfinite(vibration) AND isfinite(pressure) AND isfinite(speed) AND isfinite(current)
        )
        SELECT a.reading_id, a.label, avg(b.temperature), avg(b.current)
        FROM examples a JOIN examples b ON a.machine_id = b.machine_id
            AND b.read_at > a.read_at - INTERVAL 24 HOURS AND b.read_at <= a.read_at
        WHERE ('0x' || md5('11:' || a.reading_id)[:8])::BIGINT / 4294967296 >= 0.7
        GROUP BY ALL
    """
    rows = found.select("reading_id", "label", F.get("day_means", F.lit(0)), F.get("day_means", F.lit(4))).collect()
    assert_same_rows(rows, duck(tiny_dir).execute(means).fetchall())
    assert found.where("prediction in (0, 1) and history_prediction in (0, 1)").count() == len(rows)

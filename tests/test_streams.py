"""Merges and streams: any batching and any restart give the same final tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir, duck, normalized
from tripwire.plans.stream_jobs import late_arrivals, merge_current_readings, read_store, stream_confusion_cells
from tripwire.plans.stream_sql import LATE_ARRIVALS_SQL
from tripwire.sources import tables
from tripwire.sources.readings import READING_COLUMNS, current_and_conflicts
from tripwire.streaming import jobs as sj
from tripwire.workspace import latest_version, write_version


def _rows(df):
    return normalized(df.select(*READING_COLUMNS).collect())


def test_merge_in_batches_equals_one_merge(spark):
    readings = tables.table(spark, data_dir("odd"), tables.READINGS)
    part = F.pmod(F.xxhash64(*READING_COLUMNS), F.lit(3))
    root = tempfile.mkdtemp(prefix="merge-")
    for i in range(3):
        merge_current_readings(spark, readings.where(part == i), f"{root}/batched")
    batched_cur, batched_conf = read_store(spark, f"{root}/batched")
    once_cur, once_conf = current_and_conflicts(readings)
    assert _rows(batched_cur) == _rows(once_cur)
    assert _rows(batched_conf) == _rows(once_conf)
    versions = os.listdir(f"{root}/batched")
    again_cur, again_conf = merge_current_readings(spark, readings.where(part == 1), f"{root}/batched")
    assert os.listdir(f"{root}/batched") == versions
    assert _rows(again_cur) == _rows(once_cur) and _rows(again_conf) == _rows(once_conf)


def test_a_version_cut_short_is_not_read(spark):
    store = tempfile.mkdtemp(prefix="store-")
    assert latest_version(spark, store) is None
    write_version(spark.range(5).withColumn("kind", F.lit("a")), store, ["kind"])
    os.mkdir(f"{store}/version=2")
    spark.range(9).write.parquet(f"{store}/version=2/kind=a")
    assert latest_version(spark, store).count() == 5
    write_version(spark.range(7).withColumn("kind", F.lit("a")), store, ["kind"])
    assert latest_version(spark, store).count() == 7


def test_late_arrivals_resume(spark):
    folder = data_dir("sf0.001")
    readings = tables.table(spark, folder, tables.READINGS)
    store = tempfile.mkdtemp(prefix="late-")
    for until in ("2026-02-10 07:00:00", "2026-02-10 19:00:00", "2026-05-01 00:00:00", "2027-01-01 00:00:00"):
        counts = late_arrivals(readings.where(F.col("received_at") < until), store)
    want = duck(folder).execute(LATE_ARRIVALS_SQL).fetchall()
    assert sum(row[2] for row in want) > 0
    assert_same_rows(counts.collect(), want)
    assert_same_rows(late_arrivals(readings, store).collect(), want)


def test_late_arrivals_of_files_that_land_late(spark):
    folder = data_dir("sf0.001")
    readings = tables.table(spark, folder, tables.READINGS)
    store = tempfile.mkdtemp(prefix="late-")
    missing = F.to_date("received_at").between("2026-03-03", "2026-03-05") | (F.col("machine_id") % 7 == 0)
    late_arrivals(readings.where(~missing), store)
    assert_same_rows(late_arrivals(readings, store).collect(), duck(folder).execute(LATE_ARRIVALS_SQL).fetchall())


def _land_and_run(spark, table, run):
    """Deliver a table in three random parts, copies apart, and run the stream after each."""
    landing = os.path.join(tempfile.mkdtemp(prefix="stream-"), "landing")
    for part in table.randomSplit([1.0, 1.0, 1.0], seed=3):
        part.repartition(2).write.mode("append").parquet(landing)
        run(spark.readStream.schema(table.schema).option("maxFilesPerTrigger", "1").parquet(landing))
    run(spark.readStream.schema(table.schema).parquet(landing))


def test_readings_arrive_in_any_order(spark):
    readings = tables.table(spark, data_dir("odd"), tables.READINGS).select(*READING_COLUMNS)
    readings = readings.union(readings.where("reading_id % 5 = 0"))
    paths = sj.StreamPaths.under(tempfile.mkdtemp(prefix="stream-out-"))
    _land_and_run(spark, readings, lambda stream: sj.ingest_readings(stream, paths))
    columns = ["reading_id", "machine_id", "read_at", "received_at", "label", "status_text"]
    got = spark.read.parquet(paths.output).select(*columns)
    assert normalized(got.collect()) == normalized(readings.dropDuplicates().select(*columns).collect())


def test_a_first_batch_is_read_once(spark, monkeypatch):
    kept, joined, frame = [], [], type(spark.range(0))
    monkeypatch.setattr(frame, "persist", lambda df, *level, f=frame.persist: kept.append(df) or f(df, *level))
    find = sj.stored_rows
    monkeypatch.setattr(sj, "stored_rows", lambda *a: joined.append(find(*a)) or joined[-1])
    readings = tables.table(spark, data_dir("odd"), tables.READINGS).select(*READING_COLUMNS)
    landing, paths = tempfile.mkdtemp(prefix="landing-"), sj.StreamPaths.under(tempfile.mkdtemp(prefix="stream-out-"))
    counts = []
    for _ in range(2):  # the second batch repeats the first
        readings.coalesce(1).write.mode("append").parquet(landing)
        sj.ingest_readings(spark.readStream.schema(readings.schema).parquet(landing), paths)
        counts.append((len(kept), spark.read.parquet(paths.output).count()))
    n = readings.dropDuplicates().count()
    assert counts == [(0, n), (1, n)]
    plan = joined[0]._jdf.queryExecution().optimizedPlan().toString()
    assert "LocalRelation <empty>" in plan and "RDD" not in plan


def test_predictions_count_once_in_any_order(spark):
    folder = data_dir("odd")
    outputs = tables.table(spark, folder, tables.SCORER_OUTPUTS)
    labels = sj.static_labels(tables.table(spark, folder, tables.READINGS)).cache()
    root = tempfile.mkdtemp(prefix="stream-out-")
    paths = sj.StreamPaths.under(root)
    _land_and_run(spark, outputs, lambda stream: sj.count_predictions(stream, labels, paths, f"{root}/cells"))
    got = sj.confusion_cells(spark, f"{root}/cells")
    once = outputs.dropDuplicates(["score_id"]).where("prediction is not null").join(labels, "reading_id")
    want = once.groupBy("scorer", "label", "prediction").count()
    assert normalized(got.collect()) == normalized(want.collect())


def test_no_predictions_no_cells(spark, tmp_path):
    folder = data_dir("odd")
    for name in (tables.SCORER_OUTPUTS, tables.READINGS):
        tables.table(spark, folder, name).where("false").coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    assert stream_confusion_cells(spark, str(tmp_path)).count() == 0

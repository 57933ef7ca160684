"""Reports that set deployed scorers side by side: areas, intervals and calibrated probabilities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.hashing import keyed_unit
from tripwire.operators import calibration, score_comparison
from tripwire.plans.logged_scores import load_labeled, predicted_rows, scored_rows
from tripwire.sources import tables
from tripwire.sources.readings import current_labels
from tripwire.workspace import cut_lineage, source_key, table_path, write_and_read, write_table


def latest_scores(outputs: DataFrame) -> DataFrame:
    """``scorer, reading_id, score``: each scorer's latest usable score of a reading, none if several differ."""
    usable = scored_rows(outputs)

    def latest(score: Column) -> Column:
        return F.max(F.struct("scored_at", score.alias("score")))

    found = usable.groupBy("scorer", "reading_id").agg(latest(F.col("score")).alias("high"), latest(-F.col("score")).alias("low"))
    return found.where("high.score = -low.score").select("scorer", "reading_id", F.col("high.score").alias("score"))


def compare_scorer_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every two scorers' ROC areas on the readings both scored, with the standard error of their difference."""
    labels = current_labels(tables.table(spark, tables_dir, tables.READINGS)).select("reading_id", "label")
    scores = latest_scores(tables.table(spark, tables_dir, tables.SCORER_OUTPUTS))
    return score_comparison.compare_areas(cut_lineage(scores.join(labels, "reading_id")))


def class_report_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of every scorer, with 95% bootstrap intervals."""
    return score_comparison.metric_intervals(predicted_rows(load_labeled(spark, tables_dir)))


def calibrate_logged_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure probability of every logged score, fitted on 60% of the labelled readings.

    Also writes each scorer's calibration as score ranges, and its mean squared
    error on the labelled scores outside the fit.
    """
    folder = table_path(spark, source_key(tables_dir), "calibration")
    outputs = scored_rows(tables.table(spark, tables_dir, tables.SCORER_OUTPUTS))
    once = outputs.select("score_id", "reading_id", "scorer", "score").dropDuplicates()
    labels = current_labels(tables.table(spark, tables_dir, tables.READINGS)).select("reading_id", "label")
    in_fit = F.col("label").isNotNull() & (keyed_unit(11, F.col("reading_id")) < 0.6)
    scores = cut_lineage(once.join(labels, "reading_id", "left").withColumn("in_fit", in_fit))
    ranges = write_and_read(calibration.fit_calibration(scores.where("in_fit")), f"{folder}/ranges")
    found = calibration.calibrated(scores, ranges)
    error = F.avg((F.col("probability") - F.col("label")) ** 2).alias("mean_squared_error")
    write_table(found.where("label is not null and not in_fit").groupBy("scorer").agg(error), f"{folder}/errors")
    return found.select("score_id", "scorer", "score", "probability")

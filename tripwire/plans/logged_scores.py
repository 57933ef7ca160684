"""Evaluation of deployed scorers from their logged outputs.

Scorers log a ``score`` and a ``prediction`` per reading.  Labels come from each
reading's current row (latest ``received_at``; conflicting readings skipped), and
a re-delivered ``score_id`` counts once.

Plan: the current-readings window shuffles readings by ``reading_id``; the logged
scores are shuffled once by ``reading_id`` for the join (or the readings side is
broadcast when AQE measures it small); the score_id deduplication runs after the
join, where rows are already clustered by ``reading_id`` (copies share their
reading), so it adds no exchange.  Metric aggregates then shrink the data to a
handful of rows per scorer with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.operators import class_metrics as cm
from tripwire.operators import threshold_curves as tc
from tripwire.sources import tables
from tripwire.sources.readings import current_labels


def labeled_outputs(scorer_outputs: DataFrame, readings: DataFrame) -> DataFrame:
    """Logged outputs with the current label and machine of their reading.

    Columns: score_id, reading_id, scorer, score, prediction, machine_id, label.
    Only readings whose current label is 0 or 1 take part.
    """
    labels = current_labels(readings)
    logged = scorer_outputs.select("score_id", "reading_id", "scorer", "score", "prediction")
    joined = logged.join(labels, on="reading_id", how="inner")
    # Rows sharing a score_id are exact copies, so deduplicating whole rows keeps
    # one per score_id; grouping on every column is a hash aggregate (the
    # first() values of a keyed deduplication would force a sort), and the rows
    # are already clustered by reading_id after the join.
    return joined.dropDuplicates()


def scored_rows(labeled: DataFrame) -> DataFrame:
    """Rows usable for threshold curves: a non-null, non-NaN score."""
    return labeled.where(F.col("score").isNotNull() & ~F.isnan("score"))


def predicted_rows(labeled: DataFrame) -> DataFrame:
    """Rows usable for class metrics: a non-null prediction."""
    return labeled.where(F.col("prediction").isNotNull())


def load_labeled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labeled_outputs(
        tables.table(spark, tables_dir, tables.SCORER_OUTPUTS),
        tables.table(spark, tables_dir, tables.READINGS),
    )


def scorer_counts(spark: SparkSession, tables_dir: str, by: tuple[str, ...] = ("scorer",)) -> DataFrame:
    return tc.threshold_counts(scored_rows(load_labeled(spark, tables_dir)), by)


def scorer_cells(spark: SparkSession, tables_dir: str, by: tuple[str, ...] = ("scorer",)) -> DataFrame:
    return cm.cells(predicted_rows(load_labeled(spark, tables_dir)), by)

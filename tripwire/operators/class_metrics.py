"""Class metrics from (label, prediction) pairs: confusion cells and the class report.

Everything derives from one ``groupBy(*groups, label, prediction).count()``: a
partial aggregate on every task, then a shuffle of at most groups x K x K tiny
rows.  The class list of a group is its distinct *true* labels; a prediction
outside that list stays out of the confusion cells but counts as wrong.

Report layout (one long table): ``metric, label, prediction, value`` with
``confusion`` cells, the ``accuracy`` / ``overall_precision`` / ``overall_recall``
figures (micro-averaged, so all equal to accuracy) and ``precision`` / ``recall``
/ ``f1`` per true class.  A class never predicted has precision 0 and F1 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["metric", "label", "prediction", "value"]


def cells(pairs: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Counts per (groups, label, prediction) actually observed."""
    g = list(groups)
    return pairs.groupBy(*g, "label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def class_labels(cell_df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Distinct true labels per group with their row counts."""
    g = list(groups)
    return cell_df.groupBy(*g, "label").agg(F.sum("n").alias("n"))


def confusion(cell_df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Cells over true labels x true labels per group, zero-filled.

    The grid per group is built from its label list (bounded by the number of
    classes) and left-joined with the observed cells.
    """
    g = list(groups)
    labels = cell_df.groupBy(*g).agg(F.array_sort(F.collect_set("label")).alias("_labels"))
    grid = labels.select(
        *g, F.explode("_labels").alias("label"), F.col("_labels")
    ).select(*g, "label", F.explode("_labels").alias("prediction"))
    return (
        grid.join(cell_df, on=[*g, "label", "prediction"], how="left")
        .select(*g, "label", "prediction", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
    )


def overall(cell_df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Row count and accuracy per group."""
    g = list(groups)
    return cell_df.groupBy(*g).agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.try_divide(
            F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)),
            F.sum("n"),
        ).cast("double").alias("accuracy"),
    )


def per_class(cell_df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Precision, recall and F1 of each true class per group."""
    g = list(groups)
    true_n = cell_df.groupBy(*g, "label").agg(
        F.sum("n").alias("true_n"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).alias("tp"),
    )
    pred_n = cell_df.groupBy(*g, F.col("prediction").alias("label")).agg(F.sum("n").alias("pred_n"))
    joined = true_n.join(pred_n, on=[*g, "label"], how="left")
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("pred_n")), F.lit(0.0)).cast("double")
    recall = F.coalesce(F.try_divide(F.col("tp"), F.col("true_n")), F.lit(0.0)).cast("double")
    out = joined.select(*g, "label", precision.alias("precision"), recall.alias("recall"))
    f1 = F.when(
        (F.col("precision") + F.col("recall")) > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    ).otherwise(F.lit(0.0))
    return out.withColumn("f1", f1)


def report(cell_df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """The full class report as one long table per group."""
    g = list(groups)
    null_d = F.lit(None).cast("double")
    conf = confusion(cell_df, g).select(
        *g, F.lit("confusion").alias("metric"), "label", "prediction",
        F.col("n").cast("double").alias("value"),
    )
    ov = overall(cell_df, g)
    overall_rows = ov.select(
        *g,
        F.explode(
            F.array(
                *[F.struct(F.lit(m).alias("metric"), F.col("accuracy").alias("value"))
                  for m in ("accuracy", "overall_precision", "overall_recall")]
            )
        ).alias("_m"),
    ).select(*g, F.col("_m.metric").alias("metric"), null_d.alias("label"),
             null_d.alias("prediction"), F.col("_m.value").alias("value"))
    pc = per_class(cell_df, g)
    class_rows = pc.select(
        *g, "label",
        F.explode(
            F.array(
                *[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
                  for m in ("precision", "recall", "f1")]
            )
        ).alias("_m"),
    ).select(*g, F.col("_m.metric").alias("metric"), "label", null_d.alias("prediction"),
             F.col("_m.value").alias("value"))
    return conf.unionByName(overall_rows).unionByName(class_rows)


def binary_extras(cell_df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Precision of class 1 and recall of classes 0 and 1; null when the class is absent."""
    g = list(groups)
    pc = per_class(cell_df, g)
    wanted = [("precision_1", "precision", 1.0), ("recall_0", "recall", 0.0), ("recall_1", "recall", 1.0)]
    aggs = [F.max(F.when(F.col("label") == F.lit(lbl), F.col(col))).alias(name)
            for name, col, lbl in wanted]
    wide = pc.groupBy(*g).agg(*aggs) if g else pc.agg(*aggs)
    null_d = F.lit(None).cast("double")
    return wide.select(
        *g,
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("metric"), F.col(name).cast("double").alias("value"))
                      for name, _, _ in wanted])
        ).alias("_m"),
    ).select(*g, F.col("_m.metric").alias("metric"), null_d.alias("label"),
             null_d.alias("prediction"), F.col("_m.value").alias("value"))


def binary_summary(cell_df: DataFrame) -> DataFrame:
    """One row: n_test, n_pos, accuracy, precision_1, recall_0 and recall_1.

    Precision is 0 if class 1 is never predicted.  Figures of a class without
    rows are null, as is the accuracy without any row.
    """
    label, prediction = F.col("label"), F.col("prediction")

    def rows(condition) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    n_pos, n_neg = rows(label == 1), rows(label == 0)
    hits = rows((label == 1) & (prediction == 1))
    precision = F.coalesce(F.try_divide(hits, rows(prediction == 1)), F.lit(0.0))
    return cell_df.agg(
        rows(F.lit(True)).alias("n_test"),
        n_pos.alias("n_pos"),
        F.try_divide(rows(label == prediction), rows(F.lit(True))).alias("accuracy"),
        F.when(n_pos > 0, precision).alias("precision_1"),
        F.try_divide(rows((label == 0) & (prediction == 0)), n_neg).alias("recall_0"),
        F.try_divide(hits, n_pos).alias("recall_1"),
    )

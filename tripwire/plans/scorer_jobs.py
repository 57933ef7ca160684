"""Jobs over the deployed scorers' logged outputs, one function per report.

Each job takes a session and the folder holding the tables and returns a
DataFrame; jobs that also write tables put them below the session's output
folder (see :mod:`tripwire.workspace`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.search import block_size, coarse_edges, count_below
from tripwire.operators import class_metrics as cm
from tripwire.operators import threshold_curves as tc
from tripwire.plans import logged_scores as ls
from tripwire.sources import tables
from tripwire.workspace import cut_lineage, source_key, table_path, write_table

SALTS = 64  # tasks that one scorer's cells are dealt to
QUANTILES = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]


# ---------------------------------------------------------------- threshold curves

def threshold_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative true and false positives at every distinct score per scorer."""
    counts = ls.scorer_counts(spark, tables_dir)
    return counts.select("scorer", "point_no", "threshold", "p", "n", "tp", "fp")


def threshold_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall, F1 and F2 at every distinct score threshold per scorer."""
    m = tc.threshold_metrics(ls.scorer_counts(spark, tables_dir), ["scorer"])
    return m.select("scorer", "threshold", "precision", "recall", "f1", "f2")


def pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision-recall curve points per scorer in descending threshold order."""
    return tc.pr_curve(ls.scorer_counts(spark, tables_dir), ["scorer"])


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC curve points per scorer from (0,0) through every threshold to (1,1)."""
    return tc.roc_curve(ls.scorer_counts(spark, tables_dir), ["scorer"])


def curve_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact trapezoid areas under the ROC and PR curves per scorer."""
    areas = tc.curve_areas(ls.scorer_counts(spark, tables_dir), ["scorer"])
    return areas.select("scorer", "area_under_roc", "area_under_pr")


def roc_area_by_machine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC area per scorer and machine with the class counts behind it."""
    counts = ls.scorer_counts(spark, tables_dir, ("scorer", "machine_id"))
    areas = tc.curve_areas(counts, ["scorer", "machine_id"])
    return areas.select(
        "scorer", "machine_id",
        F.col("n_pos").cast("long").alias("n_pos"),
        F.col("n_neg").cast("long").alias("n_neg"),
        "area_under_roc",
    )


def roc_curve_by_machine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC curve points per scorer and machine, to show where each machine's curve bends.

    Same points as ``roc_curve`` but each (scorer, machine) pair is its own curve:
    (0,0), one point per distinct score from the highest down, then (1,1).
    """
    counts = ls.scorer_counts(spark, tables_dir, ("scorer", "machine_id"))
    return tc.roc_curve(counts, ["scorer", "machine_id"])


def pr_curve_by_machine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision-recall points per scorer and machine: (0, precision at the highest
    score), then one point per distinct score from the highest down."""
    counts = ls.scorer_counts(spark, tables_dir, ("scorer", "machine_id"))
    return tc.pr_curve(counts, ["scorer", "machine_id"])


def best_f1_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The F1-maximising threshold per scorer, with its precision and recall."""
    m = tc.threshold_metrics(ls.scorer_counts(spark, tables_dir), ["scorer"])
    return tc.best_f1(m, ["scorer"])


def _distinct_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    logged = tables.table(spark, tables_dir, tables.SCORER_OUTPUTS).select(
        "score_id", "scorer", "score"
    )
    return logged.distinct().where(
        F.col("score").isNotNull() & ~F.isnan("score")
    )


def score_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate score quantiles per scorer (rank error well under 0.1% of rows)."""
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    est = _distinct_scores(spark, tables_dir).groupBy("scorer").agg(
        F.percentile_approx("score", QUANTILES, 10_000).alias("_v")
    )
    return est.select(
        "scorer", F.explode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))).alias("_z")
    ).select("scorer", F.col("_z.q").alias("q"), F.col("_z.value").alias("value"))


def roc_area_approx(spark: SparkSession, tables_dir: str, n_bins: int = 2000) -> DataFrame:
    """ROC area per scorer from a curve coarsened to about ``n_bins`` score bins.

    Bin edges are approximate quantiles of each scorer's scores (values taken from
    the data).  A score equal to an edge forms its own bin, so a heavily tied
    score never merges with others; any other bin holds at most about
    ``N / n_bins`` rows.  Merging a bin with ``b_p`` positives and ``b_n``
    negatives moves the area by at most ``b_p * b_n / (2 * Pos * Neg)``, which
    sums to at most ``max bin rows / (2 * max(Pos, Neg))``.  The exact curve code
    then runs over the bins: thousands of rows instead of millions.
    """
    # Two passes read the scored rows (edges, then bins): write the narrow rows
    # once rather than run the labeling join twice.
    scored = cut_lineage(ls.scored_rows(ls.load_labeled(spark, tables_dir)).select("scorer", "score", "label"))
    accuracy = max(10_000, 50 * n_bins)
    qs = [i / n_bins for i in range(1, n_bins)]
    block = block_size(len(qs))
    edges = scored.groupBy("scorer").agg(
        F.array_distinct(F.percentile_approx("score", qs, accuracy)).alias("_e"),
        F.count(F.lit(1)).alias("n_rows"),
    ).withColumn("_c", coarse_edges(F.col("_e"), block))
    # A scorer may hold a third of all rows: its cells meet copies of its edges in many tasks.
    cells = tc.score_cells(scored, ["scorer"]).withColumn("_salt", F.pmod(F.xxhash64("score"), F.lit(SALTS)))
    salted = edges.select("scorer", "_e", "_c", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"))
    below = count_below(F.col("_e"), F.col("_c"), block, F.col("score"))
    is_edge = F.array_contains(F.col("_e"), F.col("score")).cast("int")
    binned = (
        cells.join(salted.withColumn("_salt", F.col("_salt").cast("long")), on=["scorer", "_salt"])
        .groupBy("scorer", (below * 2 + is_edge).cast("double").alias("score"))
        .agg(F.sum("p").alias("p"), F.sum("n").alias("n"))
    )
    areas = tc.curve_areas(tc.cumulative_counts(binned, ["scorer"]), ["scorer"])
    return areas.join(edges.select("scorer", "n_rows"), on="scorer").select(
        "scorer", F.col("n_rows").cast("long").alias("n_rows"), "area_under_roc"
    )


def evaluate_logged_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole evaluation job: write threshold tables, curves and class reports; return a summary.

    The threshold counts are written once and every curve table derives from the
    written copy, so the labeling join and the ordered sums run a single time.
    A rerun overwrites every table.
    """
    base = table_path(spark, source_key(tables_dir), "scorer_evaluation")
    labeled = ls.load_labeled(spark, tables_dir)
    counts_path = write_table(tc.threshold_counts(ls.scored_rows(labeled), ["scorer"]),
                              f"{base}/threshold_counts")
    counts = spark.read.parquet(counts_path)
    write_table(tc.threshold_metrics(counts, ["scorer"]), f"{base}/threshold_metrics")
    write_table(tc.roc_curve(counts, ["scorer"]), f"{base}/roc_curve")
    write_table(tc.pr_curve(counts, ["scorer"]), f"{base}/pr_curve")
    cells_path = write_table(cm.cells(ls.predicted_rows(labeled), ["scorer"]), f"{base}/cells")
    cells = spark.read.parquet(cells_path)
    write_table(cm.report(cells, ["scorer"]), f"{base}/class_report")
    areas = tc.curve_areas(counts, ["scorer"])
    overall = cm.overall(cells, ["scorer"]).select(
        "scorer", F.col("n_rows").alias("n_predicted"), "accuracy"
    )
    summary = areas.join(overall, on="scorer", how="full")
    out = summary.select(
        "scorer",
        F.coalesce(F.col("n_pos") + F.col("n_neg"), F.lit(0)).cast("long").alias("n_scored"),
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("long").alias("n_neg"),
        "area_under_roc",
        "area_under_pr",
        F.coalesce(F.col("n_predicted"), F.lit(0)).cast("long").alias("n_predicted"),
        "accuracy",
    )
    return spark.read.parquet(write_table(out, f"{base}/summary"))


# ---------------------------------------------------------------- class metrics

def test_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of wrong logged predictions per scorer."""
    pred = ls.predicted_rows(ls.load_labeled(spark, tables_dir))
    return pred.groupBy("scorer").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("prediction") != F.col("label")).alias("n_wrong"),
    ).select("scorer", "n_rows", "n_wrong",
             (F.col("n_wrong") / F.col("n_rows")).alias("test_error"))


def misclassified_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged prediction that disagrees with the reading's current label."""
    pred = ls.predicted_rows(ls.load_labeled(spark, tables_dir))
    return pred.where(F.col("prediction") != F.col("label")).select(
        "score_id", "reading_id", "scorer", "score", "label", "prediction"
    )


def class_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct true labels per scorer with their row counts."""
    labels = cm.class_labels(ls.scorer_cells(spark, tables_dir), ["scorer"])
    return labels.select("scorer", "label", F.col("n").cast("long").alias("n"))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion cells over each scorer's true labels, zero-filled."""
    return cm.confusion(ls.scorer_cells(spark, tables_dir), ["scorer"])


def overall_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and the micro-averaged precision and recall per scorer."""
    ov = cm.overall(ls.scorer_cells(spark, tables_dir), ["scorer"])
    return ov.select("scorer", "n_rows", "accuracy",
                     F.col("accuracy").alias("overall_precision"),
                     F.col("accuracy").alias("overall_recall"))


def class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 of each true class per scorer."""
    return cm.per_class(ls.scorer_cells(spark, tables_dir), ["scorer"])


def class_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full class report per scorer as one long table."""
    return cm.report(ls.scorer_cells(spark, tables_dir), ["scorer"])


def binary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class report plus precision of class 1 and recall of classes 0 and 1."""
    cells = ls.scorer_cells(spark, tables_dir)
    return cm.report(cells, ["scorer"]).unionByName(cm.binary_extras(cells, ["scorer"]))


def class_report_by_machine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class report per scorer and machine."""
    cells = ls.scorer_cells(spark, tables_dir, ("scorer", "machine_id"))
    return cm.report(cells, ["scorer", "machine_id"])


def error_rate_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error rate per scorer and normalised plant site.

    The machines table is a fixed-size dimension; it is joined after the labeled
    predictions are reduced to per-(scorer, machine) counts, so the join sees a
    few thousand rows at any scale.
    """
    per_machine = ls.predicted_rows(ls.load_labeled(spark, tables_dir)).groupBy(
        "scorer", "machine_id"
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("prediction") != F.col("label")).alias("n_wrong"),
    )
    machines = tables.table(spark, tables_dir, tables.MACHINES).select(
        "machine_id", F.lower(F.regexp_replace("site", r"^\s+|\s+$", "")).alias("site")
    )
    joined = per_machine.join(machines, on="machine_id", how="left")
    return joined.groupBy("scorer", "site").agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.sum("n_wrong").cast("long").alias("n_wrong"),
    ).select("scorer", "site", "n_rows", "n_wrong",
             (F.col("n_wrong") / F.col("n_rows")).alias("error_rate"))

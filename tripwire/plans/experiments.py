"""The eight classic classification experiments as presets of one runner.

Every experiment has the same shape::

    export lines -> validated examples (+ quarantine) -> keyed split
        -> fit -> score the held-out rows -> evaluate

Class experiments end in the class report; the SVM experiments end in threshold
curves and their areas.  Examples and quarantine are written once per run and
read back, which cuts the lineage before the (iterative) fit and lets scoring
reuse the parsed rows instead of re-parsing text.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.hashing import keyed_unit
from tripwire.operators import class_metrics as cm
from tripwire.operators import estimators as est
from tripwire.operators import threshold_curves as tc
from tripwire.operators import trees
from tripwire.operators.forests import fit_forest
from tripwire.operators.naive_bayes import fit_naive_bayes
from tripwire.operators.splits import TEST, TRAIN, sample, subtract_rows, with_part
from tripwire.operators.svm import SvmFit, fit_svm, margins
from tripwire.sources import export_lines as el
from tripwire.sources.text_files import csv_fields, prepare_features
from tripwire.workspace import cut_lineage, write_and_read, write_table

HOT_MACHINE = "machine_0001_balanced/"
ALL_MACHINES = "all_machines_balanced/"
HOLDOUT = "holdout_2026q3/"

FAMILIES = ("logistic", "svm", "naive_bayes", "tree", "forest", "boosted_trees", "perceptron")


@dataclass(frozen=True)
class Preset:
    """One experiment: input group, validation, split and learner settings."""

    family: str
    file_prefix: str
    train_share: float
    seed: int = 11
    non_negative: bool = False
    params: dict = field(default_factory=dict)


PRESETS: dict[str, Preset] = {
    "logistic": Preset("logistic", HOT_MACHINE, 0.6),
    "svm_100": Preset("svm", HOT_MACHINE, 0.6, params={"cap": 100}),
    "svm_1000": Preset("svm", HOT_MACHINE, 0.6, params={"cap": 1000}),
    "naive_bayes": Preset("naive_bayes", ALL_MACHINES, 0.7, non_negative=True),
    "tree": Preset("tree", ALL_MACHINES, 0.7),
    "forest": Preset("forest", ALL_MACHINES, 0.7),
    "boosted_trees": Preset("boosted_trees", ALL_MACHINES, 0.7),
    "perceptron": Preset("perceptron", HOT_MACHINE, 0.6, seed=1234),
}


def load_examples(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    *,
    file_prefix: str | None,
    non_negative: bool = False,
) -> DataFrame:
    """Validate export lines of one group, write examples and quarantine, return examples.

    Examples have five finite features and a 0/1 label; the quarantine (under
    ``<out_dir>/lines/outcome=quarantined``) keeps every other line with a reason.
    """
    validated = el.validated_lines(
        lines, file_prefix=file_prefix, finite=True, non_negative=non_negative
    )
    path = f"{out_dir}/lines"
    written = el.write_outcomes(validated, path, ["line_id", "file_name", "line_no", "value", "features", "label"])
    return written.select("line_id", "file_name", "features", "label")


def split_examples(examples: DataFrame, preset: Preset) -> tuple[DataFrame, DataFrame]:
    parted = with_part(examples, "line_id", preset.seed, preset.train_share)
    return parted.where(F.col("part") == TRAIN).drop("part"), parted.where(
        F.col("part") == TEST
    ).drop("part")


def part_sizes(spark: SparkSession, preset: Preset, out_dir: str) -> tuple[int, int]:
    """Training and test rows of a class experiment whose examples lie in ``out_dir``."""
    if preset.family == "perceptron":
        rows = spark.read.schema("u double, outcome string").parquet(f"{out_dir}/prepared")
        rows = rows.where(F.col("outcome") == "prepared")
        in_train = F.col("u") < preset.train_share
    else:
        rows = spark.read.schema("line_id long, outcome string").parquet(f"{out_dir}/lines")
        rows = rows.where(F.col("outcome") == "loaded")
        in_train = keyed_unit(preset.seed, F.col("line_id")) < preset.train_share
    return tuple(rows.agg(F.count_if(in_train), F.count_if(~in_train)).first())


# ------------------------------------------------------------------ learners


def fit_learner(learner, train: DataFrame):
    """Fit a Spark ML learner; the training rows are cached for the fit only."""
    data = est.with_vector(train).select(est.VECTOR, "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return learner.fit(data)
    finally:
        data.unpersist()


def svm_classifier(fit: SvmFit):
    """Adds ``prediction``: 1 where the margin is above 0."""
    return lambda df: margins(df, fit.weights).withColumn(
        "prediction", F.when(F.col("score") > 0, 1.0).otherwise(0.0)
    ).drop("score")


def fit_classifier(spark: SparkSession, family: str, train: DataFrame, model_dir: str):
    """Fit one family; returns a function that adds ``prediction`` to a frame.

    Without training rows every prediction is null.
    """
    if train.isEmpty():
        return lambda df: df.withColumn("prediction", F.lit(None).cast("double"))
    if family == "naive_bayes":
        model = fit_naive_bayes(train)
        return model.transform
    if family == "svm":
        return svm_classifier(fit_svm(train, cap=100))
    learners = {
        "logistic": est.logistic,
        "tree": est.decision_tree,
        "boosted_trees": est.boosted_trees,
        "perceptron": est.perceptron,
    }
    if family == "forest":
        path = f"{model_dir}/forest"
        model = fit_forest(est.random_forest(), train, path)
        forest = trees.saved_ensemble_nodes(spark, path)

        def vote(df: DataFrame) -> DataFrame:
            return trees.with_votes(df, model, forest).drop("votes_1")

        return vote
    model = fit_learner(learners[family](), train)
    return lambda df: model.transform(est.with_vector(df)).drop(
        est.VECTOR, "rawPrediction", "probability"
    )


# ------------------------------------------------------------------ runners


def class_experiment(
    spark: SparkSession, lines: DataFrame, preset: Preset, out_dir: str
) -> DataFrame:
    """Run a class-report experiment and return the report (also written)."""
    examples = load_examples(
        spark, lines, out_dir, file_prefix=preset.file_prefix, non_negative=preset.non_negative
    )
    return class_experiment_on(spark, examples, preset, out_dir)


def class_experiment_on(spark: SparkSession, examples: DataFrame, preset: Preset, out_dir: str) -> DataFrame:
    """A class-report experiment on validated examples."""
    train, test = split_examples(examples, preset)
    if preset.family == "tree" and not train.isEmpty():
        report = _tree_report(spark, train, test, out_dir)
    else:
        predict = fit_classifier(spark, preset.family, train, f"{out_dir}/model")
        preds = predict(test).select("line_id", "features", "label", "prediction")
        report = cm.report(cm.cells(preds))
    return spark.read.parquet(write_table(report, f"{out_dir}/report"))


def _tree_report(spark: SparkSession, train: DataFrame, test: DataFrame, out_dir: str) -> DataFrame:
    """Fit the tree once; write predictions, misclassified rows and leaf rules; return the report.

    The report adds ``test_error`` (wrong / all, null without test rows) to the
    class report.  Predictions are written once and every output reads them.
    """
    model = fit_learner(est.decision_tree(), train)
    model_path = f"{out_dir}/tree_model"
    model.write().overwrite().save(model_path)
    nodes = trees.saved_tree_nodes(spark, model_path)
    routed = test.select(
        "line_id", "features", "label",
        trees.prediction_expression(nodes, F.col("features")).alias("prediction"),
    )
    preds = spark.read.parquet(write_table(routed, f"{out_dir}/predictions"))
    write_table(preds.where(F.col("prediction") != F.col("label")), f"{out_dir}/misclassified")
    write_table(tree_rule_table(spark, nodes, preds), f"{out_dir}/leaf_rules")
    err = preds.agg(
        F.try_divide(F.count_if(F.col("prediction") != F.col("label")), F.count(F.lit(1)))
        .cast("double").alias("value")
    ).select(F.lit("test_error").alias("metric"), F.lit(None).cast("double").alias("label"),
             F.lit(None).cast("double").alias("prediction"), "value")
    return cm.report(cm.cells(preds)).unionByName(err)


def tree_rule_table(spark: SparkSession, nodes, rows: DataFrame) -> DataFrame:
    """Leaf rules with the rows each covers and the rows it gets wrong."""
    leaf = trees.leaf_expression(nodes, F.col("features"))
    rules = spark.createDataFrame(
        trees.leaf_rules(nodes), "leaf_id int, rule string, prediction double"
    )
    pred = trees.prediction_expression(nodes, F.col("features"))
    counted = rows.select(leaf.alias("leaf_id"), "label", pred.alias("_pred")).groupBy(
        "leaf_id"
    ).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("label") != F.col("_pred")).alias("n_wrong"),
    )
    return rules.join(counted, on="leaf_id", how="left").select(
        "leaf_id", "rule", "prediction",
        F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"),
        F.coalesce("n_wrong", F.lit(0)).cast("long").alias("n_wrong"),
    )


def svm_experiment(
    spark: SparkSession, lines: DataFrame, preset: Preset, out_dir: str
) -> DataFrame:
    """Sample 60% for training, test on values never sampled, report curves and areas.

    The test set is every example whose (features, label) value equals no
    training example (a left anti join), so unsampled copies of a training value
    land in neither set.
    """
    examples = load_examples(spark, lines, out_dir, file_prefix=preset.file_prefix)
    train = sample(examples, "line_id", preset.seed, preset.train_share)
    test = subtract_rows(examples, train, ["features", "label"])
    return svm_report(spark, test, fit_svm(train, cap=preset.params.get("cap", 100)), out_dir)


def svm_experiment_at_caps(
    spark: SparkSession, lines: DataFrame, preset: Preset, caps: list[int], out_dir: str
) -> DataFrame:
    """The SVM experiment for several iteration caps from one fit, one row per ``cap``."""
    examples = load_examples(spark, lines, out_dir, file_prefix=preset.file_prefix)
    return svm_reports_at_caps(spark, examples, preset, caps, out_dir)


def svm_reports_at_caps(
    spark: SparkSession, examples: DataFrame, preset: Preset, caps: list[int], out_dir: str
) -> DataFrame:
    """``svm_experiment_at_caps`` on validated examples.

    Also writes the weights after every iteration (``<out_dir>/weight_trace``) and
    the curves of each cap (``<out_dir>/cap_<cap>``).
    """
    train = sample(examples, "line_id", preset.seed, preset.train_share)
    test = cut_lineage(subtract_rows(examples.select("features", "label"), train, ["features", "label"]))
    fit = fit_svm(train, cap=max(caps))
    write_table(trace_frame(spark, fit), f"{out_dir}/weight_trace")
    reports = [
        svm_report(spark, test, fit.at(cap), f"{out_dir}/cap_{cap}").select(F.lit(cap).alias("cap"), "*") for cap in caps
    ]
    return reduce(DataFrame.unionByName, reports)


def trace_frame(spark: SparkSession, fit: SvmFit) -> DataFrame:
    return spark.createDataFrame(
        fit.trace, "iteration int, weights array<double>, step double, hinge_share double"
    )


def svm_report(spark: SparkSession, test: DataFrame, fit: SvmFit, out_dir: str) -> DataFrame:
    """Write the threshold curves of a fit on ``test`` and return weights, sizes and areas."""
    scores = margins(test, fit.weights).select("score", "label")
    counts_path = write_table(tc.threshold_counts(scores), f"{out_dir}/threshold_counts")
    counts = spark.read.parquet(counts_path)
    write_table(tc.threshold_metrics(counts), f"{out_dir}/threshold_metrics")
    write_table(tc.roc_curve(counts), f"{out_dir}/roc_curve")
    write_table(tc.pr_curve(counts), f"{out_dir}/pr_curve")
    areas = tc.curve_areas(counts)
    summary = areas.select(
        F.array(*[F.lit(w) for w in fit.weights]).alias("weights"),
        F.lit(fit.iterations).cast("int").alias("iterations"),
        F.lit(fit.n_rows).cast("long").alias("n_train"),
        (F.col("n_pos") + F.col("n_neg")).cast("long").alias("n_test"),
        "area_under_roc",
        "area_under_pr",
    )
    if not counts.take(1):
        summary = spark.createDataFrame(
            [(fit.weights, fit.iterations, fit.n_rows, 0, None, None)],
            "weights array<double>, iterations int, n_train bigint, n_test bigint, "
            "area_under_roc double, area_under_pr double",
        )
    return spark.read.parquet(write_table(summary, f"{out_dir}/summary"))


def run_experiment(
    spark: SparkSession, lines: DataFrame, preset_name: str, out_dir: str, file_prefix: str = ""
) -> DataFrame:
    """Run any preset by name on a caller's export-line table and write its results.

    ``lines`` needs ``line_id, file_name, line_no, value``.  Only files whose
    names start with ``file_prefix`` are used, by default all of them.
    """
    preset = replace(PRESETS[preset_name], file_prefix=file_prefix)
    if preset.family == "svm":
        return svm_experiment(spark, lines, preset, out_dir)
    if preset.family == "perceptron":
        return perceptron_experiment(csv_fields(lines.where(F.col("file_name").startswith(file_prefix))), out_dir)
    return class_experiment(spark, lines, preset, out_dir)


# ------------------------------------------------------------------ perceptron


def prepared_csv_examples(raw: DataFrame, out_dir: str, seed: int = 11) -> DataFrame:
    """Cast and assemble six string columns, write rejected rows, add the split value ``u``.

    Rows with a null or non-finite value or a label other than 0 or 1 are written
    with their six raw strings to ``<out_dir>/rejected``.  ``u`` hashes the seed
    and the six raw fields joined by commas, so the split follows the row's
    content, not its position.
    """
    prepared = prepare_features(raw, finite=True, labels=(0.0, 1.0))
    raw_cols = [f"raw_c{i}" for i in range(6)]
    key = F.concat_ws(",", *[F.col(c) for c in raw_cols])
    path = f"{out_dir}/prepared"
    out = prepared.select(
        *raw_cols, "features", "label", keyed_unit(seed, key).alias("u"), "reason",
        F.when(F.col("reason").isNull(), F.lit("prepared")).otherwise(F.lit("rejected"))
        .alias("outcome"),
    )
    written = write_and_read(out, path, ["outcome"])
    return written.where(F.col("outcome") == "prepared").select("features", "label", "u")


def perceptron_experiment(raw: DataFrame, out_dir: str) -> DataFrame:
    """Raw CSV fields -> prepared rows -> 60/40 split (seed 1234) -> 5-5-4-3 network -> report.

    Also writes a preview of the first twenty prepared rows (by split value) and
    the rejected rows with their raw fields.  A predicted class 2 is never a true
    label: it stays out of the confusion cells but counts as wrong.
    """
    preset = PRESETS["perceptron"]
    prepared = prepared_csv_examples(raw, out_dir, seed=preset.seed)
    write_table(prepared.orderBy("u", "label").limit(20), f"{out_dir}/preview")
    train = prepared.where(F.col("u") < preset.train_share)
    test = prepared.where(F.col("u") >= preset.train_share)
    predict = fit_classifier(raw.sparkSession, "perceptron", train, f"{out_dir}/model")
    report = cm.report(cm.cells(predict(test)))
    return raw.sparkSession.read.parquet(write_table(report, f"{out_dir}/report"))


def perceptron_parts(raw: DataFrame, out_dir: str):
    """``(model, train rows, test rows)`` of the perceptron preset on raw CSV fields."""
    preset = PRESETS["perceptron"]
    prepared = prepared_csv_examples(raw, out_dir, seed=preset.seed)
    train = prepared.where(F.col("u") < preset.train_share)
    test = prepared.where(F.col("u") >= preset.train_share)
    return fit_learner(est.perceptron(), train), train, test


def perceptron_weights(raw: DataFrame, out_dir: str) -> DataFrame:
    """All weights and biases of the fitted 5-5-4-3 network, and the iterations run."""
    model, _, _ = perceptron_parts(raw, out_dir)
    weights = [float(w) for w in model.weights]
    iterations = int(model.summary().totalIterations) if model.hasSummary else None
    return raw.sparkSession.createDataFrame([(weights, iterations)], "weights array<double>, iterations int")


def perceptron_score_table(raw: DataFrame, out_dir: str) -> DataFrame:
    """Test rows with the network's raw outputs, class probabilities and predicted class."""
    model, _, test = perceptron_parts(raw, out_dir)
    return est.score_columns(model, test.select("features", "label"), ["features", "label"])

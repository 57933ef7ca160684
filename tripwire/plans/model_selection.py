"""Jobs that help to choose a model: all families side by side, tree depth, and backtests.

Every job fits a fixed number of models, one after the other, each on the whole
cluster, and judges them by counts of (label, prediction) pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.dates import utc_month
from tripwire.functions.hashing import keyed_number
from tripwire.operators import class_metrics as cm
from tripwire.operators import estimators as est
from tripwire.operators import trees
from tripwire.operators.splits import TEST, TRAIN, with_part
from tripwire.operators.svm import fit_svm
from tripwire.plans import experiments as ex
from tripwire.plans.model_jobs import is_example
from tripwire.sources import tables
from tripwire.sources.readings import reading_history
from tripwire.workspace import cut_lineage, source_key, table_path, write_and_read, write_table


def _folder(spark: SparkSession, tables_dir: str, name: str) -> str:
    return table_path(spark, source_key(tables_dir), "selection", name)


# ------------------------------------------------------------------ all families and experiments


def external_test_all_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model family trained on the whole all-machines export and tested on the holdout export.

    Also writes the quarantined lines, each family's class report and the SVM's
    threshold curves.
    """
    out_dir = _folder(spark, tables_dir, "external_test")
    in_train, in_test = (F.col("file_name").startswith(prefix) for prefix in (ex.ALL_MACHINES, ex.HOLDOUT))
    lines = tables.table(spark, tables_dir, tables.READING_LINES).where(in_train | in_test)
    examples = ex.load_examples(spark, lines, out_dir, file_prefix=None, non_negative=True)
    train, test = examples.where(in_train), examples.where(in_test)
    n_train, judged = F.lit(train.count()).cast("long").alias("n_train"), None
    for family in ex.FAMILIES:
        if family == "svm":
            fit = fit_svm(train, cap=100)
            ex.svm_report(spark, test, fit, f"{out_dir}/svm")
            predict = ex.svm_classifier(fit)
        else:
            predict = ex.fit_classifier(spark, family, train, f"{out_dir}/models/{family}")
        cells = write_and_read(cm.cells(predict(test)), f"{out_dir}/cells/{family}")
        write_table(cm.report(cells), f"{out_dir}/reports/{family}")
        row = cm.binary_summary(cells).select(F.lit(family).alias("family"), n_train, "*")
        judged = row if judged is None else judged.unionByName(row)
    return judged


def run_all_experiments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All eight experiments on every export line of a folder, one row each.

    ``accuracy`` is null for the SVMs, which report curves, and ``area_under_roc``
    for the others.  An empty table gives counts of 0 and no figures.  Experiments
    with the same rules for lines share one set of examples, and the SVMs one fit.
    """
    root = _folder(spark, tables_dir, "experiments")
    lines = tables.table(spark, tables_dir, tables.READING_LINES)
    examples_dir = f"{root}/examples"
    examples = ex.load_examples(spark, lines, examples_dir, file_prefix=None)
    caps = sorted({preset.params["cap"] for preset in ex.PRESETS.values() if preset.family == "svm"})
    svms = ex.svm_reports_at_caps(spark, examples, ex.PRESETS["svm_1000"], caps, f"{root}/svm")
    by_cap = {r["cap"]: r for r in svms.collect()}
    rows = []
    for name, preset in ex.PRESETS.items():
        out_dir = f"{root}/{name}"
        if preset.family == "svm":
            found = by_cap[preset.params["cap"]]
            rows.append((name, found["n_train"], found["n_test"], None, found["area_under_roc"]))
            continue
        if preset.family == "perceptron" or preset.non_negative:
            report = ex.run_experiment(spark, lines, name, out_dir)
            n_train, n_test = ex.part_sizes(spark, preset, out_dir)
        else:
            report = ex.class_experiment_on(spark, examples, preset, out_dir)
            n_train, n_test = ex.part_sizes(spark, preset, examples_dir)
        accuracy = report.where("metric = 'accuracy'").first()
        rows.append((name, n_train, n_test, accuracy["value"] if accuracy else None, None))
    return spark.createDataFrame(
        rows, "experiment string, n_train bigint, n_test bigint, accuracy double, area_under_roc double"
    )


# ------------------------------------------------------------------ tree depth


def right_by_depth(model, model_dir: str, rows: DataFrame, depths: Sequence[int]) -> list[int]:
    """How many ``rows`` a tree classifies right if it is cut at each of ``depths``.

    A tree grown to a smaller depth is the upper part of one grown deeper, so one
    fit answers for all depths.
    """
    model.write().overwrite().save(model_dir)
    at_leaf = trees.leaf_predictions_at(trees.saved_tree_nodes(rows.sparkSession, model_dir), depths)
    routed = model.copy().setLeafCol("_leaf").transform(est.with_vector(rows))
    right = []
    for predictions in at_leaf:
        predicted = F.get(F.array(*map(F.lit, predictions)), F.col("_leaf").cast("int"))
        right.append(F.count_if(predicted == F.col("label")))
    return list(routed.agg(*right).first())


def tree_depth_scores(
    spark: SparkSession, examples: DataFrame, depths: Sequence[int], folds: int, out_dir: str, seed: int = 11
) -> DataFrame:
    """Cross-validated accuracy of each depth on 70% of ``examples``, and the chosen one's test accuracy.

    The rest of the examples is read once, by the chosen tree.  Also writes the
    accuracy of every depth and fold.
    """
    parted = with_part(examples, "line_id", seed, 0.7)
    parted = cut_lineage(parted.withColumn("fold", keyed_number(seed, F.col("line_id")) % folds))
    train, test = parted.where(F.col("part") == TRAIN), parted.where(F.col("part") == TEST)
    sizes = {r["fold"]: r["count"] for r in train.groupBy("fold").count().collect()}
    scores = []
    for fold in sorted(sizes) if len(sizes) > 1 else []:
        model = ex.fit_learner(est.decision_tree(max_depth=max(depths)), train.where(F.col("fold") != fold))
        right = right_by_depth(model, f"{out_dir}/folds/{fold}", train.where(F.col("fold") == fold), depths)
        scores += [(depth, fold, r / sizes[fold]) for depth, r in zip(depths, right)]
    write_table(spark.createDataFrame(scores, "max_depth int, fold bigint, accuracy double"), f"{out_dir}/fold_scores")

    means = {d: sum(s for depth, _, s in scores if depth == d) / len(sizes) for d in depths} if scores else {}
    chosen = min(means, key=lambda d: (-means[d], d), default=None)
    n_test, accuracy = test.count(), None
    if chosen is not None and n_test:
        model = ex.fit_learner(est.decision_tree(max_depth=chosen), train)
        accuracy = est.predict(model, test, ["label"]).where("prediction = label").count() / n_test
    n_train = sum(sizes.values())
    rows = [(d, n_train, n_test, means.get(d), d == chosen, accuracy if d == chosen else None) for d in depths]
    return spark.createDataFrame(
        rows,
        "max_depth int, n_train bigint, n_test bigint, cv_accuracy double, selected boolean, test_accuracy double",
    )


def tune_tree_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choose the tree's depth by five-fold cross-validation on the all-machines training rows."""
    out_dir = _folder(spark, tables_dir, "tree_depth")
    lines = tables.table(spark, tables_dir, tables.READING_LINES)
    examples = ex.load_examples(spark, lines, out_dir, file_prefix=ex.ALL_MACHINES)
    return tree_depth_scores(spark, examples, [3, 5, 7, 10], 5, out_dir)


# ------------------------------------------------------------------ backtest


def backtest_forest_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's readings judged by a forest trained on what had arrived before the month began.

    Corrections that came later do not reach the training rows of a month.
    Months without training or test rows are left out.  The versions of all
    readings are told apart once; each month then picks those that were current.
    """
    out_dir = _folder(spark, tables_dir, "backtest")
    versions = reading_history(tables.table(spark, tables_dir, tables.READINGS)).where(is_example() & F.col("read_at").isNotNull())
    features, month = F.array(*tables.SENSOR_COLUMNS).alias("features"), utc_month("read_at").alias("month")
    versions = cut_lineage(versions.select(features, "label", "read_at", "received_at", "replaced_at", month))
    tests = versions.where("replaced_at is null")
    judged = spark.createDataFrame(
        [],
        "month date, n_train bigint, n_test bigint, n_pos bigint, accuracy double, precision_1 double, "
        "recall_0 double, recall_1 double",
    )
    for month in sorted(r["month"] for r in tests.select("month").distinct().collect()):
        start = F.lit(datetime(month.year, month.month, 1, tzinfo=timezone.utc))
        known = (F.col("received_at") < start) & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= start))
        train = versions.where(known & (F.col("read_at") < start))
        n_train = train.count()
        if n_train:
            predict = ex.fit_classifier(spark, "forest", train, f"{out_dir}/{month}")
            cells = write_and_read(cm.cells(predict(tests.where(F.col("month") == month))), f"{out_dir}/{month}/cells")
            row = cm.binary_summary(cells).select(F.lit(month).alias("month"), F.lit(n_train).cast("long").alias("n_train"), "*")
            judged = judged.unionByName(row)
    return judged

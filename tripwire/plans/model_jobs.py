"""Training, scoring and experiment jobs over the export lines and readings.

Each job takes a session and the folder holding the tables; written results
go below the session's output folder.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.numbers import is_finite
from tripwire.operators import class_metrics as cm
from tripwire.operators import estimators as est
from tripwire.operators import linear_models as lm
from tripwire.operators import trees
from tripwire.operators.forests import fit_forest as grow_forest
from tripwire.operators.naive_bayes import NaiveBayesModel, fit_naive_bayes
from tripwire.operators.splits import TEST, TRAIN, sample, with_part
from tripwire.operators.svm import fit_svm as run_svm
from tripwire.operators.svm import margins
from tripwire.plans import experiments as ex
from tripwire.sources import export_lines as el
from tripwire.sources import tables
from tripwire.sources.libsvm import parsed_libsvm
from tripwire.sources.readings import current_readings
from tripwire.workspace import source_key, table_path, write_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.table(spark, tables_dir, tables.READING_LINES)


def model_examples(
    spark: SparkSession, tables_dir: str, file_prefix: str | None, non_negative: bool = False
) -> DataFrame:
    """``line_id, features, label`` of lines fit for training: finite features, label 0/1."""
    validated = el.validated_lines(
        _lines(spark, tables_dir), file_prefix=file_prefix, finite=True, non_negative=non_negative
    )
    return el.loaded(validated).select("line_id", "features", "label")


def _parts(examples: DataFrame, share: float, seed: int = 11) -> tuple[DataFrame, DataFrame]:
    parted = with_part(examples, "line_id", seed, share)
    return (parted.where(F.col("part") == TRAIN).drop("part"),
            parted.where(F.col("part") == TEST).drop("part"))


# ------------------------------------------------------------------ experiments


def _experiment(spark: SparkSession, tables_dir: str, preset: str) -> DataFrame:
    out_dir = table_path(spark, source_key(tables_dir), "experiments", preset)
    return ex.run_experiment(spark, _lines(spark, tables_dir), preset, out_dir, ex.PRESETS[preset].file_prefix)


def logistic_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression on the hot machine's export; class report on a 40% holdout."""
    return _experiment(spark, tables_dir, "logistic")


def svm_experiment_100(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear SVM (at most 100 iterations) on a 60% sample; curves on unseen values."""
    return _experiment(spark, tables_dir, "svm_100")


def svm_experiment_1000(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SVM experiment with a cap of 1,000 iterations."""
    return _experiment(spark, tables_dir, "svm_1000")


def svm_experiment_shared_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SVM experiment at 100 and at 1,000 iterations from a single fit, one row per cap."""
    out_dir = table_path(spark, source_key(tables_dir), "experiments", "svm_shared_fit")
    return ex.svm_experiment_at_caps(spark, _lines(spark, tables_dir), ex.PRESETS["svm_1000"], [100, 1000], out_dir)


def naive_bayes_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multinomial naive Bayes on all machines' export with a 70/30 split."""
    return _experiment(spark, tables_dir, "naive_bayes")


def tree_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth-5 decision tree: class report plus test error; writes misclassified rows and leaf rules."""
    return _experiment(spark, tables_dir, "tree")


def forest_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """50-tree random forest predicting by majority vote; class report on the test rows."""
    return _experiment(spark, tables_dir, "forest")


def boosted_trees_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three rounds of gradient-boosted depth-5 trees; class report on the test rows."""
    return _experiment(spark, tables_dir, "boosted_trees")


def run_experiment_preset(
    spark: SparkSession, tables_dir: str, preset: str = "naive_bayes"
) -> DataFrame:
    """Run any preset by name on all export lines of a folder and return what it wrote."""
    out_dir = table_path(spark, source_key(tables_dir), "presets", preset)
    return ex.run_experiment(spark, _lines(spark, tables_dir), preset, out_dir)


def external_test_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes trained on the whole all-machines export, tested on the holdout export."""
    out_dir = table_path(spark, source_key(tables_dir), "experiments", "external_test")
    lines = _lines(spark, tables_dir).where(
        F.col("file_name").startswith(ex.ALL_MACHINES) | F.col("file_name").startswith(ex.HOLDOUT)
    )
    examples = ex.load_examples(spark, lines, out_dir, file_prefix=None, non_negative=True)
    train = examples.where(F.col("file_name").startswith(ex.ALL_MACHINES))
    test = examples.where(F.col("file_name").startswith(ex.HOLDOUT))
    model = fit_naive_bayes(train)
    report = cm.report(cm.cells(model.transform(test)))
    return spark.read.parquet(write_table(report, f"{out_dir}/report"))


def compare_model_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every family on one all-machines split, ranked by test accuracy.

    The examples are written once and shared by all seven fits.
    """
    out_dir = table_path(spark, source_key(tables_dir), "experiments", "compare")
    examples = ex.load_examples(
        spark, _lines(spark, tables_dir), out_dir, file_prefix=ex.ALL_MACHINES, non_negative=True
    ).select("line_id", "features", "label")
    train, test = _parts(examples, 0.7)
    counts = with_part(examples, "line_id", 11, 0.7).groupBy().agg(
        F.count_if(F.col("part") == TRAIN).alias("n_train"),
        F.count_if(F.col("part") == TEST).alias("n_test"),
    ).first()
    rows = []
    for family in ex.FAMILIES:
        predict = ex.fit_classifier(spark, family, train, f"{out_dir}/models/{family}")
        ok = predict(test).agg(F.count_if(F.col("prediction") == F.col("label"))).first()[0]
        acc = ok / counts["n_test"] if counts["n_test"] else None
        rows.append((family, counts["n_train"], counts["n_test"], acc))
    ranked = spark.createDataFrame(
        rows, "family string, n_train bigint, n_test bigint, accuracy double"
    )
    return spark.read.parquet(write_table(ranked, f"{out_dir}/ranking")).orderBy(
        F.desc("accuracy"), "family"
    )


def labelled_readings(readings: DataFrame) -> DataFrame:
    """Current rows among ``readings`` with five finite sensor values and a 0/1 label."""
    return current_readings(readings).where(is_example())


def is_example() -> Column:
    """Five finite sensor values and a 0/1 label."""
    finite = (F.col(c).isNotNull() & is_finite(F.col(c)) for c in tables.SENSOR_COLUMNS)
    return reduce(and_, finite, F.col("label").isin(0.0, 1.0))


def naive_bayes_on_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes on current typed readings, split by reading_id (70/30, seed 11)."""
    x = [F.col(c) for c in tables.SENSOR_COLUMNS]
    rows = labelled_readings(tables.table(spark, tables_dir, tables.READINGS)).where(reduce(and_, (v >= 0 for v in x)))
    examples = rows.select(F.col("reading_id").alias("line_id"), F.array(*x).alias("features"), "label")
    train, test = _parts(examples, 0.7)
    model = fit_naive_bayes(train)
    return cm.report(cm.cells(model.transform(test)))


# ------------------------------------------------------------------ fits


def fit_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the no-intercept, unpenalised logistic regression on the hot machine."""
    train, _ = _parts(model_examples(spark, tables_dir, ex.HOT_MACHINE), 0.6)
    model = ex.fit_learner(est.logistic(), train)
    coef = [float(c) for c in model.coefficients]
    return spark.createDataFrame(list(enumerate(coef)), "feature_index int, coefficient double")


def _svm_weights(spark: SparkSession, fit) -> DataFrame:
    return spark.createDataFrame(
        [(i, w, fit.iterations) for i, w in enumerate(fit.weights)],
        "feature_index int, weight double, iterations int",
    )


def fit_svm(spark: SparkSession, tables_dir: str, cap: int = 100) -> DataFrame:
    """Weights of the subgradient-descent SVM on the hot machine's 60% sample."""
    train = sample(model_examples(spark, tables_dir, ex.HOT_MACHINE), "line_id", 11, 0.6)
    return _svm_weights(spark, run_svm(train, cap=cap))


def svm_weight_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SVM weights, step size and hinge share after every iteration (cap 1,000)."""
    train = sample(model_examples(spark, tables_dir, ex.HOT_MACHINE), "line_id", 11, 0.6)
    return ex.trace_frame(spark, run_svm(train, cap=1000))


def svm_on_libsvm_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cap-100 SVM trained on a 60% sample of the LIBSVM export."""
    parsed = parsed_libsvm(tables.table(spark, tables_dir, tables.LIBSVM_LINES))
    ok = F.col("reason").isNull() & F.col("label").isin(0.0, 1.0)
    for i in range(5):
        ok = ok & is_finite(F.get(F.col("features"), i))
    examples = parsed.where(ok).select("line_id", "features", "label")
    return _svm_weights(spark, run_svm(sample(examples, "line_id", 11, 0.6), cap=100))


def fit_naive_bayes_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log priors and log likelihoods of naive Bayes on the all-machines training rows."""
    train, _ = _parts(model_examples(spark, tables_dir, ex.ALL_MACHINES, non_negative=True), 0.7)
    return fit_naive_bayes(train).to_frame(spark)


def _tree_nodes(spark: SparkSession, tables_dir: str, train: DataFrame, name: str):
    model = ex.fit_learner(est.decision_tree(), train)
    path = table_path(spark, source_key(tables_dir), "models", name)
    model.write().overwrite().save(path)
    return trees.saved_tree_nodes(spark, path)


def fit_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes of the depth-5 Gini tree fitted on the all-machines training rows."""
    train, _ = _parts(model_examples(spark, tables_dir, ex.ALL_MACHINES), 0.7)
    return trees.node_frame(spark, _tree_nodes(spark, tables_dir, train, "tree"))


def tree_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf rules of the fitted tree with the test rows each covers and gets wrong."""
    train, test = _parts(model_examples(spark, tables_dir, ex.ALL_MACHINES), 0.7)
    nodes = _tree_nodes(spark, tables_dir, train, "tree_rules")
    return ex.tree_rule_table(spark, nodes, test)


def _forest(spark: SparkSession, tables_dir: str, train: DataFrame, name: str):
    path = table_path(spark, source_key(tables_dir), "models", name)
    model = grow_forest(est.random_forest(), train, path)
    return model, trees.saved_ensemble_nodes(spark, path)


def fit_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and depth of each of the 50 trees of the forest."""
    train, _ = _parts(model_examples(spark, tables_dir, ex.ALL_MACHINES), 0.7)
    _, forest = _forest(spark, tables_dir, train, "forest")
    rows = []
    for tree_id, nodes in forest.items():
        n_leaves = sum(1 for n in nodes.values() if n.left is None)
        rows.append((tree_id, len(nodes), n_leaves, trees.depth(nodes)))
    return spark.createDataFrame(rows, "tree_id int, n_nodes int, n_leaves int, depth int")


def predict_forest_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Majority vote of the 50 trees for every all-machines test row."""
    train, test = _parts(model_examples(spark, tables_dir, ex.ALL_MACHINES), 0.7)
    model, forest = _forest(spark, tables_dir, train, "forest_vote")
    return trees.with_votes(test, model, forest).select("line_id", "label", "votes_1", "prediction")


def fit_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight, size and depth of each of the three boosted trees."""
    train, _ = _parts(model_examples(spark, tables_dir, ex.ALL_MACHINES), 0.7)
    model = ex.fit_learner(est.boosted_trees(), train)
    rows = [(i, float(w), t.numNodes, t.depth)
            for i, (w, t) in enumerate(zip(model.treeWeights, model.trees))]
    return spark.createDataFrame(rows, "tree_id int, weight double, n_nodes int, depth int")


def predict_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted class beside the true label for every all-machines test row."""
    train, test = _parts(model_examples(spark, tables_dir, ex.ALL_MACHINES, non_negative=True), 0.7)
    return fit_naive_bayes(train).transform(test).select("line_id", "label", "prediction")


def save_and_reload_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit naive Bayes, save it, load it back and score the test rows with the loaded copy."""
    train, test = _parts(model_examples(spark, tables_dir, ex.ALL_MACHINES, non_negative=True), 0.7)
    path = table_path(spark, source_key(tables_dir), "models", "naive_bayes")
    fit_naive_bayes(train).save(spark, path)
    loaded = NaiveBayesModel.load(spark, path)
    return loaded.transform(test).select("line_id", "label", "prediction")


# ------------------------------------------------------------------ stored models


def score_with_stored_model(spark: SparkSession, tables_dir: str, model_id: int = 102) -> DataFrame:
    """Score each current reading with one saved linear model."""
    model = lm.load_stored_model(tables.table(spark, tables_dir, tables.STORED_MODELS), model_id)
    cur = current_readings(tables.table(spark, tables_dir, tables.READINGS))
    return lm.score(cur, model).select("reading_id", "machine_id", "score", "prediction")


def svm_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw margins of every current reading under every usable stored SVM model."""
    cur = current_readings(tables.table(spark, tables_dir, tables.READINGS))
    return lm.margins_all(cur, tables.table(spark, tables_dir, tables.STORED_MODELS))


def evaluate_stored_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas, accuracy, precision and recall of every usable stored model on labelled current readings."""
    return lm.evaluate_models(
        labelled_readings(tables.table(spark, tables_dir, tables.READINGS)), tables.table(spark, tables_dir, tables.STORED_MODELS)
    )


def store_fitted_linear_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the SVM and the logistic model on the hot machine, store both, and score current
    readings with the stored copies: svm_score, logistic_score and logistic_prediction."""
    out_dir = table_path(spark, source_key(tables_dir), "models", "linear")
    examples = ex.load_examples(spark, _lines(spark, tables_dir), out_dir, file_prefix=ex.HOT_MACHINE)
    train = sample(examples, "line_id", 11, 0.6)
    coefficients = tuple(map(float, ex.fit_learner(est.logistic(), train).coefficients))
    fitted = {
        "hot_machine_svm": lm.StoredModel(1, "svm", tuple(run_svm(train, cap=100).weights), 0.0, None),
        "hot_machine_logistic": lm.StoredModel(2, "logistic", coefficients, 0.0, 0.5),
    }
    stored = lm.save_models(spark, fitted, f"{out_dir}/stored_models")
    svm, logistic = (lm.load_stored_model(stored, model.model_id) for model in fitted.values())
    current = current_readings(tables.table(spark, tables_dir, tables.READINGS))
    score = lm.score_expression(logistic)
    return current.select(
        "reading_id",
        "machine_id",
        lm.score_expression(svm).alias("svm_score"),
        score.alias("logistic_score"),
        lm.prediction_expression(logistic, score).alias("logistic_prediction"),
    )

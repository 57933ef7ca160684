"""Spark ML learners with the settings of the classic batch jobs.

Features travel as ``array<double>`` and become ML vectors only at the learner
(``array_to_vector``); predictions come back as plain columns.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VECTOR = "_fv"


def with_vector(df: DataFrame, features: str = "features") -> DataFrame:
    return df.withColumn(VECTOR, array_to_vector(F.col(features)))


def logistic(max_iter: int = 100, tol: float = 1e-6) -> LogisticRegression:
    """Binary logistic regression by L-BFGS, no intercept and no penalty."""
    return LogisticRegression(
        featuresCol=VECTOR, labelCol="label", family="binomial", fitIntercept=False,
        regParam=0.0, elasticNetParam=0.0, maxIter=max_iter, tol=tol, threshold=0.5,
    )


def decision_tree(max_depth: int = 5, max_bins: int = 32, seed: int = 0) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        featuresCol=VECTOR, labelCol="label", impurity="gini", maxDepth=max_depth,
        maxBins=max_bins, seed=seed,
    )


def random_forest(
    num_trees: int = 50, max_depth: int = 5, max_bins: int = 32, seed: int = 12345
) -> RandomForestClassifier:
    """Bootstrap forest; 'sqrt' tries ceil(sqrt(5)) = 3 of 5 features per node."""
    return RandomForestClassifier(
        featuresCol=VECTOR, labelCol="label", numTrees=num_trees, featureSubsetStrategy="sqrt",
        impurity="gini", maxDepth=max_depth, maxBins=max_bins, seed=seed, bootstrap=True,
        subsamplingRate=1.0,
    )


def boosted_trees(
    rounds: int = 3, max_depth: int = 5, max_bins: int = 32, step: float = 0.1, seed: int = 0
) -> GBTClassifier:
    return GBTClassifier(
        featuresCol=VECTOR, labelCol="label", lossType="logistic", maxIter=rounds,
        maxDepth=max_depth, maxBins=max_bins, stepSize=step, seed=seed,
    )


def perceptron(
    layers: tuple[int, ...] = (5, 5, 4, 3), block_size: int = 128, seed: int = 1234,
    max_iter: int = 100,
) -> MultilayerPerceptronClassifier:
    return MultilayerPerceptronClassifier(
        featuresCol=VECTOR, labelCol="label", layers=list(layers), blockSize=block_size,
        seed=seed, maxIter=max_iter,
    )


def predict(model, df: DataFrame, keep: list[str]) -> DataFrame:
    """Apply a fitted ML model and keep ``keep`` plus ``prediction``."""
    out = model.transform(with_vector(df))
    return out.select(*keep, "prediction")


def score_columns(model, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` plus ``raw``, ``probability`` (arrays) and ``prediction``."""
    out = model.transform(with_vector(df))
    return out.select(
        *keep,
        vector_to_array("rawPrediction").alias("raw"),
        vector_to_array("probability").alias("probability"),
        "prediction",
    )

"""Multinomial naive Bayes with additive smoothing, fitted by one aggregate.

For K classes, d features, ``n`` rows, ``n_c`` rows of class c and per-class
feature sums ``S_cj``::

    log_prior_c         = ln((n_c + s) / (n + K s))
    log_likelihood_cj   = ln((S_cj + s) / (sum_j S_cj + d s))
    prediction(x)       = argmax_c log_prior_c + dot(x, log_likelihood_c)

The fit is ``groupBy(label).agg(count, sum(x_0) .. sum(x_d-1))``: a partial
aggregate per task and K rows through the shuffle.  The model is K x (d + 1)
numbers; scoring inlines them as literals, so prediction is one codegen
projection with no UDF.  Ties go to the lower label.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.vectors import dot_literal

MODEL_COLUMNS = ["label", "log_prior", "log_likelihood", "n_rows"]


@dataclass
class NaiveBayesModel:
    labels: list[float]
    log_prior: list[float]
    log_likelihood: list[list[float]]
    n_rows: list[int]

    def raw_scores(self, features: Column) -> list[Column]:
        return [F.lit(p) + dot_literal(features, theta)
                for p, theta in zip(self.log_prior, self.log_likelihood)]

    def prediction(self, features: Column) -> Column:
        """Class with the largest raw score; the lower label wins a tie."""
        scores = self.raw_scores(features)
        if not scores:
            return F.lit(None).cast("double")
        best_label, best_score = F.lit(self.labels[0]), scores[0]
        for lbl, s in zip(self.labels[1:], scores[1:]):
            better = s > best_score
            best_label = F.when(better, F.lit(lbl)).otherwise(best_label)
            best_score = F.when(better, s).otherwise(best_score)
        return best_label.cast("double")

    def transform(self, df: DataFrame, features: str = "features") -> DataFrame:
        return df.withColumn("prediction", self.prediction(F.col(features)))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = list(zip(self.labels, self.log_prior, self.log_likelihood, self.n_rows))
        return spark.createDataFrame(
            rows, "label double, log_prior double, log_likelihood array<double>, n_rows bigint"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "NaiveBayesModel":
        rows = spark.read.parquet(path).orderBy("label").collect()
        return NaiveBayesModel(
            [r["label"] for r in rows],
            [r["log_prior"] for r in rows],
            [list(r["log_likelihood"]) for r in rows],
            [r["n_rows"] for r in rows],
        )


def fit_naive_bayes(
    examples: DataFrame,
    *,
    smoothing: float = 1.0,
    n_features: int = 5,
    features: str = "features",
    label: str = "label",
) -> NaiveBayesModel:
    sums = [F.sum(F.get(F.col(features), j)).alias(f"s{j}") for j in range(n_features)]
    stats = examples.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"), *sums).orderBy(label)
    rows = stats.collect()
    k = len(rows)
    n = sum(r["n_c"] for r in rows)
    labels, priors, thetas, counts = [], [], [], []
    for r in rows:
        s = [float(r[f"s{j}"] or 0.0) for j in range(n_features)]
        total = sum(s)
        labels.append(float(r[label]))
        counts.append(int(r["n_c"]))
        priors.append(math.log((r["n_c"] + smoothing) / (n + k * smoothing)))
        thetas.append([math.log((sj + smoothing) / (total + n_features * smoothing)) for sj in s])
    return NaiveBayesModel(labels, priors, thetas, counts)

"""Scoring with stored linear models (SVM margins and logistic probabilities).

One stored model is a handful of numbers, so it is read to the driver and
inlined into a codegen projection.  Many models travel to the readings instead,
in broadcasts of bounded size; the readings are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.operators import threshold_curves as tc
from tripwire.sources.tables import SENSOR_COLUMNS
from tripwire.workspace import cut_lineage, write_and_read

MODELS_AT_ONCE = 100_000  # about 100 bytes each
SCORES_A_TASK = 250_000  # a task that counts equal scores holds all that differ, about 100 bytes each


@dataclass(frozen=True)
class StoredModel:
    model_id: int
    family: str
    weights: tuple[float, ...]
    intercept: float
    threshold: float | None


def _from_row(r) -> StoredModel:
    return StoredModel(int(r["model_id"]), r["family"], tuple(r["weights"] or ()),
                       float(r["intercept"]), r["threshold"])


def load_stored_model(models: DataFrame, model_id: int, n_features: int = 5) -> StoredModel:
    rows = models.where(F.col("model_id") == model_id).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one stored model {model_id}, found {len(rows)}")
    model = _from_row(rows[0])
    if len(model.weights) != n_features or any(w is None for w in model.weights):
        raise ValueError(
            f"stored model {model_id} has {len(model.weights)} weights, expected {n_features}"
        )
    return model


def save_models(spark: SparkSession, models: dict[str, StoredModel], path: str) -> DataFrame:
    """Write fitted models, keyed by name, as a table of stored models and read it back."""
    rows = [(m.model_id, name, m.family, list(m.weights), m.intercept, m.threshold) for name, m in models.items()]
    table = spark.createDataFrame(
        rows,
        "model_id long, model_name string, family string, weights array<double>, intercept double, threshold double",
    )
    return write_and_read(table.withColumn("trained_at", F.current_timestamp()), path)


def margin(model: StoredModel, columns: list[str] = SENSOR_COLUMNS) -> Column:
    """``intercept + dot(weights, x)``: null with a null input, NaN with a NaN input."""
    total = F.lit(model.intercept)
    for c, w in zip(columns, model.weights):
        total = total + F.col(c) * F.lit(float(w))
    return total


def score_expression(model: StoredModel, columns: list[str] = SENSOR_COLUMNS) -> Column:
    m = margin(model, columns)
    if model.family == "logistic":
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-m))
    if model.family == "svm":
        return m
    raise ValueError(f"unknown model family {model.family!r}")


def prediction_expression(model: StoredModel, score: Column) -> Column:
    """1.0 above the threshold, else 0.0 (NaN included); null without a threshold or score."""
    if model.threshold is None:
        return F.lit(None).cast("double")
    return (
        F.when(score.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(score), F.lit(0.0))
        .when(score > F.lit(float(model.threshold)), F.lit(1.0))
        .otherwise(F.lit(0.0))
    )


def score(df: DataFrame, model: StoredModel, columns: list[str] = SENSOR_COLUMNS) -> DataFrame:
    s = score_expression(model, columns)
    return df.withColumn("score", s).withColumn(
        "prediction", prediction_expression(model, F.col("score"))
    )


def usable_models(models: DataFrame, n_features: int = 5) -> DataFrame:
    """Models with exactly ``n_features`` weights, none of them null."""
    return models.where((F.size("weights") == n_features) & F.forall("weights", lambda w: w.isNotNull()))


def with_every_model(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Each row beside each model.

    The models are sent to every executor, in as many rounds as it takes to send
    about ``MODELS_AT_ONCE`` at a time, so the rows are never shuffled.
    """
    rounds = models.count() // MODELS_AT_ONCE + 1
    turn = F.pmod(F.xxhash64("model_id"), F.lit(rounds))
    parts = (rows.crossJoin(F.broadcast(models.where(turn == i))) for i in range(rounds))
    return reduce(DataFrame.union, parts)


def model_margin(columns: list[str] = SENSOR_COLUMNS) -> Column:
    """``intercept + dot(weights, x)`` with the model beside the row."""
    terms = (F.col(c) * F.get("weights", i) for i, c in enumerate(columns))
    return reduce(add, terms, F.col("intercept"))


def margins_all(readings: DataFrame, models: DataFrame) -> DataFrame:
    """``reading_id, model_id, margin`` for every reading and usable SVM model."""
    usable = usable_models(models.where(F.col("family") == "svm")).select("model_id", "weights", "intercept")
    scored = with_every_model(readings.select("reading_id", *SENSOR_COLUMNS), usable)
    return scored.select("reading_id", F.col("model_id").cast("long"), model_margin().alias("margin"))


def evaluate_models(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Curve areas and class metrics of every usable model on labelled examples.

    ``examples`` holds the sensor columns, all finite, and a 0/1 ``label``.  Every
    distinct margin is a threshold of the curves.  accuracy, precision_1, recall_0
    and recall_1 judge the model's own threshold and are null without one.  A
    recall is null if its class does not occur.  Without examples, counts,
    areas and precision are 0 and the other figures null.
    """
    usable = usable_models(models).select(F.col("model_id").cast("long"), "family", "weights", "intercept", "threshold")
    examples = cut_lineage(examples.select("label", *SENSOR_COLUMNS))  # scored twice below
    scored = with_every_model(examples, usable).withColumn("score", model_margin())
    own_score = F.when(F.col("family") == "logistic", 1 / (1 + F.exp(-F.col("score")))).otherwise(F.col("score"))
    scored = scored.withColumn("prediction", (own_score > F.col("threshold")).cast("double"))
    predicted, label = F.col("prediction"), F.col("label")

    def share(right: Column, of: Column) -> Column:
        return F.try_divide(F.count_if(right), F.count_if(of))

    judged = scored.groupBy("model_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(label == 1).alias("n_pos"),
        F.avg((predicted == label).cast("double")).alias("accuracy"),
        share((predicted == 1) & (label == 1), predicted == 1).alias("precision_1"),
        *(share((predicted == c) & (label == c), predicted.isNotNull() & (label == c)).alias(f"recall_{c}") for c in (0, 1)),
    )
    # Each example has as many scores as there are models, so the curves take fewer examples a task.
    dealt = examples.repartition(examples.count() * usable.count() // SCORES_A_TASK + 1)
    margins = with_every_model(dealt, usable).select("model_id", "label", model_margin().alias("score"))
    areas = tc.curve_areas(tc.threshold_counts(margins, ["model_id"]), ["model_id"]).drop("n_pos", "n_neg")
    found = usable.join(judged, "model_id", "left").join(areas, "model_id", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_rows", "n_pos")]
    precision = F.when(F.col("threshold").isNotNull(), F.coalesce("precision_1", F.lit(0.0))).alias("precision_1")
    return found.select(
        "model_id", *counts, *(F.coalesce(c, F.lit(0.0)).alias(c) for c in ("area_under_roc", "area_under_pr")),
        "accuracy", precision, "recall_0", "recall_1",
    )

"""Whether machines need failure models of their own."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.hashing import keyed_unit
from tripwire.operators.grouped_logistic import fit_logistic_by_group
from tripwire.sources import tables
from tripwire.sources.readings import current_readings
from tripwire.workspace import cut_lineage


def compare_with_shared_model(examples: DataFrame) -> DataFrame:
    """One row per machine: its own logistic model, and how often that and the shared one are right.

    ``examples`` holds machine_id, the five sensor values (finite), a 0/1 label
    and ``train``.  Both models have no intercept and predict 1 above a margin of
    0.  Accuracies are shares of the machine's test rows, null without any; a
    machine without training rows has no model.
    """
    examples = cut_lineage(examples.select("machine_id", *tables.SENSOR_COLUMNS, "label", "train"))
    train = examples.where("train").drop("train")
    own = fit_logistic_by_group(train, "machine_id", tables.SENSOR_COLUMNS)
    shared = fit_logistic_by_group(train.withColumn("model", F.lit(0)), "model", tables.SENSOR_COLUMNS).first()
    shared = F.lit(shared["weights"] if shared else None).cast("array<double>")

    def right(weights: Column) -> Column:
        margin = reduce(add, (F.col(c) * F.get(weights, i) for i, c in enumerate(tables.SENSOR_COLUMNS)))
        return F.avg(F.when(~F.col("train"), ((margin > 0).cast("double") == F.col("label")).cast("double")))

    return (
        examples.join(own, "machine_id", "left")
        .groupBy("machine_id")
        .agg(
            F.count_if("train").alias("n_train"),
            F.count_if(~F.col("train")).alias("n_test"),
            F.first("weights").alias("weights"),
            right(F.col("weights")).alias("own_accuracy"),
            right(shared).alias("shared_accuracy"),
        )
    )


def machine_models_against_shared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A logistic model for every machine beside one for all, on 60% of the current readings.

    Sensor values outside 0 to 100,000 mark an offline sensor or a spike, and
    such readings are left out.
    """
    current = current_readings(tables.table(spark, tables_dir, tables.READINGS)).where(F.col("label").isin(0.0, 1.0))
    usable = reduce(lambda a, b: a & b, (F.col(c).between(0, 100_000) for c in tables.SENSOR_COLUMNS))
    return compare_with_shared_model(current.where(usable).withColumn("train", keyed_unit(11, F.col("reading_id")) < 0.6))

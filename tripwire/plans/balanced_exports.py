"""Class-balanced training exports made from delivered readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.operators.ranks import ranked
from tripwire.plans.model_jobs import labelled_readings
from tripwire.sources import tables
from tripwire.workspace import cut_lineage, source_key, table_path

ALL = "all_machines"
SPANS_TO_SEND = 200_000  # about 100 bytes each, at most 32 for each machine; more are joined by a shuffle


def balanced_exports(examples: DataFrame, seed: int = 11, train_tenths: int = 7) -> DataFrame:
    """Equally many examples of each label for all machines together and for each machine that has both.

    ``examples`` holds machine_id, reading_id, features and a 0/1 label.  An
    export takes as many examples of each label as its rarer one has, those whose
    keyed digest comes first; of these the first ``train_tenths`` tenths, rounded
    down, are the ``train`` part.  Returns export (its name), machine_id (null
    for all machines), reading_id, features, label and part.

    Examples are counted by the first digit of their digest.  Only where an
    export's train part or its test part ends between two examples of a digit does
    their order matter, so only those are ranked; the others stay where they are.
    """
    own = F.format_string("machine_%04d", F.col("machine_id").cast("long"))
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("reading_id").cast("string")))
    keyed = examples.select(
        F.explode(F.array(F.lit(ALL), own)).alias("export"), "machine_id", "reading_id", "features", "label", digest.alias("digest")
    ).withColumn("digit", F.coalesce(F.substring("digest", 1, 1), F.lit("")))  # without a reading_id: before all others
    spans = cut_lineage(digit_spans(keyed, train_tenths))
    if spans.count() <= SPANS_TO_SEND:
        spans = F.broadcast(spans)
    first, last = F.col("before"), F.col("before") + F.col("n")
    cut = ((first < F.col("train")) & (F.col("train") < last)) | (F.col("taken") < last)
    by = ["export", "label", "digit"]
    whole = keyed.join(spans.where(~cut), by).withColumn("rank", F.col("n"))
    numbered = whole.unionByName(ranked(keyed.join(spans.where(cut), by), by, "digest"))
    rank = F.col("before") + F.col("rank")
    part = F.when(rank <= F.col("train"), "train").otherwise("test")
    machine = F.when(F.col("export") != ALL, F.col("machine_id")).alias("machine_id")
    return numbered.where(rank <= F.col("taken")).select("export", machine, "reading_id", "features", "label", part.alias("part"))


def digit_spans(keyed: DataFrame, train_tenths: int) -> DataFrame:
    """Examples per export, label and first digit (``n``) and with smaller digits (``before``), as far as any are taken.

    ``taken`` is how many examples of each label the export takes, ``train`` how
    many of them are training rows.  Exports without both labels are left out.
    """
    counts = keyed.groupBy("export", "label", "digit").agg(F.count("*").alias("n"))
    sizes = counts.groupBy("export", "label").agg(F.sum("n").alias("n")).groupBy("export")
    taken = sizes.agg(F.min("n").alias("taken"), F.count("*").alias("labels")).where("labels = 2").drop("labels")
    smaller = Window.partitionBy("export", "label").orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)
    spans = counts.withColumn("before", F.coalesce(F.sum("n").over(smaller), F.lit(0))).join(taken, "export")
    return spans.where("before < taken").withColumn("train", F.floor(F.col("taken") * train_tenths / 10))


def build_balanced_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced exports of all usable readings, also written as headerless lines of five values and the label."""
    readings = labelled_readings(tables.table(spark, tables_dir, tables.READINGS))
    features = F.array(*tables.SENSOR_COLUMNS).alias("features")
    exports = cut_lineage(balanced_exports(cut_lineage(readings.select("machine_id", "reading_id", features, "label"))))
    line = F.concat_ws(",", F.transform("features", lambda v: v.cast("string")), F.col("label").cast("string"))
    files = exports.select("export", "part", line.alias("value")).repartitionByRange("export", "part", "value")
    files.write.mode("overwrite").partitionBy("export", "part").text(table_path(spark, source_key(tables_dir), "balanced_exports"))
    return exports.drop("export")

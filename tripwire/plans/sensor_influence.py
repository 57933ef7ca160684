"""What the sensors tell the models: drift of their readings, their weight in each model family, their history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.hashing import keyed_unit
from tripwire.operators import class_metrics as cm
from tripwire.operators.input_drift import drift
from tripwire.operators.ranks import ranked
from tripwire.operators.splits import TEST, TRAIN, with_part
from tripwire.operators.trailing_means import with_trailing_means
from tripwire.plans import experiments as ex
from tripwire.plans.model_jobs import labelled_readings
from tripwire.sources import tables
from tripwire.sources.readings import current_readings
from tripwire.workspace import cut_lineage, source_key, table_path, write_and_read, write_table

# For each stored model and sensor, readings before and after its training and the gap between their distributions.
INPUT_DRIFT_SQL = """
WITH latest AS (
    SELECT *, count(*) OVER (PARTITION BY reading_id) AS versions
    FROM (SELECT DISTINCT * FROM readings QUALIFY received_at = max(received_at) OVER (PARTITION BY reading_id))
), long AS (
    UNPIVOT (SELECT read_at, coalesce(temperature, 'NaN') AS temperature, coalesce(vibration, 'NaN') AS vibration,
        coalesce(pressure, 'NaN') AS pressure, coalesce(speed, 'NaN') AS speed, coalesce(current, 'NaN') AS current
        FROM latest WHERE versions = 1 AND read_at IS NOT NULL)
    ON temperature, vibration, pressure, speed, current INTO NAME sensor VALUE v
), sided AS (
    SELECT model_id, sensor, v, isnan(v) AS missing, read_at < trained_at AS before FROM long, stored_models
), totals AS (
    SELECT model_id, sensor, count_if(before) AS n_before, count_if(NOT before) AS n_after,
        count_if(before AND missing) AS m_before, count_if(NOT before AND missing) AS m_after
    FROM sided GROUP BY ALL
), below AS (
    SELECT model_id, sensor, sum(count_if(before)) OVER w AS b, sum(count_if(NOT before)) OVER w AS a
    FROM sided WHERE NOT missing GROUP BY model_id, sensor, v WINDOW w AS (PARTITION BY model_id, sensor ORDER BY v)
), gaps AS (
    SELECT model_id, sensor, max(abs(b / nullif(n_before - m_before, 0) - a / nullif(n_after - m_after, 0))) AS distance
    FROM below JOIN totals USING (model_id, sensor) GROUP BY ALL
)
SELECT model_id, sensor, n_before, n_after, m_before / nullif(n_before, 0) AS missing_before,
    m_after / nullif(n_after, 0) AS missing_after, distance
FROM totals LEFT JOIN gaps USING (model_id, sensor)
"""


def _folder(spark: SparkSession, tables_dir: str, name: str) -> str:
    return table_path(spark, source_key(tables_dir), "sensors", name)


# ------------------------------------------------------------------ drift


def drift_since_training(readings: DataFrame, models: DataFrame) -> DataFrame:
    """For each stored model and sensor, how far current readings have moved since ``trained_at``.

    Every model has a row per sensor.  One without a training time, or a table
    without readings, gives counts of 0 and no figures.
    """
    trained = F.unix_micros("trained_at")
    cuts = [r[0] for r in models.where("trained_at is not null").select(trained).distinct().collect()]
    rows = current_readings(readings).where("read_at is not null")
    moved = drift(rows, "read_at", tables.SENSOR_COLUMNS, sorted(cuts))
    sensors = F.explode(F.array(*map(F.lit, tables.SENSOR_COLUMNS))).alias("sensor")
    wanted = models.select("model_id", trained.alias("cut"), sensors)
    found = wanted.join(moved, ["cut", "sensor"], "left").fillna(0, ["n_before", "n_after"])
    return found.select("model_id", "sensor", "n_before", "n_after", "missing_before", "missing_after", "distance")


def stored_model_input_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each sensor has moved since each stored model was trained, to tell which ones to train again."""
    readings, models = (tables.table(spark, tables_dir, name) for name in (tables.READINGS, tables.STORED_MODELS))
    return drift_since_training(readings, models)


# ------------------------------------------------------------------ importance


def with_neighbour(rows: DataFrame, key: str, seed: int) -> DataFrame:
    """Add ``others``: the features of the next row in the order of ``md5(<seed>:<key>)``; the last row gets the first's."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    placed = cut_lineage(ranked(rows.withColumn("digest", digest), [], "digest").drop("digest"))
    size = placed.count()
    follows = F.when(F.col("rank") == 1, size).otherwise(F.col("rank") - 1)
    return placed.join(placed.select(follows.alias("rank"), F.col("features").alias("others")), "rank").drop("rank")


def right_by_shuffled_feature(predict, rows: DataFrame, n_features: int) -> dict[int, int]:
    """Right predictions on ``rows`` as they are (key -1) and with each feature taken from the neighbour."""
    variants = [F.struct(F.lit(-1).alias("shuffled"), F.col("features"))]
    for j in range(n_features):
        mixed = F.array(*(F.get("others" if i == j else "features", F.lit(i)) for i in range(n_features)))
        variants.append(F.struct(F.lit(j).alias("shuffled"), mixed.alias("features")))
    judged = predict(rows.select("label", F.inline(F.array(*variants))))
    counts = judged.groupBy("shuffled").agg(F.count_if(F.col("prediction") == F.col("label")).alias("right"))
    return {r["shuffled"]: r["right"] for r in counts.collect()}


def sensor_importance_all_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test accuracy that each model family loses when one sensor's values are shuffled among the test rows.

    Each family is fitted once.  Quarantined lines are written beside the examples.
    """
    out_dir = _folder(spark, tables_dir, "importance")
    lines = tables.table(spark, tables_dir, tables.READING_LINES)
    examples = ex.load_examples(spark, lines, out_dir, file_prefix=ex.ALL_MACHINES, non_negative=True)
    parted = with_part(examples, "line_id", 11, 0.7)
    train = parted.where(F.col("part") == TRAIN).select("line_id", "features", "label")
    test = cut_lineage(with_neighbour(parted.where(F.col("part") == TEST).select("line_id", "features", "label"), "line_id", 12))
    n_test, rows = test.count(), []
    for family in ex.FAMILIES:
        predict = ex.fit_classifier(spark, family, train, f"{out_dir}/models/{family}")
        right = right_by_shuffled_feature(predict, test, len(tables.SENSOR_COLUMNS))
        for j in range(len(tables.SENSOR_COLUMNS)):
            whole, shuffled = (right[k] / n_test if n_test else None for k in (-1, j))
            rows.append((family, j, n_test, whole, shuffled, whole - shuffled if n_test else None))
    return spark.createDataFrame(
        rows,
        "family string, feature_index int, n_test bigint, accuracy double, shuffled_accuracy double, importance double",
    )


# ------------------------------------------------------------------ history


def forest_with_sensor_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out readings judged by a forest that sees the reading alone and by one that also sees its machine's last day.

    The second forest gets the mean of each sensor over the machine's readings of
    the 24 hours up to the reading.  Also writes the class report of both.
    """
    out_dir = _folder(spark, tables_dir, "history")
    readings = labelled_readings(tables.table(spark, tables_dir, tables.READINGS)).where("read_at is not null")
    stored = cut_lineage(readings.select("reading_id", "machine_id", "read_at", *tables.SENSOR_COLUMNS, "label"))
    dated = with_trailing_means(stored, "machine_id", "read_at", tables.SENSOR_COLUMNS)
    features = F.array(*tables.SENSOR_COLUMNS).alias("features")
    examples = cut_lineage(dated.select("reading_id", "label", features, F.col("means").alias("day_means")))
    in_train = keyed_unit(11, F.col("reading_id")) < 0.7
    with_history = F.concat("features", "day_means")
    train = examples.where(in_train)
    alone = ex.fit_classifier(spark, "forest", train, f"{out_dir}/alone")
    informed = ex.fit_classifier(spark, "forest", train.withColumn("features", with_history), f"{out_dir}/informed")
    judged = alone(examples.where(~in_train)).withColumnRenamed("prediction", "alone")
    judged = informed(judged.withColumn("features", with_history)).select(
        "reading_id", "label", "day_means", F.col("alone").alias("prediction"), F.col("prediction").alias("history_prediction")
    )
    judged = write_and_read(judged, f"{out_dir}/predictions")
    for name in ("prediction", "history_prediction"):
        cells = cm.cells(judged.select("label", F.col(name).alias("prediction")))
        write_table(cm.report(cells), f"{out_dir}/reports/{name}")
    return judged

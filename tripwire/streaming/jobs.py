"""Continuous versions of the ingest, scoring and metric jobs.

Every stream reads files as they land in a folder and keeps its progress in a
checkpoint folder.  Stopping a stream at any point and starting it again with
the same checkpoint gives the same final tables, with nothing lost or written
twice, in whatever order the files arrive.

Re-delivered rows are dropped against what the output already holds, not within
a time limit: each micro-batch is deduplicated, then anti-joined with the stored
rows of the days it touches, so old days cost nothing.  Before anything is stored,
a batch is read only once.  Below each day, a batch
writes to a folder of its own id, so a retry replaces its own output and nothing
else.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from tripwire.functions.dates import utc_day
from tripwire.operators import linear_models as lm
from tripwire.sources import export_lines as el
from tripwire.sources.readings import READING_COLUMNS, current_labels, row_digest

FILES_PER_BATCH = 200  # so that a long history is not one batch


@dataclass(frozen=True)
class StreamPaths:
    """Where a stream writes (``output``) and keeps its progress (``checkpoint``)."""

    output: str
    checkpoint: str

    @staticmethod
    def under(root: str) -> "StreamPaths":
        return StreamPaths(f"{root}/data", f"{root}/checkpoint")


def file_stream(
    spark: SparkSession, path: str, *, fmt: str = "parquet", max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the files of ``path`` (a folder or a glob); the schema comes from the current files."""
    schema = spark.read.format(fmt).load(path).schema
    reader = spark.readStream.format(fmt).schema(schema).option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def _run(writer, once: bool) -> StreamingQuery:
    query = writer.trigger(availableNow=True).start() if once else writer.start()
    if once:
        query.awaitTermination()
    return query


def is_written(spark: SparkSession, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def stored_rows(spark: SparkSession, output: str, schema: StructType, days: list[date | None] | None = None) -> DataFrame:
    """Rows that the batches of a stream have written, of some days or all; none before the first."""
    schema = StructType([*schema.fields, StructField("day", DateType()), StructField("batch", LongType())])
    folders = [output] if days is None else [f"{output}/day={day or '__HIVE_DEFAULT_PARTITION__'}" for day in days]
    written = [folder for folder in folders if is_written(spark, folder)]
    if not written:
        return spark.createDataFrame([], schema).limit(0)  # known as empty to the planner, which drops joins with it
    return spark.read.schema(schema).option("basePath", output).parquet(*written)


def append_new(
    rows: DataFrame,
    keys: list[str],
    time: str,
    paths: StreamPaths,
    once: bool,
    then: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Append each row whose ``keys`` no earlier row had, partitioned by UTC day of ``time`` and batch.

    Copies share their ``time``, so only stored rows of the same days can match.
    ``then`` is called with the rows that a batch has appended and the batch's id,
    once more with the same rows if the batch is retried.
    """
    rows = rows.withColumn("day", utc_day(time))
    schema = StructType([f for f in rows.schema.fields if f.name != "day"])

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, days = batch.sparkSession, None
        try:
            if is_written(spark, paths.output):  # a first batch has no days to look up and is read only once
                batch = batch.persist()
                days = [r["day"] for r in batch.select("day").distinct().collect()]
            stored = stored_rows(spark, paths.output, schema, days).where(F.col("batch") != batch_id)
            seen = stored.select(*(F.col(k).alias(f"_seen_{k}") for k in keys))
            same = [F.col(k).eqNullSafe(F.col(f"_seen_{k}")) for k in keys]
            fresh = batch.dropDuplicates(keys).join(seen, same, "left_anti")
            # One file a day, or several of a good size.
            placed = fresh.withColumn("batch", F.lit(batch_id)).hint("rebalance", "day")
            writer = placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("day", "batch").parquet(paths.output)
            if then is not None:
                then(stored_rows(spark, paths.output, schema, days).where(F.col("batch") == batch_id), batch_id)
        finally:
            batch.unpersist()

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint)
    return _run(writer, once)


def with_digest(readings: DataFrame) -> DataFrame:
    """Delivered readings with two hashes that tell exact copies from corrections."""
    rows = readings.select(*READING_COLUMNS)
    return rows.select("*", *row_digest(rows, READING_COLUMNS))


READING_KEYS = ["_d1", "_d2"]


def ingest_readings(readings: DataFrame, paths: StreamPaths, *, once: bool = True) -> StreamingQuery:
    """Append each distinct reading to the examples table, features packed in sensor order."""
    rows = with_digest(readings).select(
        "reading_id", "machine_id", "read_at", "received_at",
        F.array("temperature", "vibration", "pressure", "speed", "current").alias("features"),
        "label", "status_text", *READING_KEYS,
    )
    return append_new(rows, READING_KEYS, "received_at", paths, once)


def ingest_lines(lines: DataFrame, paths: StreamPaths, *, once: bool = True) -> StreamingQuery:
    """Validate export lines as they arrive; loaded and quarantined lines go to one
    table partitioned by ``outcome``, committed together per micro-batch."""
    validated = el.validated_lines(lines)
    out = validated.select(
        "line_id", "file_name", "line_no", "features", "label", "reason",
        F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("quarantined"))
        .alias("outcome"),
    )
    writer = (
        out.writeStream.format("parquet").outputMode("append").partitionBy("outcome")
        .option("path", paths.output).option("checkpointLocation", paths.checkpoint)
    )
    return _run(writer, once)


def score_readings(
    readings: DataFrame, model: lm.StoredModel, paths: StreamPaths, *, once: bool = True
) -> StreamingQuery:
    """Score each distinct delivered reading with a stored linear model as it arrives."""
    scored = lm.score(with_digest(readings), model)
    rows = scored.select("reading_id", "received_at", "score", "prediction", *READING_KEYS)
    return append_new(rows, READING_KEYS, "received_at", paths, once)


def count_predictions(
    outputs: DataFrame, labels: DataFrame, paths: StreamPaths, cells: str, *, once: bool = True
) -> StreamingQuery:
    """Count each logged prediction once, under its reading's label, into the table ``cells``.

    Every micro-batch adds its own counts, so reading the table costs a few rows a
    batch and not the log of predictions, which only serves to tell copies.
    ``labels`` is a static ``reading_id, label`` table (the current labels,
    written once before the stream starts, so micro-batches join against stored
    files instead of recomputing them).
    """
    logged = outputs.select("score_id", "reading_id", "scorer", "scored_at", "prediction")
    joined = logged.where(F.col("prediction").isNotNull()).join(labels, on="reading_id")
    rows = joined.select("score_id", "scorer", "scored_at", "label", "prediction")

    def add(fresh: DataFrame, batch_id: int) -> None:
        counts = fresh.groupBy(*CELL).agg(F.count("*").alias("n")).withColumn("batch", F.lit(batch_id))
        writer = counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("batch").parquet(cells)

    return append_new(rows, ["score_id"], "scored_at", paths, once, add)


CELL = ["scorer", "label", "prediction"]


def confusion_cells(spark: SparkSession, cells: str) -> DataFrame:
    """Confusion counts per scorer of all batches so far."""
    counts = spark.read.schema("scorer string, label double, prediction double, n long, batch long").parquet(cells)
    return counts.groupBy(*CELL).agg(F.sum("n").alias("n"))


def static_labels(readings: DataFrame) -> DataFrame:
    """``reading_id, label`` of current readings labelled 0 or 1."""
    return current_labels(readings).select("reading_id", "label")

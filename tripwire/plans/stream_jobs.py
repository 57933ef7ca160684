"""Streaming and merge jobs over the delivered readings, lines and logged scores.

Each job streams a table's files to the end (an available-now trigger), waits
for the stream to finish and returns the table it maintains.  Progress lives in
the job's checkpoint folder, so calling the job again resumes where it stopped
and adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.functions.dates import utc_day
from tripwire.operators import linear_models as lm
from tripwire.operators.arrival_lag import arrival_lag
from tripwire.sources import tables
from tripwire.sources.readings import READING_COLUMNS, current_and_conflicts, row_digest
from tripwire.streaming import jobs as sj
from tripwire.workspace import latest_version, source_key, table_path, write_table, write_version


def table_files(tables_dir: str, name: str) -> str:
    """Glob for a table's files that works whether it is one file or a folder."""
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def arrival_lag_by_machine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per machine, how far deliveries trail their read time and how many arrive more
    than 1 hour, 6 hours, 1, 7 or 14 days after the reading."""
    return arrival_lag(tables.table(spark, tables_dir, tables.READINGS), ["machine_id"])


def stream_ingest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuously ingest delivered readings, dropping exact re-deliveries."""
    paths = sj.StreamPaths.under(table_path(spark, "streams", source_key(tables_dir), "readings_examples"))
    sj.ingest_readings(sj.file_stream(spark, table_files(tables_dir, tables.READINGS)), paths)
    return spark.read.parquet(paths.output).drop("batch", "day", *sj.READING_KEYS)


def stream_ingest_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuously load export lines with the batch validation and quarantine."""
    paths = sj.StreamPaths.under(table_path(spark, "streams", source_key(tables_dir), "line_examples"))
    sj.ingest_lines(sj.file_stream(spark, table_files(tables_dir, tables.READING_LINES)), paths)
    return spark.read.parquet(paths.output).where(F.col("outcome") == "loaded").select(
        "line_id", "file_name", "line_no", "features", "label"
    )


def stream_score_readings(
    spark: SparkSession, tables_dir: str, model_id: int = 102
) -> DataFrame:
    """Score delivered readings with a stored linear model as they arrive."""
    model = lm.load_stored_model(tables.table(spark, tables_dir, tables.STORED_MODELS), model_id)
    paths = sj.StreamPaths.under(table_path(spark, "streams", source_key(tables_dir), f"scores_{model_id}"))
    sj.score_readings(sj.file_stream(spark, table_files(tables_dir, tables.READINGS)), model, paths)
    return spark.read.parquet(paths.output).drop("batch", "day", *sj.READING_KEYS)


def stream_confusion_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running confusion cells per scorer as logged predictions stream in."""
    root = table_path(spark, "streams", source_key(tables_dir), "prediction_cells")
    labels_path = write_table(
        sj.static_labels(tables.table(spark, tables_dir, tables.READINGS)), f"{root}/labels"
    )
    paths = sj.StreamPaths.under(root)
    sj.count_predictions(
        sj.file_stream(spark, table_files(tables_dir, tables.SCORER_OUTPUTS)),
        spark.read.parquet(labels_path),
        paths,
        f"{root}/cells",
    )
    return sj.confusion_cells(spark, f"{root}/cells")


# ------------------------------------------------------------------ merge


def merge_current_readings(spark: SparkSession, batch: DataFrame, store: str) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of delivered readings into the current-readings store.

    The store keeps each reading's latest row (``current``) and, for readings
    whose latest rows disagree, those rows (``conflicts``).  Older rows can never
    become latest again, so merging ``current + conflicts + batch`` gives the
    same store as merging every batch ever seen at once: any split into batches
    ends in the same tables, and merging a batch twice changes nothing.

    Only rows that are new to the store count: a merge without any leaves the
    store as it is.  Otherwise it writes a new version, which readers see once it
    is complete.
    """
    previous = latest_version(spark, store)
    rows = batch.select(*READING_COLUMNS)
    if previous is not None:
        previous = previous.select(*READING_COLUMNS)
        rows = news(rows, previous)
        if rows.isEmpty():
            return read_store(spark, store)
        rows = previous.unionByName(rows)
    current, conflicts = current_and_conflicts(rows)
    tagged = current.withColumn("kind", F.lit("current")).unionByName(conflicts.withColumn("kind", F.lit("conflict")))
    write_version(tagged, store, ["kind"])
    return read_store(spark, store)


def news(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows that neither equal a stored row nor are older than their reading's stored one."""
    digest = row_digest(rows, READING_COLUMNS)
    known = stored.select(
        "reading_id", F.col("received_at").alias("_at"), *(d.alias(f"_s{i}") for i, d in enumerate(digest))
    )
    told = rows.select("*", *digest)
    equal = (F.col("_d1") == F.col("_s0")) & (F.col("_d2") == F.col("_s1"))
    same = told["reading_id"] == known["reading_id"]
    return told.join(known, same & ((F.col("received_at") < F.col("_at")) | equal), "left_anti").drop("_d1", "_d2")


def read_store(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame]:
    """``(current, conflicts)`` of the latest version of a store."""
    stored = latest_version(spark, store)
    return tuple(stored.where(F.col("kind") == kind).select(*READING_COLUMNS) for kind in ("current", "conflict"))


def upsert_current_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the delivered readings into the current-readings table and return it."""
    store = table_path(spark, "current_readings", source_key(tables_dir))
    current, _ = merge_current_readings(spark, tables.table(spark, tables_dir, tables.READINGS), store)
    return current


# ------------------------------------------------------------------ late arrivals


def late_arrivals(readings: DataFrame, store: str, delay_days: int = 7) -> DataFrame:
    """Deliveries per machine, and how many a stream with a fixed lateness limit would drop.

    The stream takes one UTC day of deliveries at a time.  It drops a row that was
    read ``delay_days`` or more before the latest reading of all earlier days.
    Rows without a read time and those of the first day are never dropped.

    Counts per day and machine are kept in ``store``.  The next call starts at the
    first day with deliveries that were not counted yet, whenever they landed.
    """
    spark = readings.sparkSession
    rows = readings.select("machine_id", "read_at", utc_day("received_at").alias("day"))
    counted = latest_version(spark, store)
    high = F.lit(None).cast("timestamp")
    if counted is not None:
        known = counted.groupBy("day").agg(F.sum("n_deliveries").alias("known"))
        grown = rows.groupBy("day").count().join(known, "day", "left").where("known is null or count > known")
        start = grown.agg(F.min("day")).first()[0]
        if start is None:
            return _by_machine(counted)
        counted = counted.where(F.col("day") < F.lit(start))
        high = F.lit(counted.agg(F.max("latest")).first()[0]).cast("timestamp")
        rows = rows.where(F.col("day") >= F.lit(start))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("day").agg(F.max("read_at").alias("latest"))
    limits = days.select("day", F.greatest(high, F.max("latest").over(earlier)).alias("high"))
    dropped = F.col("read_at") <= F.col("high") - F.expr(f"interval {int(delay_days) * 24} hours")
    fresh = (
        rows.join(F.broadcast(limits), "day")  # one row per calendar day
        .groupBy("day", "machine_id")
        .agg(
            F.count("*").alias("n_deliveries"),
            F.count_if(dropped).alias("n_dropped"),
            F.max("read_at").alias("latest"),
        )
    )
    if counted is not None:
        fresh = counted.select(*fresh.columns).unionByName(fresh)
    return _by_machine(write_version(fresh, store, []))


def _by_machine(counted: DataFrame) -> DataFrame:
    return counted.groupBy("machine_id").agg(
        F.sum("n_deliveries").alias("n_deliveries"), F.sum("n_dropped").alias("n_dropped")
    )


def readings_stream_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per machine, how many deliveries a stream with a lateness limit of 7 days drops."""
    store = table_path(spark, source_key(tables_dir), "late_arrivals_7_days")
    return late_arrivals(tables.table(spark, tables_dir, tables.READINGS), store)

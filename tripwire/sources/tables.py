"""Typed access to the sensor tables stored as Parquet below one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS = "readings"
READING_LINES = "reading_lines"
LIBSVM_LINES = "libsvm_lines"
SCORER_OUTPUTS = "scorer_outputs"
MACHINES = "machines"
STORED_MODELS = "stored_models"

SENSOR_COLUMNS = ["temperature", "vibration", "pressure", "speed", "current"]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")

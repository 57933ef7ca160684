"""Jobs over exported text files.

The sensor tables keep export lines as rows.  ``write_export_files`` writes them
out as the text files they stand for, and each job then reads those files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.plans import experiments as ex
from tripwire.sources import tables
from tripwire.sources.text_files import prepare_csv_table, scan_csv, scan_text
from tripwire.workspace import source_key, table_path

HOT = "machine_0001_balanced/"


def write_export_files(lines: DataFrame, path: str) -> str:
    """Write each file's lines, in order, as a folder of text files below ``path``.

    The lines are dealt out by range of file and line number, so a large file is
    written by many tasks and its parts sort in line order.
    """
    (
        lines.repartitionByRange("file_name", "line_no")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "value")
        .write.mode("overwrite")
        .partitionBy("file_name")
        .text(path)
    )
    return path


def _files(spark: SparkSession, tables_dir: str, job: str, file_prefix: str = "") -> str:
    lines = tables.table(spark, tables_dir, tables.READING_LINES).where(F.col("file_name").startswith(file_prefix))
    return write_export_files(lines, table_path(spark, source_key(tables_dir), "export_files", job))


def scan_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the exported text files."""
    return scan_text(spark, _files(spark, tables_dir, "text_lines"))


def scan_csv_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported files as six string columns."""
    return scan_csv(spark, _files(spark, tables_dir, "csv_strings"))


def prepare_csv_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported files as feature vectors and labels; other rows go to a reject table."""
    path = _files(spark, tables_dir, "csv_features")
    return prepare_csv_table(spark, path, table_path(spark, source_key(tables_dir), "csv_features"))


def _hot_machine(spark: SparkSession, tables_dir: str, job: str) -> tuple[DataFrame, str]:
    files = _files(spark, tables_dir, job, HOT)
    return scan_csv(spark, files), table_path(spark, source_key(tables_dir), "experiments", job)


def perceptron_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the perceptron on the hot machine's files; class report on a 40% holdout."""
    return ex.perceptron_experiment(*_hot_machine(spark, tables_dir, "perceptron"))


def fit_perceptron(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of the perceptron fitted on the hot machine's training rows."""
    return ex.perceptron_weights(*_hot_machine(spark, tables_dir, "perceptron_fit"))


def score_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hot machine's test rows with the perceptron's outputs beside them."""
    return ex.perceptron_score_table(*_hot_machine(spark, tables_dir, "perceptron_scores"))

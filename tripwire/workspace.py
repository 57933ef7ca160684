"""Where jobs write their tables, checkpoints and streaming progress.

Written tables go below one shared root folder.  The root is, in order:

1. the session setting ``tripwire.output.dir``;
2. a ``tripwire`` folder below the session's checkpoint directory
   (``spark.checkpoint.dir``), the shared folder a cluster names for lineage cuts.

On a local master with neither set, a fresh folder is made once per session and
registered as the checkpoint directory, so tests and single-machine runs work
without setup.  On a cluster the job refuses to guess a machine-local folder.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "tripwire.output.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getConf().get(CHECKPOINT_DIR_KEY)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripwire-ckpt-"))
        return sc.getCheckpointDir()
    return None


def output_root(spark: SparkSession) -> str:
    """Shared root folder for every table a job writes."""
    explicit = spark.conf.get(OUTPUT_DIR_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    ckpt = _checkpoint_dir(spark)
    if not ckpt:
        raise RuntimeError(
            f"set {OUTPUT_DIR_KEY} or {CHECKPOINT_DIR_KEY} to a shared folder for written tables"
        )
    return ckpt.rstrip("/") + "/tripwire"


def table_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def source_key(location: str) -> str:
    """Short stable name for an input location.

    Stateful jobs (stream checkpoints, merge stores) keep their state per
    source, so two sources never resume each other's progress.
    """
    return hashlib.sha1(location.rstrip("/").encode("utf-8")).hexdigest()[:12]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    ckpt = _checkpoint_dir(spark)
    if not ckpt:
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a shared folder")
    return ckpt


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path``, replacing what a previous run wrote."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` and return what was written, which may be no row at all."""
    return df.sparkSession.read.schema(df.schema).parquet(write_table(df, path, partition_by))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder.

    Unlike a local checkpoint it survives the loss of the executors that computed
    it, so iterative jobs keep short plans without risking recomputation storms.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _versions(spark: SparkSession, store: str, file: str = "") -> list[int]:
    """Versions of a store whose folder exists, or holds ``file`` if one is given."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{store}/version=*{file}")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return [int(str(status.getPath()).rsplit("version=", 1)[1].split("/")[0]) for status in found]


def latest_version(spark: SparkSession, store: str) -> DataFrame | None:
    """The newest complete version of a store, or None before the first.

    Spark marks a version as complete once all of its files are in place, so one
    whose writing was cut short is never read.
    """
    complete = _versions(spark, store, "/_SUCCESS")
    return spark.read.parquet(f"{store}/version={max(complete)}") if complete else None


def write_version(df: DataFrame, store: str, partition_by: list[str]) -> DataFrame:
    """Write ``df`` as the next version of a store and read it back.  Earlier versions stay as they are."""
    spark = df.sparkSession
    path = f"{store}/version={max(_versions(spark, store), default=0) + 1}"
    marked = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    marked.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)

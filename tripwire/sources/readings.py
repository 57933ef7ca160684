"""Delivered sensor readings: exact re-deliveries, corrections and the current row.

A reading can arrive more than once: as an exact re-delivery (every column equal)
or as a correction that repeats the ``reading_id`` with a later ``received_at``.
The *current* row of a reading is its row with the latest ``received_at``; exact
repeats count once, and when different rows share the latest ``received_at`` the
reading is in conflict and has no current row.

All of this is one hash shuffle on ``reading_id``: the window, the exact-row
deduplication and the conflict count all reuse that partitioning, so no further
exchange appears in the plan.  ``reading_id`` groups are tiny (a reading and its
re-sends), so the hot machine that produces a tenth of all rows does not skew it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwire.sources.tables import SENSOR_COLUMNS

READING_COLUMNS = [
    "reading_id",
    "machine_id",
    "read_at",
    "received_at",
    *SENSOR_COLUMNS,
    "label",
    "status_text",
]


def _latest_distinct(readings: DataFrame) -> DataFrame:
    by_reading = Window.partitionBy("reading_id")
    latest = (
        readings.withColumn("_latest", F.max("received_at").over(by_reading))
        .where(F.col("received_at") == F.col("_latest"))
        .drop("_latest")
    )
    return latest.dropDuplicates().withColumn("_versions", F.count(F.lit(1)).over(by_reading))


def current_readings(readings: DataFrame) -> DataFrame:
    """One row per reading: its latest version; readings in conflict are left out."""
    return (
        _latest_distinct(readings.select(*READING_COLUMNS))
        .where(F.col("_versions") == 1)
        .drop("_versions")
    )


def reading_history(readings: DataFrame) -> DataFrame:
    """Every version of each reading that was ever its current row, and when a later one replaced it.

    ``replaced_at`` is null for current rows.  The current rows at a time t are
    those with ``received_at < t`` and ``replaced_at`` null or at least t.  Of a
    reading in conflict, no row is current until the next one arrives.
    """
    arrived = F.unix_micros("received_at")
    later = Window.partitionBy("reading_id").orderBy(arrived).rangeBetween(1, Window.unboundedFollowing)
    together = Window.partitionBy("reading_id", "received_at")
    versions = readings.select(*READING_COLUMNS).dropDuplicates().withColumn("_versions", F.count("*").over(together))
    dated = versions.withColumn("replaced_at", F.min("received_at").over(later))
    return dated.where("_versions = 1").drop("_versions")


def current_and_conflicts(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(current rows, conflicting latest rows)`` from one shared plan."""
    tagged = _latest_distinct(readings.select(*READING_COLUMNS))
    current = tagged.where(F.col("_versions") == 1).drop("_versions")
    conflicts = tagged.where(F.col("_versions") > 1).drop("_versions")
    return current, conflicts


def row_digest(df: DataFrame, columns: list[str]) -> list[Column]:
    """Two hashes (96 bits) that tell whether two rows are equal in ``columns``.

    Each value is preceded by its null flag, so ``(null, 5)`` and ``(5, null)``
    differ, and doubles are normalised so that -0.0 equals 0.0 (NaN values
    already hash alike).  Two different rows share both hashes with
    probability about 2^-96.
    """
    types = dict(df.dtypes)
    parts: list[Column] = []
    for c in columns:
        v = F.col(c) + F.lit(0.0) if types[c] in ("double", "float") else F.col(c)
        parts += [F.col(c).isNull(), v]
    return [F.xxhash64(*parts).alias("_d1"), F.hash(*parts).alias("_d2")]


def current_labels(readings: DataFrame) -> DataFrame:
    """``reading_id, machine_id, label`` of current rows whose label is 0 or 1.

    Only the key, the arrival time, the machine, the label and a digest of the
    remaining columns travel through the shuffle; the digest separates exact
    repeats (one row) from conflicting versions (reading skipped), as comparing
    whole rows would.
    """
    rest = [c for c in READING_COLUMNS if c not in ("reading_id", "received_at", "machine_id", "label")]
    slim = readings.select(
        "reading_id", "received_at", "machine_id", "label", *row_digest(readings, rest)
    )
    by_reading = Window.partitionBy("reading_id")
    latest = (
        slim.withColumn("_latest", F.max("received_at").over(by_reading))
        .where(F.col("received_at") == F.col("_latest"))
        .drop("_latest")
        .dropDuplicates()
        .withColumn("_versions", F.count(F.lit(1)).over(by_reading))
    )
    return latest.where((F.col("_versions") == 1) & F.col("label").isin(0.0, 1.0)).select(
        "reading_id", "machine_id", "label"
    )

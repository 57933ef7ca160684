"""Row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwire.workspace import cut_lineage


def ranked(rows: DataFrame, groups: list[str], order: str) -> DataFrame:
    """Add ``rank``, from 1, by ascending ``order`` within ``groups`` (never null).

    Rows are dealt out by range, numbered where they lie and shifted by the sizes
    of the partitions before, so one large group spreads over many tasks.
    """
    placed = cut_lineage(rows.repartitionByRange(*groups, order).withColumn("__part", F.spark_partition_id()))
    sizes = placed.groupBy(*groups, "__part").agg(F.count("*").alias("__n"))
    before = Window.partitionBy(*groups).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(*groups, "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__shift"))
    here = F.row_number().over(Window.partitionBy(*groups, "__part").orderBy(order))
    numbered = placed.withColumn("rank", here).join(shifts, [*groups, "__part"])
    return numbered.withColumn("rank", F.col("rank") + F.col("__shift")).drop("__part", "__shift")

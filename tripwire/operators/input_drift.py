"""How far the distribution of values has moved between the rows before and after given times."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwire.workspace import cut_lineage

CUTS_AT_ONCE = 32  # times judged in one pass over the values


def drift(rows: DataFrame, time: str, columns: Sequence[str], cuts: Sequence[int]) -> DataFrame:
    """Compare each column before each cut with the same column from that cut on.

    ``cuts`` are microseconds since 1970.  One row per ``cut`` and ``sensor``
    (column name): ``n_before``, ``n_after``, the missing (null or NaN) share of
    each side, and ``distance``, the largest gap between the two sides' cumulative
    shares of values (the Kolmogorov-Smirnov distance).  Figures without a side
    they need are null.  Without rows the result is empty.
    """
    at = F.unix_micros(time)
    values = [F.struct(F.lit(c).alias("sensor"), F.nanvl(c, F.lit(None).cast("double")).alias("value")) for c in columns]
    long = rows.select(at.alias("at"), F.inline(F.array(*values)))
    rounds = [cuts[i : i + CUTS_AT_ONCE] for i in range(0, len(cuts), CUTS_AT_ONCE)] or [[]]
    return reduce(DataFrame.unionByName, (_drift_at(long, some) for some in rounds))


def _share(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double"))


def _drift_at(long: DataFrame, cuts: Sequence[int]) -> DataFrame:
    """One sort of the distinct values answers for all ``cuts``.

    Equal values collapse into one row with a count for each cut.  These rows are
    dealt out by range, summed where they lie and shifted by the sums of the
    partitions before, so no column gathers in one task.
    """
    sums = ["n", *(f"n{i}" for i in range(len(cuts)))]
    before = [F.count_if(F.col("at") < cut).alias(name) for name, cut in zip(sums[1:], cuts)]
    distinct = long.groupBy("sensor", "value").agg(F.count("*").alias("n"), *before)
    placed = cut_lineage(distinct.repartitionByRange("sensor", "value").withColumn("part", F.spark_partition_id()))
    present = placed.where("value is not null")

    whole = Window.partitionBy("sensor")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = present.groupBy("sensor", "part").agg(*(F.sum(s).alias(s) for s in sums)).select(
        "sensor", "part",
        *(F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"shift_{s}") for s in sums),
        *(F.sum(s).over(whole).alias(f"all_{s}") for s in sums),
    )
    here = Window.partitionBy("sensor", "part").orderBy("value")
    running = present.select("sensor", "part", *(F.sum(s).over(here).alias(s) for s in sums)).join(shifts, ["sensor", "part"])

    def gap(name: str) -> Column:
        below, below_before = (F.col(s) + F.col(f"shift_{s}") for s in ("n", name))
        total, total_before = F.col("all_n"), F.col(f"all_{name}")
        return F.abs(_share(below_before, total_before) - _share(below - below_before, total - total_before))

    gaps = running.groupBy("sensor").agg(F.lit(0).alias("_"), *(F.max(gap(s)).alias(f"gap_{s}") for s in sums[1:]))
    missing = [F.sum(F.when(F.col("value").isNull(), F.col(s)).otherwise(0)).alias(f"missing_{s}") for s in sums]
    counts = placed.groupBy("sensor").agg(*(F.sum(s).alias(s) for s in sums), *missing)
    found = []
    for name, cut in zip(sums[1:], cuts):
        after, missing_after = F.col("n") - F.col(name), F.col("missing_n") - F.col(f"missing_{name}")
        found.append(F.struct(
            F.lit(cut).cast("long").alias("cut"),
            F.col(name).alias("n_before"),
            after.alias("n_after"),
            _share(F.col(f"missing_{name}"), F.col(name)).alias("missing_before"),
            _share(missing_after, after).alias("missing_after"),
            F.col(f"gap_{name}").alias("distance"),
        ))
    schema = "array<struct<cut: bigint, n_before: bigint, n_after: bigint, missing_before: double, missing_after: double, distance: double>>"
    return counts.join(gaps, "sensor", "left").select("sensor", F.inline(F.array(*found).cast(schema)))

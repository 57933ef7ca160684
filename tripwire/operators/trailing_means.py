"""Means over the time that leads up to each row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000  # microseconds


def with_trailing_means(rows: DataFrame, group: str, time: str, values: Sequence[str], hours: int = 24) -> DataFrame:
    """Add ``means``: the mean of each of ``values`` over the group's rows of the last ``hours``.

    A row read at t counts those read after t - ``hours`` and up to t, itself
    included.  Group, time and values must not be null.  ``rows`` are read twice, so
    store them first if they are costly to compute.

    The span is put together from three sums, none of which needs more than an
    hour of one group in a task: the row's own hour up to t, the whole hours
    between, and the end of the hour in which the span begins.  For the last, each
    row also enters the hour ``hours`` later, where it counts for the rows before it.
    """
    at = F.unix_micros(time)
    timed = rows.withColumn("_at", at).withColumn("_hour", at - F.pmod(at, F.lit(HOUR)))
    sums = [F.col(v) for v in values] + [F.lit(1)]

    group_hours = Window.partitionBy(group).orderBy("_hour").rangeBetween(-(hours - 1) * HOUR, -1)
    hourly = timed.groupBy(group, "_hour").agg(*(F.sum(v).alias(f"_h{i}") for i, v in enumerate(sums)))
    between = hourly.select(group, "_hour", *(F.sum(f"_h{i}").over(group_hours).alias(f"_b{i}") for i in range(len(sums))))

    twice = timed.withColumn("_later", F.explode(F.array(F.lit(0), F.lit(hours * HOUR))))
    twice = twice.withColumn("_at", F.col("_at") + F.col("_later")).withColumn("_hour", F.col("_hour") + F.col("_later"))
    in_hour = Window.partitionBy(group, "_hour")
    so_far = in_hour.orderBy("_at").rangeBetween(Window.unboundedPreceding, 0)
    # Read backwards: a frame that reaches to the end is summed anew for every row.
    to_come = in_hour.orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, -1)
    own = F.col("_later") == 0
    ends = twice.select("*", *(F.sum(F.when(~own, v)).over(to_come).alias(f"_e{i}") for i, v in enumerate(sums)))
    ends = ends.select("*", *(F.sum(F.when(own, v)).over(so_far).alias(f"_s{i}") for i, v in enumerate(sums))).where(own)

    def total(i: int) -> Column:
        return F.col(f"_s{i}") + F.coalesce(f"_b{i}", F.lit(0)) + F.coalesce(f"_e{i}", F.lit(0))

    means = F.array(*(total(i) / total(len(values)) for i in range(len(values)))).alias("means")
    return ends.join(between, [group, "_hour"]).select(*rows.columns, means)

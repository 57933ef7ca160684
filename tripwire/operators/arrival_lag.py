"""How far behind their read time readings arrive, per machine.

The lag of a delivery is ``received_at - read_at``.  The table counts deliveries
that exceed a set of lags, to show which machines report late and how late.

One ``groupBy`` with partial aggregation before the shuffle: a machine holding
a large share of the rows sends one partial row per task, not its rows.
Lags are compared in whole microseconds, so the counts are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lags that are counted: (column suffix, length in seconds).
DELAYS = [("1h", 3_600), ("6h", 21_600), ("1d", 86_400), ("7d", 604_800), ("14d", 1_209_600)]

_MICROS_PER_HOUR = 3_600_000_000


def arrival_lag(
    readings: DataFrame,
    groups: Sequence[str] = ("machine_id",),
    delays: Sequence[tuple[str, int]] = DELAYS,
) -> DataFrame:
    """Per group: deliveries, deliveries with a read time, the largest lag in
    hours, and ``late_<suffix>`` = deliveries whose lag exceeds each delay.

    Every delivered row counts, re-deliveries included: each is a row the
    stream has to place.  Rows without a read time have no lag and count only
    in ``n_deliveries``.
    """
    lag = F.unix_micros("received_at") - F.unix_micros("read_at")
    lagged = readings.select(*groups, lag.alias("_lag"))
    return lagged.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.count("_lag").alias("n_timed"),
        (F.max("_lag") / F.lit(float(_MICROS_PER_HOUR))).alias("max_lag_hours"),
        *[
            F.count_if(F.col("_lag") > F.lit(seconds * 1_000_000)).alias(f"late_{suffix}")
            for suffix, seconds in delays
        ],
    )

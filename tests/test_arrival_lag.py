"""Arrival lag per machine: hand-sized edge cases and the SQL statement of it."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from tripwire.operators.arrival_lag import arrival_lag
from tripwire.plans import stream_jobs, stream_sql

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def test_hand_sized_lags(spark):
    hour = dt.timedelta(hours=1)
    rows = [
        # machine 1: on time, exactly one hour (not late), one hour and a microsecond,
        # two days, and a repeat delivery of the two-day row
        (1, T0, T0),
        (1, T0, T0 + hour),
        (1, T0, T0 + hour + dt.timedelta(microseconds=1)),
        (1, T0, T0 + 48 * hour),
        (1, T0, T0 + 48 * hour),
        # machine 2: no read time, and a clock that runs ahead of the receiver
        (2, None, T0),
        (2, T0 + hour, T0),
        # a delivery with no machine
        (None, T0, T0 + 20 * 24 * hour),
    ]
    df = spark.createDataFrame(rows, "machine_id long, read_at timestamp, received_at timestamp")
    got = {r["machine_id"]: r.asDict() for r in arrival_lag(df).collect()}
    assert got[1] == {
        "machine_id": 1, "n_deliveries": 5, "n_timed": 5, "max_lag_hours": 48.0,
        "late_1h": 3, "late_6h": 2, "late_1d": 2, "late_7d": 0, "late_14d": 0,
    }
    assert got[2] == {
        "machine_id": 2, "n_deliveries": 2, "n_timed": 1, "max_lag_hours": -1.0,
        "late_1h": 0, "late_6h": 0, "late_1d": 0, "late_7d": 0, "late_14d": 0,
    }
    assert got[None]["late_14d"] == 1 and got[None]["max_lag_hours"] == 480.0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale):
    tables_dir = data_dir(scale)
    got = stream_jobs.arrival_lag_by_machine(spark, tables_dir)
    want = duck(tables_dir).sql(stream_sql.ARRIVAL_LAG_BY_MACHINE_SQL)
    assert got.columns == list(want.columns)
    assert_same_rows(got.collect(), want.fetchall())

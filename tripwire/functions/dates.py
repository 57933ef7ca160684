"""Calendar columns that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_day(time: Column | str) -> Column:
    """UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / MICROS_PER_DAY).cast("int"))


def utc_month(time: Column | str) -> Column:
    """First day of a timestamp's UTC month."""
    return F.trunc(utc_day(time), "MM")

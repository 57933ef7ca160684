"""Keyed pseudo-random numbers for repeatable splits and samples.

``keyed_unit(seed, key)`` maps a row key to a number in [0, 1): the first eight
hex digits of ``md5("<seed>:<key>")`` read as an unsigned 32-bit integer and
divided by 2^32.  It depends only on the key, never on partitioning or row order,
so a split survives repartitioning, retries and lost executors, and any SQL
engine with ``md5`` can repeat it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_TO_32 = 4294967296.0


def keyed_number(seed: int | Column, key: Column) -> Column:
    """The 32-bit number behind ``keyed_unit``."""
    prefix = F.lit(f"{seed}:") if isinstance(seed, int) else F.concat(seed.cast("string"), F.lit(":"))
    digest = F.md5(F.concat(prefix, key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def keyed_unit(seed: int | Column, key: Column) -> Column:
    return keyed_number(seed, key) / F.lit(TWO_TO_32)

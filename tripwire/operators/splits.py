"""Repeatable splits, samples and the value-based subtraction of a sample.

Splits are keyed: each row's share value ``u`` comes from a hash of a seed and a
row key (see :mod:`tripwire.functions.hashing`), so membership never depends on
partitioning, retries or row order, and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwire.functions.hashing import keyed_unit

TRAIN = "train"
TEST = "test"


def with_part(df: DataFrame, key: Column | str, seed: int, train_share: float) -> DataFrame:
    """Add ``part``: 'train' when ``u < train_share``, else 'test'."""
    key_col = F.col(key) if isinstance(key, str) else key
    u = keyed_unit(seed, key_col)
    return df.withColumn("part", F.when(u < F.lit(train_share), F.lit(TRAIN)).otherwise(F.lit(TEST)))


def split(
    df: DataFrame, key: Column | str, seed: int, weights: Sequence[float] = (0.6, 0.4)
) -> tuple[DataFrame, ...]:
    """Disjoint parts in the proportions of ``weights`` (normalised), by ranges of ``u``."""
    key_col = F.col(key) if isinstance(key, str) else key
    total = float(sum(weights))
    u = keyed_unit(seed, key_col)
    parts, lo = [], 0.0
    for i, w in enumerate(weights):
        hi = lo + w / total
        cond = u >= F.lit(lo) if i > 0 else F.lit(True)
        if i < len(weights) - 1:
            cond = cond & (u < F.lit(hi))
        parts.append(df.where(cond))
        lo = hi
    return tuple(parts)


def sample(df: DataFrame, key: Column | str, seed: int, fraction: float) -> DataFrame:
    """Each row kept with probability ``fraction``, without replacement."""
    key_col = F.col(key) if isinstance(key, str) else key
    return df.where(keyed_unit(seed, key_col) < F.lit(fraction))


def subtract_rows(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose value in ``on`` equals the value of no row of ``other``.

    Unlike ``EXCEPT`` this keeps duplicates of ``df`` and unlike ``EXCEPT ALL`` it
    removes every copy of a matched value.  It is a left anti join on the value
    columns; Spark normalises NaN and -0.0 inside join keys, so NaN matches NaN.
    ``other`` is reduced to its distinct values first, which partially aggregates
    before the shuffle and keeps the build side as small as the data allows.  A hash
    of the value comes first in the join key, so that rows are sorted by one number
    and whole values, arrays included, are compared only where it is equal.
    """
    keys = ["_hash", *on]
    df, other = (rows.withColumn("_hash", F.xxhash64(*on)) for rows in (df, other))
    return df.join(other.select(*keys).dropDuplicates(keys), on=keys, how="left_anti").drop("_hash")

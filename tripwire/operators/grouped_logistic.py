"""Logistic regression for every group at once, by Newton's method.

One aggregate over the rows gives each group's log-likelihood, gradient and
matrix of second derivatives, a few numbers whatever the group's size.  All
groups then take their next step side by side.  A group of a third of all rows
is summed in parts like any other, and groups that have converged drop out of
later passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.workspace import cut_lineage

MOST_BROADCAST = 200_000  # groups whose states, at most 200 bytes each, are sent to every executor
ENOUGH = 1e-5  # mean log-likelihood that may still be missing
STATE = "weights array<double>, base array<double>, move array<double>, reached double, done boolean"


def _steps(sums: list[np.ndarray], second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Newton steps, and the gain in log-likelihood that each promises."""
    gradient = np.column_stack(sums)
    scale = np.sqrt(np.maximum(np.einsum("gii->gi", second), 1e-300))  # features differ in size by powers of ten
    inverse = np.linalg.pinv(second / (scale[:, :, None] * scale[:, None, :]), rcond=1e-12, hermitian=True)
    moves = np.einsum("gij,gj->gi", inverse, gradient / scale) / scale
    return moves, np.einsum("gi,gi->g", moves, gradient) / 2


def _advance(key: str, width: int):
    """Next state of each group from its sums: a new step, or half of one that went too far."""
    pairs = [(i, j) for i in range(width) for j in range(i, width)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            numbers = {c: batch[c].to_numpy(zero_copy_only=False) for c in batch.schema.names if c[0] in "nlgh" and c != key}
            weights, base, move = (np.array(batch[c].to_pylist()) for c in ("weights", "base", "move"))
            reached = batch["reached"].to_numpy()
            second = np.empty((len(weights), width, width))
            for i, j in pairs:
                second[:, i, j] = second[:, j, i] = numbers[f"h{i}_{j}"]
            better = (numbers["l"] >= reached)[:, None]
            moves, gain = _steps([numbers[f"g{i}"] for i in range(width)], second)
            base, move = np.where(better, weights, base), np.where(better, moves, move / 2)
            n, better = numbers["n"], better[:, 0]
            # The likelihood has no maximum if the weights separate the labels, but it ends at 0.
            done = better & ((gain < ENOUGH * n) | (numbers["l"] > -ENOUGH * n))
            done |= ~better & (np.abs(move) <= 1e-12 * np.abs(base)).all(axis=1)
            columns = [pa.array(list(rows), pa.list_(pa.float64())) for rows in (base + move, base, move)]
            reached = np.where(better, numbers["l"], reached)
            names = [key, *(column.split()[0] for column in STATE.split(", "))]
            yield pa.RecordBatch.from_arrays([batch[key], *columns, pa.array(reached), pa.array(done)], names)

    return run


def fit_logistic_by_group(rows: DataFrame, key: str, features: list[str], passes: int = 100) -> DataFrame:
    """``key, weights``: one logistic model without intercept or penalty per group.

    ``rows`` holds the group in ``key`` (never null), finite ``features`` and a
    0/1 ``label``.  Each model's mean log-likelihood comes within about 1e-5 of
    the best possible, also where the labels can be separated and the best
    weights are infinite.  ``passes`` bounds the work on groups that keep
    improving by less than that.
    """
    width = len(features)
    rows = cut_lineage(rows.select(F.col(key), F.col("label").cast("double"), *features)).persist()
    zeros = F.array(*[F.lit(0.0)] * width)
    start = [zeros.alias("weights"), zeros.alias("base"), zeros.alias("move"), F.lit(float("-inf")).alias("reached")]
    states = cut_lineage(rows.select(key).distinct().select(key, *start))

    margin = reduce(add, (F.col(c) * F.get("weights", i) for i, c in enumerate(features)))
    p, label, x = F.col("__p"), F.col("label"), [F.col(c) for c in features]
    spread = p * (1 - p)
    sums = {"n": F.count("*"), "l": F.sum(label * F.col("__m") - F.greatest("__m", F.lit(0.0)) - F.log1p(F.exp(-F.abs("__m"))))}
    sums |= {f"g{i}": F.sum((label - p) * x[i]) for i in range(width)}
    sums |= {f"h{i}_{j}": F.sum(spread * x[i] * x[j]) for i in range(width) for j in range(i, width)}
    kept = [F.first(c).alias(c) for c in ("weights", "base", "move", "reached")]
    schema = f"`{key}` {dict(rows.dtypes)[key]}, {STATE}"

    finished = []
    while (left := states.count()) and len(finished) < passes:
        joined = rows.join(F.broadcast(states) if left <= MOST_BROADCAST else states, key)
        placed = joined.withColumn("__m", margin).withColumn("__p", 1 / (1 + F.exp(-F.col("__m"))))
        totals = placed.groupBy(key).agg(*(total.alias(name) for name, total in sums.items()), *kept)
        moved = cut_lineage(totals.mapInArrow(_advance(key, width), schema))
        finished.append(moved.where("done").select(key, F.col("base").alias("weights")))
        states = moved.where("not done").drop("done")
    rows.unpersist()
    return reduce(DataFrame.union, [*finished, states.select(key, F.col("base").alias("weights"))])

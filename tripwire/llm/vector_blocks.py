"""Comparing a stated set of query vectors with all vectors, block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERIES_PER_BLOCK = 4096
VECTORS_PER_BLOCK = 32768

Nearest = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], list[tuple[int, int, float]]]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of doubles, without null vectors or null and non-finite components."""
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    return usable.where("vec_id is not null and size(vector) > 0").where(finite)


def block(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors as rows; of a repeated id the smallest vector stays."""
    ids = table["vec_id"].to_numpy()
    rows = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], rows[order]
    if len(ids) > 1 and (ids[1:] == ids[:-1]).any():
        order = np.lexsort((*rows.T[::-1], ids))
        ids, rows = ids[order], rows[order]
        first = np.concatenate([[True], ids[1:] != ids[:-1]])
        ids, rows = ids[first], rows[first]
    return ids, rows


def search_blocks(
    vectors: DataFrame, queries: DataFrame, nearest: Nearest, count: int, score: str, descending: bool
) -> DataFrame:
    """The best ``count`` of all ``vectors`` for each of the ``queries``.

    Both hold ``vec_id`` and ``vector``; vectors meet queries of their own
    dimension only.  The rows are cut into blocks of bounded size and each block
    of vectors meets each block of queries in one task, where ``nearest`` gives
    (query, vector, score) for at most ``count`` vectors a query.  Equal scores
    rank by smaller vec_id.  ``score`` is the type of the score.
    """
    parts = vectors.count() // VECTORS_PER_BLOCK + 1
    query_parts = queries.count() // QUERIES_PER_BLOCK + 1

    def spread(rows: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        return rows.select(
            F.size("vector").alias("dimension"),
            F.pmod(F.xxhash64("vec_id"), F.lit(own_parts)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_parts - 1).cast("long"))).alias(other),
            "vec_id",
            "vector",
        )

    def compare(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        found = nearest(*block(candidates), *block(asked)) if len(candidates) and len(asked) else []
        columns = zip(*found) if found else ([], [], [])
        types = (pa.int64(), pa.int64(), pa.int64() if score == "long" else pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["query_id", "vec_id", "score"])

    keys = ("dimension", "part", "query_part")
    found = (
        spread(vectors, "part", parts, "query_part", query_parts)
        .groupBy(*keys)
        .cogroup(spread(queries, "query_part", query_parts, "part", parts).groupBy(*keys))
        .applyInArrow(compare, f"query_id long, vec_id long, score {score}")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score") if descending else F.asc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )

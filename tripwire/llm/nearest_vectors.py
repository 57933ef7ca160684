"""Nearest neighbours by a block matrix join over 8-bit codes.

Each vector is stored as 8-bit codes, a scale and the exact length of its
rounding error.  The product of two blocks of codes gives all distances between
them within those errors.  Only pairs whose lower bound beats the worst
neighbour found so far are computed again from the original vectors.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.llm.vector_blocks import search_blocks, usable_vectors

TILE = 4096


def codes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, the scale of each row and the length of what the codes miss."""
    scale = np.abs(rows).max(axis=1) / 127
    scale[scale == 0] = 1
    quantised = np.rint(rows / scale[:, None]).astype(np.int8)
    missed = np.sqrt(((rows - quantised * scale[:, None]) ** 2).sum(axis=1))
    return quantised, scale, missed


def approximate_distances(a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...]) -> np.ndarray:
    """Distances between decoded rows; whole numbers this small are exact in the matrix product."""
    product = a[0].astype(np.float64) @ b[0].astype(np.float64).T
    own, other = (((q.astype(np.float64) ** 2).sum(axis=1) * s**2) for q, s, _ in (a, b))
    squares = own[:, None] + other - 2 * product * a[1][:, None] * b[1]
    return np.sqrt(np.maximum(squares, 0))


def nearest_in_block(ids, rows, query_ids, queries, count: int) -> list[tuple[int, int, float]]:
    """Per query, the ``count`` nearest of a block: (query, vector, distance)."""
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]  # worst neighbour first
    query_codes = codes(queries)
    slack = 1e-9 * (1 + np.abs(queries).max() + np.abs(rows).max()) * rows.shape[1]  # rounding of the bounds themselves
    for start in range(0, len(ids), TILE):
        tile = slice(start, start + TILE)
        tile_codes = codes(rows[tile])
        distances = approximate_distances(query_codes, tile_codes)
        errors = query_codes[2][:, None] + tile_codes[2] + slack
        for q, heap in enumerate(heaps):
            upper = distances[q] + errors[q]
            worst = np.partition(upper, count)[count] if len(upper) > count else np.inf  # the query itself may be one
            if len(heap) == count:
                worst = min(worst, -heap[0][0])
            near = np.flatnonzero(distances[q] - errors[q] <= worst)
            exact = np.sqrt(((rows[tile][near] - queries[q]) ** 2).sum(axis=1))
            for distance, vec_id in zip(exact.tolist(), ids[tile][near].tolist()):
                if vec_id == query_ids[q]:
                    continue
                if len(heap) < count:
                    heapq.heappush(heap, (-distance, -vec_id))
                elif (-distance, -vec_id) > heap[0]:
                    heapq.heapreplace(heap, (-distance, -vec_id))
    return [(int(q), -v, -d) for q, heap in zip(query_ids, heaps) for d, v in heap]


def nearest_vectors(vectors: DataFrame, is_query: str, count: int = 10) -> DataFrame:
    """The ``count`` nearest other rows of each row that meets ``is_query``.

    ``vectors`` holds ``vec_id`` and ``embedding``; ``is_query`` is a condition
    on ``vec_id``.  Returns query_id, rank (from 1), vec_id and score, the
    Euclidean distance in double precision, with ties to the smaller vec_id.
    Vectors that are null, zero, or hold null or non-finite components take no
    part.  With fewer other rows than ``count``, all are returned.  Of rows with
    the same vec_id, one takes part: the one whose components come first in order.
    """
    usable = usable_vectors(vectors).where(F.exists("vector", lambda x: x != 0))

    def nearest(ids, rows, query_ids, queries):
        return nearest_in_block(ids, rows, query_ids, queries, count)

    return search_blocks(usable, usable.where(is_query), nearest, count, "double", descending=False)

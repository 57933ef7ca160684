"""Exact inner-product search with vector-approximation files.

Every component is kept as one of a few cells.  Scanning the cells bounds each
candidate's product with the query.  Exact vectors are then read in the order of
those bounds, best first, until no unread candidate can reach the worst of the
products already found.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.llm.vector_blocks import search_blocks, usable_vectors

CELLS = 64  # per dimension
READ = 128  # exact vectors read at a time


class ApproximationFile:
    """Cells of a block of whole-numbered vectors."""

    def __init__(self, rows: np.ndarray):
        self.low = rows.min(axis=0)
        self.width = np.maximum(1, np.ceil((rows.max(axis=0) - self.low + 1) / CELLS))
        self.cells = ((rows - self.low) // self.width).astype(np.uint8)

    def upper_bounds(self, queries: np.ndarray) -> np.ndarray:
        """Largest possible product of each query with each row, from the cells alone."""
        middles = self.low + self.cells * self.width + (self.width - 1) / 2
        return queries @ middles.T + (np.abs(queries) @ ((self.width - 1) / 2))[:, None]


def best_products(ids, rows, query_ids, queries, count: int) -> list[tuple[int, int, int]]:
    """Per query, the ``count`` rows of a block with the highest product: (query, vector, product)."""
    found = []
    file = ApproximationFile(rows)
    for start in range(0, len(query_ids), READ):
        part = slice(start, start + READ)
        for query_id, query, bounds in zip(query_ids[part].tolist(), queries[part], file.upper_bounds(queries[part])):
            bounds[ids == query_id] = -np.inf
            best_ids, best = np.zeros(0, np.int64), np.zeros(0)
            waiting, take = np.zeros(0, np.int64), READ
            while True:
                if not len(waiting):
                    take *= 4
                    waiting = highest(bounds, take)
                read, waiting = waiting[:READ], waiting[READ:]
                if not len(read) or (len(best) == count and bounds[read[0]] < best[-1]):
                    break
                bounds[read] = -np.inf
                best_ids, best = np.append(best_ids, ids[read]), np.append(best, rows[read] @ query)
                order = np.lexsort((best_ids, -best))[:count]
                best_ids, best = best_ids[order], best[order]
            found += [(query_id, v, int(s)) for v, s in zip(best_ids.tolist(), best.tolist())]
    return found


def highest(bounds: np.ndarray, number: int) -> np.ndarray:
    """About ``number`` unread candidates by descending bound; read ones are at minus infinity."""
    chosen = np.argpartition(-bounds, number)[:number] if number < len(bounds) else np.arange(len(bounds))
    chosen = chosen[bounds[chosen] > -np.inf]
    return chosen[np.argsort(-bounds[chosen], kind="stable")]


def top_products(vectors: DataFrame, is_query: str, count: int = 20, scale: int = 64) -> DataFrame:
    """The ``count`` other rows with the highest inner product for each row that meets ``is_query``.

    Components x count as floor(scale * x), so scores are whole numbers.
    ``vectors`` holds ``vec_id`` and ``embedding``; ``is_query`` is a condition
    on ``vec_id``.  Returns query_id, rank (from 1), vec_id and score, with ties
    to the smaller vec_id.  Vectors that are null or hold null or non-finite
    components take no part, and of rows with the same vec_id one does: the one
    whose components come first in order.  Products must stay below 2^53.
    """
    whole = usable_vectors(vectors).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(F.lit(float(scale)) * x).cast("double"))
    )

    def nearest(ids, rows, query_ids, queries):
        return best_products(ids, rows, query_ids, queries, count)

    return search_blocks(whole, whole.where(is_query), nearest, count, "long", descending=True)

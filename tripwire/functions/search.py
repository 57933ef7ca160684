"""Position of a value among sorted edges, as a two-level search in the JVM.

Cutting a score range at quantile edges needs, per row, the number of edges
below the row's value.  A linear scan costs one comparison per edge; here a
coarse array (every ``block``-th edge, computed once per group with the edges)
narrows the search to one block, so a row costs about ``2 * sqrt(edges)``
comparisons.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def block_size(n_edges: int) -> int:
    return max(1, math.isqrt(max(n_edges, 1) - 1) + 1)


def coarse_edges(edges: Column, block: int) -> Column:
    """Every ``block``-th entry of a sorted array (positions 0, block, 2*block, ...)."""
    return F.filter(edges, lambda e, i: i % F.lit(block) == 0)


def count_below(edges: Column, coarse: Column, block: int, value: Column, inclusive: bool = False) -> Column:
    """Number of entries of the non-decreasing array ``edges`` below ``value``.

    With ``inclusive`` entries equal to ``value`` count too.
    """

    def below(e: Column) -> Column:
        return e <= value if inclusive else e < value

    k = F.size(F.filter(coarse, below))
    start = (k - 1) * F.lit(block)
    inside = F.size(F.filter(F.slice(edges, start + 2, F.lit(max(block - 1, 0))), below))
    if block == 1:
        return k
    return F.when(k == 0, F.lit(0)).otherwise(start + 1 + inside)
